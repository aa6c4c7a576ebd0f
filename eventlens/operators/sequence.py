"""Handing a caller one dataset per time window, in time order.

:class:`WindowSequence` asks a caller-supplied loader for the rows of each window's time
range and yields ``(window_id, start, end, frame)``.  The sequence is immutable: every
iteration starts again at the first window.  With ``windows``, it visits those and no others,
so that a caller who knows which windows hold rows can skip the rest.  Otherwise it counts from
window 0 and ends at the scope end when one is given, else at the first empty window.

Optional persistence keeps the last ``keep`` windows' frames cached at ``storage_level``
(a caller that reads a window several times then pays for the load once), and
``max_partitions`` coalesces each window's frame.  Neither changes any result; frames
evicted from the keep set, and all frames when the iteration ends or is abandoned, are
unpersisted.

The loader should read from a store that prunes by time (a table sorted or partitioned
by time, such as :class:`eventlens.sinks.time_store.TimeStore`); it is called once per window.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import WindowSpec

RangeLoader = Callable[[int, int], DataFrame]


@dataclass(frozen=True)
class WindowFrame:
    window_id: int
    start: int
    end: int
    frame: DataFrame


@dataclass(frozen=True)
class WindowSequence:
    spec: WindowSpec
    loader: RangeLoader
    time_col: str = "ts"
    windows: Sequence[int] | None = None
    storage_level: StorageLevel | None = None
    keep: int = 1
    max_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.keep < 1:
            raise ValueError("keep must be at least 1")
        if self.max_partitions is not None and self.max_partitions < 1:
            raise ValueError("max_partitions must be at least 1")

    def _frame(self, k: int) -> WindowFrame:
        start = self.spec.start(k)
        end = start + self.spec.size
        t = F.col(self.time_col)
        lower = t >= start if self.spec.closed in ("left", "both") else t > start
        upper = t < end if self.spec.closed == "left" else t <= end
        df = self.loader(start, end).where(lower & upper)
        if self.max_partitions:
            df = df.coalesce(self.max_partitions)
        return WindowFrame(k, start, end, df)

    def __iter__(self) -> Iterator[WindowFrame]:
        held: deque[DataFrame] = deque()
        last = self.spec.last_window if self.spec.end is not None else None
        try:
            for k in count() if self.windows is None else self.windows:
                if last is not None and k > last:
                    return
                w = self._frame(k)
                if self.storage_level is not None:
                    w.frame.persist(self.storage_level)
                    held.append(w.frame)
                    while len(held) > self.keep:
                        held.popleft().unpersist()
                if last is None and self.windows is None and w.frame.isEmpty():
                    return
                yield w
        finally:
            while held:
                held.popleft().unpersist()
