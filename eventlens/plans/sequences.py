"""Jobs that walk windows in time order: a window sequence over pairs, and resumable
per-window word counts.

Both first write the parsed input once to the shared work folder, split by time
(:class:`eventlens.sinks.time_store.TimeStore`), and then read one window after another.  A
window opens only its own files, and windows without rows are skipped.
"""

from __future__ import annotations

import uuid
from collections import deque

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.sequence import WindowFrame, WindowSequence
from eventlens.operators.windows import WindowSpec
from eventlens.plans.pairs import PAIR_ORIGIN_MS
from eventlens.plans.words import SAMPLE_SPEC, english_timed, per_window_counts
from eventlens.session import work_dir
from eventlens.sinks.fs import delete, exists, folder_names, make_folder, move, read_text, replace_atomically
from eventlens.sinks.time_store import TimeStore
from eventlens.sources import pairs as pair_source
from eventlens.sources.tables import read_table

# The sequence walks ten-minute windows.
SEQUENCE_SPEC = WindowSpec.tumbling(600_000, PAIR_ORIGIN_MS)
PROGRESS = "_progress"
UNIT = "window_id bigint, window_start bigint, word string, n bigint"
WINDOWS_PER_JOB = 1000  # a job for every window would take far longer to start than to count
SUMMARY = "window_id bigint, window_start bigint, window_end bigint, n bigint, total bigint, recurring bigint"


def window_summary(window: WindowFrame, before: WindowFrame | None) -> tuple:
    """A window's pairs, the sum of their values, and how many distinct values the window before has too."""
    rows = window.frame.select("value", F.lit(True).alias("now"))
    if before is not None:
        rows = rows.unionByName(before.frame.select("value", F.lit(False).alias("now")))
    by_value = rows.groupBy("value").agg(F.count_if("now").alias("n"), F.count_if(~F.col("now")).alias("earlier"))
    return (window.window_id, window.start, window.end, *by_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.try_sum(F.try_multiply("value", "n")), F.count_if((F.col("n") > 0) & (F.col("earlier") > 0))).first())


def window_sequence_custom_loader(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Walk the ten-minute windows that hold pairs, in time order, through a caller-supplied range
    loader, and compare each window with the one right before it.

    Returns ``window_id, window_start, window_end, n, total, recurring``.  The two newest
    windows stay cached, so each is loaded once although it is read twice.
    """
    folder = folder or work_dir(spark, "window_sequence")
    pairs = pair_source.pairs(read_table(spark, data_dir, "pair_lines")).select("ts", "value")
    store = TimeStore.of(pairs, f"{folder}/pairs", "ts", SEQUENCE_SPEC)
    rows, before = [], None
    for window in WindowSequence(SEQUENCE_SPEC, store.load, "ts", store.windows(), StorageLevel.MEMORY_AND_DISK, keep=2,
                                 max_partitions=spark.sparkContext.defaultParallelism):
        adjacent = before if before and before.window_id == window.window_id - 1 else None
        rows.append(window_summary(window, adjacent))
        before = window
    return spark.createDataFrame(rows, SUMMARY)


def finished_window(spark: SparkSession, out: str) -> int:
    """Last window whose unit is complete (-1 when none)."""
    text = read_text(spark, f"{out}/{PROGRESS}")
    return int(text) if text else -1


def read_units(spark: SparkSession, out: str) -> DataFrame:
    """Every finished window unit; units past the progress mark are never exposed."""
    done = finished_window(spark, out)
    if done < 0:
        return spark.createDataFrame([], UNIT)
    df = spark.read.schema(UNIT).parquet(out)
    return (df.where(F.col("window_id") <= done)
            .select(F.col("window_id").cast("bigint"), "window_start", "word", "n"))


def process_windows(store: TimeStore, out: str, windows_per_job: int = WINDOWS_PER_JOB, stop_after: int | None = None) -> int:
    """Write the word counts of each window of ``store`` (``t``, ``text``) as one unit
    ``out/window_id=k``, in window order, resuming after the last finished window.  Returns
    the last finished window.

    Windows without rows are skipped.  One Spark job counts the words of ``windows_per_job`` windows
    into a folder that readers ignore.  From there, one window is finished after the other, by
    moving its unit to its place whole.  The progress mark, up to which units are read, follows
    after each job; a later run keeps the units that a stopped one had moved beyond it.
    ``stop_after`` stops after that many jobs, as an interrupted run would.
    """
    spark, spec = store.spark, store.spec
    marked = done = finished_window(spark, out)
    left = deque(k for k in store.windows() if k > done)
    while left and exists(spark, f"{out}/window_id={left[0]}"):
        done = left.popleft()
    if done > marked:
        replace_atomically(spark, f"{out}/{PROGRESS}", str(done), f"w{done}")
    left = list(left)
    for job, at in enumerate(range(0, len(left), windows_per_job)):
        if job == stop_after:
            break
        windows = left[at:at + windows_per_job]
        rows = store.load(spec.start(windows[0]), spec.start(windows[-1]) + spec.size)
        counts = (per_window_counts(rows, spec).where(F.col("word").isNotNull())
                  .where(F.col("window_id").between(windows[0], windows[-1]))
                  .withColumn("window_start", spec.window_start(F.col("window_id"))))
        staged = f"{out}/_staged-{uuid.uuid4().hex[:12]}"
        # one file for each unit; the explicit task count keeps adaptive execution from using a single writer
        writers = min(len(windows), spark.sparkContext.defaultParallelism)
        counts.repartition(writers, "window_id").write.partitionBy("window_id").parquet(staged)
        counted = set(folder_names(spark, staged))
        for done in windows:
            unit = f"window_id={done}"
            if unit in counted:
                move(spark, f"{staged}/{unit}", f"{out}/{unit}")
            else:
                make_folder(spark, f"{out}/{unit}")
        replace_atomically(spark, f"{out}/{PROGRESS}", str(done), f"w{done}")
        delete(spark, staged)
    return done


def window_batches_resumable(spark: SparkSession, data_dir: str, folder: str | None = None,
                             windows_per_job: int = WINDOWS_PER_JOB) -> DataFrame:
    """Per-window word counts of English posts, one window finished after the other with
    resumable progress; returns the union of all finished units.

    A call with the ``folder`` of a stopped run goes on with its first unfinished window,
    over the posts that the run had stored.
    """
    folder = folder or work_dir(spark, "window_batches")
    store = TimeStore.of(english_timed(read_table(spark, data_dir, "post_feed")), f"{folder}/texts", "t", SAMPLE_SPEC)
    process_windows(store, f"{folder}/units", windows_per_job)
    return read_units(spark, f"{folder}/units")
