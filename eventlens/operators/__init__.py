"""DataFrame operators: event-time windows, window sequences and keyed aggregates."""

from eventlens.operators.aggregates import (
    above, collect_sorted, count_by_key, merge_arrays, merge_partial_counts, span_by_key, span_of_array,
)
from eventlens.operators.sequence import WindowFrame, WindowSequence
from eventlens.operators.windows import (
    WindowSpec, assign_windows, fill_scope, first_empty_window, pane_aggregate, until_first_empty, window_ids,
    with_bounds,
)

__all__ = [
    "WindowSpec", "assign_windows", "window_ids", "with_bounds", "first_empty_window", "until_first_empty",
    "fill_scope", "pane_aggregate", "WindowSequence", "WindowFrame", "count_by_key", "merge_partial_counts",
    "above", "collect_sorted", "merge_arrays", "span_by_key", "span_of_array",
]
