"""Column builders made only of Spark built-in expressions (no Python UDFs)."""

from eventlens.functions.text import (
    split_on_space, split_lines, strip_brackets, split_terms, regex_replace, nth_field,
)
from eventlens.functions.clock import (
    hhmmss_valid, clock_to_epoch_ms, date_from_source, utc_hour_label, epoch_ms_to_local_text,
    local_datetime_to_epoch_ms,
)
from eventlens.functions.numbers import digits_to_long, decimal_int32, lenient_long, strict_long

__all__ = [
    "split_on_space", "split_lines", "strip_brackets", "split_terms", "regex_replace",
    "nth_field", "hhmmss_valid", "clock_to_epoch_ms", "date_from_source", "utc_hour_label",
    "epoch_ms_to_local_text", "local_datetime_to_epoch_ms", "digits_to_long", "decimal_int32",
    "lenient_long", "strict_long",
    
]
