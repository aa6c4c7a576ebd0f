"""Text column builders: the single-space tokenizer, line splitting and field picking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, a lone CR or a lone LF (CRLF is tried first).
LINE_BREAK = r"\r\n|\r|\n"


def split_on_space(text: Column) -> Column:
    """Tokens of ``text`` split on the single space U+0020, as Java's ``split(" ")``.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped, text
    of only spaces gives no token and the empty string gives one empty token.  Tabs,
    newlines and other space characters do not separate; case and Unicode forms are
    untouched.  Null text gives a null array.
    """
    # rtrim() removes only U+0020, which is exactly the set of trailing empties.
    trimmed = F.rtrim(text)
    return (F.when(text.isNull(), F.lit(None))
            .when((F.length(trimmed) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def split_lines(body: Column) -> Column:
    """Lines of a text body as a text-file reader yields them.

    A line ends at ``\\n``, ``\\r\\n`` or a lone ``\\r``; the terminator is not part of
    the line, a final terminator starts no further line and an empty body has none.
    """
    parts = F.split(body, LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def strip_brackets(query: Column) -> Column:
    """Drop one leading ``[`` and one trailing ``]`` when present."""
    return F.regexp_replace(F.regexp_replace(query, r"^\[", ""), r"\]\z", "")


def split_terms(text: Column) -> Column:
    """Split on runs of spaces (U+0020) and commas, dropping empty pieces."""
    return F.filter(F.split(text, "[ ,]+", -1), lambda s: s != "")


def regex_replace(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match of ``pattern`` (Java regex) with ``replacement``."""
    return F.regexp_replace(text, pattern, replacement)


def nth_field(line: Column, sep_regex: str, index: int) -> Column:
    """The ``index``-th (0-based) field of ``line`` split on ``sep_regex``; null if absent."""
    return F.get(F.split(line, sep_regex, -1), index)
