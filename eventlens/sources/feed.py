"""The post feed: raw JSON lines of statuses, deletion notices and other notices.

Every line is put in exactly one class:

* ``blank``     -- empty, or only spaces, tabs, CR and LF;
* ``malformed`` -- anything else that is not one JSON object (cut-off JSON, an extra
  closing brace, a missing colon, arrays, scalars);
* ``status``    -- an object with the key ``created_at`` (its value may be null);
* ``delete``    -- an object with the key ``delete`` and no ``created_at``;
* ``other``     -- any other object (limit and warning notices).

Spark's JSON readers stop at the end of the first value and ignore what follows, so a
line is taken to be a single JSON value only when ``[line,0]`` is an array of exactly
two elements.  Fields are read with one declared schema and a nullable ``delete``
struct; a field that is absent, null or of the wrong type is null and does not void the
rest of the record.  Text fields are read as variants, which keep each value's JSON type:
Spark would turn a number or an object into text, while here only a JSON string is text.
``timestamp_ms`` is such a field, as the feed quotes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.numbers import digits_to_long
from eventlens.sinks.apart import outcome

POST_SCHEMA = T.StructType([
    T.StructField("created_at", T.VariantType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.VariantType()),
    T.StructField("lang", T.VariantType()),
    T.StructField("timestamp_ms", T.VariantType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("delete", T.StructType([
        T.StructField("timestamp_ms", T.VariantType()),
        T.StructField("status", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
        ])),
    ])),
])

# The line wrapped as {"k": <line>, "z": 0}: one parse yields the typed fields and, through
# z, whether the line was exactly one JSON value (trailing text leaves z unread).
WRAPPED_SCHEMA = T.StructType([T.StructField("k", POST_SCHEMA), T.StructField("z", T.IntegerType())])

# Strict JSON: no single quotes, comments or unquoted names.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowComments": "false", "allowUnquotedFieldNames": "false"}

STATUS, DELETE, OTHER, MALFORMED, BLANK = "status", "delete", "other", "malformed", "blank"


def one_value(line: Column, wrapped: Column) -> Column:
    """Whether ``line`` is exactly one strict JSON value.

    ``wrapped`` is the line parsed inside :data:`WRAPPED_SCHEMA`, which refuses loose syntax;
    the array test refuses text after the value.
    """
    single = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    return F.coalesce(single & (wrapped["z"] == 0), F.lit(False))


def wrap(line: Column) -> Column:
    return F.from_json(F.concat(F.lit('{"k":'), line, F.lit(',"z":0}')), WRAPPED_SCHEMA, JSON_OPTIONS)


def json_text(value: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def line_class(line: Column) -> Column:
    """Class of a raw feed line: status, delete, other, malformed or blank."""
    keys = F.json_object_keys(line)
    is_object = one_value(line, wrap(line)) & keys.isNotNull()
    return (F.when(line.rlike(r"^[ \t\r\n]*\z"), F.lit(BLANK))
            .when(~is_object, F.lit(MALFORMED))
            .when(F.array_contains(keys, "created_at"), F.lit(STATUS))
            .when(F.array_contains(keys, "delete"), F.lit(DELETE))
            .otherwise(F.lit(OTHER)))


def classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``line_class`` to a frame of raw lines."""
    return lines.withColumn("line_class", line_class(F.col(line_col)))


def parsed_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Every line with its ``line_class`` and, for statuses and deletions, the parsed
    struct ``_j``.

    Three passes over each line: ``json_object_keys`` for the top-level keys (a key with a
    null value still counts), one typed parse of the wrapped line, and a count that tells
    whether the line was exactly one JSON value.  Columns: the ``keep`` columns, ``raw``
    (the line), ``line_class`` and ``_j``.  Records (:func:`records_of`) and rejects
    (:func:`rejects_of`) are both views of this frame, so a job that needs both can
    persist it and parse each line once.
    """
    line = F.col(line_col)
    step = lines.select(*keep, line.alias("raw"), F.json_object_keys(line).alias("_keys"), wrap(line).alias("_w"))
    keys = F.col("_keys")
    single_object = one_value(F.col("raw"), F.col("_w")) & keys.isNotNull()
    cls = (F.when(F.col("raw").rlike(r"^[ \t\r\n]*\z"), F.lit(BLANK))
           .when(~single_object, F.lit(MALFORMED))
           .when(F.array_contains(keys, "created_at"), F.lit(STATUS))
           .when(F.array_contains(keys, "delete"), F.lit(DELETE))
           .otherwise(F.lit(OTHER)))
    classified = step.select(*keep, "raw", cls.alias("line_class"), F.col("_w.k").alias("_k"))
    is_record = F.col("line_class").isin(STATUS, DELETE)
    return classified.select(*keep, "raw", "line_class", F.when(is_record, F.col("_k")).alias("_j"))


RECORD_COLUMNS = ("kind", "id", "user_id", "t", "lang", "created_at", "text", "raw")


def _record(is_status: Column) -> Column:
    j = F.col("_j")
    return F.struct(
        F.col("line_class").alias("kind"),
        F.when(is_status, j["id"]).otherwise(j["delete"]["status"]["id"]).alias("id"),
        F.when(is_status, j["user"]["id"]).otherwise(j["delete"]["status"]["user_id"]).alias("user_id"),
        digits_to_long(json_text(F.when(is_status, j["timestamp_ms"]).otherwise(j["delete"]["timestamp_ms"]))).alias("t"),
        json_text(F.when(is_status, j["lang"])).alias("lang"),
        json_text(F.when(is_status, j["created_at"])).alias("created_at"),
        json_text(F.when(is_status, j["text"])).alias("text"),
        F.col("raw").alias("raw"),
    )


def records_of(parsed_df: DataFrame, keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Status and deletion records of a :func:`parsed_lines` frame.

    Each line yields zero or one record through a generator.  Filters that callers put
    on record fields then stay above the parse, so the classifier runs once per line
    instead of being copied into every pushed-down predicate.
    """
    cls = F.col("line_class")
    one_or_none = F.when(cls.isin(STATUS, DELETE), F.array(_record(cls == STATUS)))
    return parsed_df.select(*keep, F.inline(one_or_none))


def outcomes(lines: DataFrame) -> DataFrame:
    """Each line's ``record`` (with its ``source``) or, if it has none, its ``reject``: source, line, reason."""
    cls = F.col("line_class")
    is_record, record = cls.isin(STATUS, DELETE), _record(cls == STATUS)
    return outcome(parsed_lines(lines), F.when(is_record, record.withField("source", F.col("source"))),
                   F.when(~is_record, F.struct("source", F.col("raw").alias("line"), cls.alias("reason"))))


def rejects_of(parsed_df: DataFrame, source_col: str = "source") -> DataFrame:
    """Lines of a :func:`parsed_lines` frame that are neither status nor deletion."""
    return (parsed_df.where(~F.col("line_class").isin(STATUS, DELETE))
            .select(F.col(source_col).alias("source"), F.col("raw").alias("line"),
                    F.col("line_class").alias("reason")))


def records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Typed records of the status and deletion lines, one per line, duplicates kept.

    Columns: the ``keep`` columns, ``kind``, ``id``, ``user_id``, ``t``, ``lang``,
    ``created_at``, ``text`` and ``raw`` (the line unchanged).  For deletions ``id`` and
    ``user_id`` come from ``delete.status`` and ``t`` from ``delete.timestamp_ms``; lang,
    created_at and text are null.  ``t`` is null unless the value is a JSON string of digits
    that fits a long.
    """
    return records_of(parsed_lines(lines, line_col, keep), keep)


def statuses(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Status records only (see :func:`records`)."""
    return records(lines, line_col, keep).where(F.col("kind") == STATUS)


def deletions(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Deletion records only (see :func:`records`)."""
    return records(lines, line_col, keep).where(F.col("kind") == DELETE)


def rejects(lines: DataFrame, line_col: str = "line", source_col: str = "source") -> DataFrame:
    """Lines that are neither status nor deletion, with their source and a reason."""
    return rejects_of(parsed_lines(lines, line_col, (source_col,)), source_col)


@dataclass(frozen=True)
class FeedParse:
    """Both outputs of parsing a feed: typed records and rejected lines."""

    records: DataFrame
    rejects: DataFrame


def parse_feed(lines: DataFrame, line_col: str = "line", source_col: str = "source") -> FeedParse:
    """Parse feed lines into typed records, setting aside every other line as a reject."""
    return FeedParse(records(lines, line_col, (source_col,)), rejects(lines, line_col, source_col))


def english_statuses(lines: DataFrame, lang: str = "en", line_col: str = "line") -> DataFrame:
    """Statuses whose ``lang`` equals ``lang`` exactly (case-sensitive), with ``t`` and ``text``."""
    return statuses(lines, line_col, keep=()).where(F.col("lang") == lang).select("id", "t", "text")
