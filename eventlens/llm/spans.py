"""Places of pattern matches in texts, from Spark's own string and array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART = 256
KIND = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as structs of start, end and value.

    Offsets count code points from 0, the end not included.  They are the running sum of the
    lengths of the matches and of what lies between them.  The sum is taken in parts of 256
    matches, so a text's cost stays in proportion to its matches.
    """
    first = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value")))
    steps = F.filter(F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, F.lit(pattern), -1),
                                lambda value, gap: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value"))),
                     lambda s: s["value"].isNotNull())

    def add(found: Column, step: Column) -> Column:
        start = F.element_at(found, -1)["end"] + step["gap"]
        return F.concat(found, F.array(F.struct(start.alias("start"), (start + step["size"]).alias("end"), step["value"].alias("value"))))

    def add_part(state: Column, part: Column) -> Column:
        last = F.slice(F.element_at(state["found"], -1), -1, 1)
        part = F.aggregate(F.slice(state["steps"], part * PART + 1, PART), last, add)
        return F.struct(state["steps"].alias("steps"), F.concat(state["found"], F.array(part)).alias("found"))

    parts = F.sequence(F.lit(0), F.floor(F.size(steps) / PART).cast("int"))
    sums = F.aggregate(parts, F.struct(steps.alias("steps"), F.array(first).alias("found")), add_part, lambda s: s["found"])
    whole = F.flatten(F.transform(sums, lambda part: F.slice(part, 2, PART)))
    return F.when(F.rlike(text, F.lit(pattern)), whole).otherwise(F.array().cast(KIND))


def of_kind(found: Column, kind: str) -> Column:
    """Matches with their kind in front."""
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))


def listed(found: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ",")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def number_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda m: m["kind"] == kind)).cast("long")
