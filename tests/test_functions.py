"""Column builders and window assignment on small literal inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.clock import (
    clock_to_epoch_ms, epoch_ms_to_local_text, hhmmss_valid, local_datetime_to_epoch_ms, utc_hour_label,
)
from eventlens.functions.numbers import decimal_int32, digits_to_long, lenient_long, strict_long
from eventlens.functions.text import regex_replace, split_lines, split_on_space, split_terms, strip_brackets
from eventlens.operators.windows import (
    WindowSpec, assign_windows, fill_scope, first_empty_window, pane_aggregate, window_ids,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_split_on_space_keeps_inner_and_leading_empties(spark):
    df = one_col(spark, [" a  b  ", "", "  ", "a\tb c", None, "x"])
    got = [r[0] for r in df.select(split_on_space(F.col("v"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "c"], None, ["x"]]


def test_split_lines_text_reader_semantics(spark):
    df = one_col(spark, ["a\nb", "a\r\nb\r\n", "a\rb\n\n", "", "\n", "x"])
    got = [r[0] for r in df.select(split_lines(F.col("v"))).collect()]
    assert got == [["a", "b"], ["a", "b"], ["a", "b", ""], [], [""], ["x"]]


def test_regex_replace_strips_spaces(spark):
    assert one_col(spark, ["a     b"]).select(regex_replace(F.col("v"), "[ ]*", "")).first()[0] == "ab"


def test_query_terms(spark):
    df = one_col(spark, ["[天气,北京]", "[a  b,,c ]", "no brackets", "[]"])
    got = [r[0] for r in df.select(split_terms(strip_brackets(F.col("v")))).collect()]
    assert got == [["天气", "北京"], ["a", "b", "c"], ["no", "brackets"], []]


def test_numbers(spark):
    df = one_col(spark, ["24011165741831064224", "0042", "-7", "", "1 ", "9223372036854775807", "+5"])
    rows = df.select(digits_to_long(F.col("v")), lenient_long(F.col("v")), decimal_int32(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [
        (None, None, None), (42, 42, 42), (None, -7, -7), (None, None, None), (None, None, None),
        (9223372036854775807, 9223372036854775807, None), (None, None, 5)]


def test_strict_long_raises_on_overflow(spark):
    with pytest.raises(Exception):
        one_col(spark, ["24011165741831064224"]).select(strict_long(F.col("v"))).collect()


def test_clock(spark):
    df = spark.createDataFrame([("2008-06-01", "00:01:00")], "d string, t string")
    r = df.select(clock_to_epoch_ms(F.to_date("d"), F.col("t"), 8),
                  local_datetime_to_epoch_ms(F.concat_ws(" ", "d", "t"), "yyyy-MM-dd HH:mm:ss", 8)).first()
    assert tuple(r) == (1212249660000, 1212249660000)
    r = spark.range(1).select(epoch_ms_to_local_text(F.lit(1554146018666), 0),
                              utc_hour_label(F.lit(1556605800659))).first()
    assert tuple(r) == ("2019-04-01 19:13:38", "2019-04-30 06:00")
    ok = one_col(spark, ["00:00:01", "24:00:01", "7:5:3", "", "23:59:59"]).select(hhmmss_valid(F.col("v")))
    assert [r[0] for r in ok.collect()] == [True, False, False, False, True]


TIMES = [99, 100, 105, 110, 119, 120, 145]
# Window boundary cases: (size, step, closed) -> members of windows 0..4 (origin 100).
BOUNDARIES = {
    (10, 10, "left"): [[100, 105], [110, 119], [120], [], [145]],
    (10, 10, "both"): [[100, 105, 110], [110, 119, 120], [120], [], [145]],
    (10, 10, "right"): [[105, 110], [119, 120], [], [], [145]],
    (20, 10, "left"): [[100, 105, 110, 119], [110, 119, 120], [120], [145], [145]],
    (10, 20, "left"): [[100, 105], [120], [145], [], []],
}


@pytest.mark.parametrize("case", list(BOUNDARIES))
def test_window_boundaries(spark, case):
    size, step, closed = case
    spec = WindowSpec(size, step, 100, closed)
    df = one_col(spark, TIMES, "long")
    got = {}
    for r in assign_windows(df, "v", spec).collect():
        got.setdefault(r.window_id, []).append(r.v)
    expected = {k: v for k, v in enumerate(BOUNDARIES[case]) if v}
    assert {k: sorted(v) for k, v in got.items()} == expected
    ids = [r[0] for r in df.select(window_ids(F.col("v"), spec)).collect()]
    assert sum(len(i) for i in ids) == sum(len(v) for v in expected.values())


def test_stop_at_first_empty_and_scope(spark):
    df = one_col(spark, TIMES, "long")
    spec = WindowSpec.tumbling(10, 100)
    w = assign_windows(df, "v", spec)
    kept = w.where(F.col("window_id") < first_empty_window(w))
    assert sorted(r.window_id for r in kept.collect()) == [0, 0, 1, 1, 2]
    scoped = assign_windows(df, "v", WindowSpec.tumbling(10, 100, end=115))
    assert sorted((r.window_id, r.v) for r in scoped.collect()) == [(0, 100), (0, 105), (1, 110), (1, 119)]
    empty = spark.createDataFrame([], "window_id long")
    assert spark.range(1).select(first_empty_window(empty)).first()[0] == 0


def test_fill_scope_reports_empty_windows(spark):
    spec = WindowSpec.tumbling(10, 100, end=150)
    counts = assign_windows(one_col(spark, TIMES, "long"), "v", spec).groupBy("window_id").count()
    got = sorted(tuple(r) for r in fill_scope(counts, spec, {"count": 0}).collect())
    assert got == [(0, 2), (1, 2), (2, 1), (3, 0), (4, 1)]


@pytest.mark.parametrize("size,step", [(20, 10), (60, 15), (35, 10), (10, 10), (10, 25)])
def test_panes_equal_direct_assignment(spark, size, step):
    import random
    rnd = random.Random(size * 100 + step)
    rows = [(rnd.randrange(0, 400), rnd.randrange(-50, 50)) for _ in range(300)] + [(100, 7), (100, 7)]
    df = spark.createDataFrame(rows, "ts long, value long")
    spec = WindowSpec(size, step, 40)
    direct = (assign_windows(df, "ts", spec).groupBy("window_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"),
                   F.min("value").alias("min_v"), F.max("value").alias("max_v")))
    assert sorted(tuple(r) for r in pane_aggregate(df, "ts", "value", spec).collect()) == \
        sorted(tuple(r) for r in direct.collect())


def test_window_spec_validation():
    with pytest.raises(ValueError):
        WindowSpec(0, 10, 0)
    with pytest.raises(ValueError):
        WindowSpec(10, -1, 0)
    with pytest.raises(ValueError):
        WindowSpec(10, 10, 0, closed="middle")
    assert WindowSpec(20, 10, 0).max_windows_per_row == 2
    assert WindowSpec(10, 20, 0).kind == "gapped"


def test_parse_schema_types(spark, data_root):
    from eventlens.plans import feed
    schema = feed.post_feed_parse(spark, f"{data_root}/sf0.001").schema
    assert [(f.name, f.dataType) for f in schema] == [
        ("source", T.StringType()), ("kind", T.StringType()), ("id", T.LongType()), ("user_id", T.LongType()),
        ("t", T.LongType()), ("lang", T.StringType()), ("created_at", T.StringType()), ("text", T.StringType()),
        ("raw", T.StringType())]


def test_gbk_validity_is_strict(spark):
    from eventlens.sources.search_log import checked
    # made-up click lines for the test: valid GBK, a stray 0xFF 0xFE tail, UTF-8 text, and
    # bytes that Java maps into a user-defined area
    good = "00:00:01\t1\t[天气]\t1\t1\ta.example/x".encode("gbk")
    lines = [good, good + b"\xff\xfe", "00:00:01\t1\t[大学]\t1\t1\tu".encode("utf-8"), good + b"\xaa\xa1"]
    df = spark.createDataFrame([("access_log.20080601.decode.filter", b) for b in lines], "source string, line binary")
    got = [r.outcome for r in checked(df).collect()]
    expected = []
    for b in lines:
        try:
            b.decode("gbk")
            expected.append("valid")
        except UnicodeDecodeError:
            expected.append("undecodable")
    assert got == expected
    assert got[0] == "valid" and got[1] == "undecodable"
