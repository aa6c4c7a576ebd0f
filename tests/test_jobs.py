"""Every job against its plain-Python model on small tables, dirty ones included."""

import json

import pytest

import brute
from helpers import rows_of
from eventlens.plans import feed, pairs, search, sequences
SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_distinct_users(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    exact = {r[0]: (r[2], r[1]) for r in brute.daily_distinct_users(data_dir)}
    got = search.approx_daily_distinct_users(spark, data_dir).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        users, clicks = exact[r.day]
        assert r.clicks == clicks
        assert abs(r.users_est - users) <= 0.05 * users


@pytest.mark.parametrize("scale", SCALES)
def test_approx_window_distinct_posters(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    exact = brute.exact_window_posters(data_dir)
    got = feed.approx_window_distinct_posters(spark, data_dir).collect()
    assert {r.window_start for r in got} == set(exact)
    for r in got:
        users, statuses = exact[r.window_start]
        assert r.statuses == statuses
        assert abs(r.users_est - users) <= 0.05 * users


@pytest.mark.parametrize("scale", SCALES)
def test_approx_pair_value_quantiles(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    exact = brute.pair_values_by_hour(data_dir)
    got = pairs.approx_pair_value_quantiles(spark, data_dir).collect()
    assert {r.hour_start for r in got} == set(exact)
    for r in got:
        vals = exact[r.hour_start]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            c = sum(1 for x in vals if x <= v)
            assert q * n - 0.01 * n <= c <= q * n + 0.01 * n + 1, (q, v, c, n)
            assert v in vals


def test_window_sequence_covers_every_pair(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    windows = {}
    for _, v, t in brute.pairs(data_dir):
        if t >= pairs.PAIR_ORIGIN_MS:
            windows.setdefault((t - pairs.PAIR_ORIGIN_MS) // 600_000, []).append(v)
    expected = [(k, pairs.PAIR_ORIGIN_MS + k * 600_000, pairs.PAIR_ORIGIN_MS + (k + 1) * 600_000, len(vs), sum(vs),
                 len(set(vs) & set(windows.get(k - 1, [])))) for k, vs in sorted(windows.items())]
    assert rows_of(sequences.window_sequence_custom_loader(spark, data_dir)) == expected


@pytest.fixture(scope="module")
def mistyped(tmp_path_factory, spark):
    """A feed made up for the test, in which some values have another JSON type than usual."""
    status = {"created_at": "Tue Apr 30 06:30:00 +0000 2019", "id": 1, "text": "a b " * 6, "lang": "en", "user": {"id": 7}, "timestamp_ms": "1556605801000"}
    notice = {"status": {"id": 1, "user_id": 7}, "timestamp_ms": "1556605809000"}
    odd = [{}, {"timestamp_ms": 1556605801000}, {"timestamp_ms": 1556605801000.0}, {"text": {"b": "a"}}, {"text": 5}, {"text": True}, {"text": ["a"]},
           {"lang": ["en"]}, {"lang": 1}, {"lang": None}, {"id": "1"}, {"id": 2.5}, {"user": "7"}, {"user": {"id": "7"}}, {"created_at": 3},
           {"text": "é\n\"b\" "}, {"id": 2**70}]
    lines = [json.dumps(status | {"id": 10 + i} | new) for i, new in enumerate(odd)]
    lines += [json.dumps({"delete": notice | new}) for new in ({}, {"timestamp_ms": 5}, {"status": 3}, {"status": {"id": "1"}})]
    folder = str(tmp_path_factory.mktemp("mistyped"))
    spark.createDataFrame([("feed/2019-04-30/08.json", x) for x in lines], "source string, line string").coalesce(1).write.parquet(f"{folder}/post_feed.parquet")
    return folder
