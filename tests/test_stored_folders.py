"""Tables stored as folders of part files, and values that fit no calendar."""

import json

from helpers import rows_of
from eventlens.plans import feed, pairs


def test_odd_feed_lines(spark, tmp_path):
    # lines made up for the test: a time in nanoseconds, and lines that are not one JSON object
    late = {"created_at": None, "id": 1, "user": {"id": 5}, "timestamp_ms": "1556605800000000000"}
    good = late | {"id": 2, "timestamp_ms": "1556605800000"}
    bad = ['{"created_at":null},"x":1', "{'created_at':null}", '{"created_at":"a\tb"}', '{"created_at":null}{"a":1}']
    rows = [("feed/2019-04-30/07.json", line) for line in [json.dumps(late), json.dumps(good), *bad]]
    spark.createDataFrame(rows, "source string, line string").write.parquet(f"{tmp_path}/post_feed.parquet")
    assert [tuple(r)[1:] for r in feed.feed_hourly_volume(spark, str(tmp_path)).collect()] == [(1, 0, 1)]
    assert [tuple(r)[1:] for r in feed.feed_late_arrivals(spark, str(tmp_path)).collect()] == [(1, 1)]
    assert feed.feed_hot_accounts(spark, str(tmp_path)).count() == 1
    summary = feed.feed_validation_summary(spark, str(tmp_path)).first()
    assert (summary.statuses, summary.malformed) == (2, 4)
    assert feed.post_feed_rejects(spark, str(tmp_path)).count() == 4 and feed.post_feed_parse(spark, str(tmp_path)).count() == 2


def test_sums_beyond_64_bits_are_null(spark, tmp_path):
    # pairs made up for the test: the largest values and the latest time that fit
    lines = [("a", f"{2**63 - 1}-1556605800000"), ("a", "1-1556605800000"), ("a", f"3-{2**63 - 1}")]
    spark.createDataFrame(lines, "source string, line string").write.parquet(f"{tmp_path}/pair_lines.parquet")
    first, late = sorted(rows_of(pairs.pair_tumbling_windows(spark, str(tmp_path))))
    assert first == (0, 1556605800000, 1556605860000, 2, None, 1, 2**63 - 1)
    assert late[2:] == (None, 1, 3, 3, 3)
    assert pairs.pair_sliding_windows(spark, str(tmp_path)).where("window_id = 0").first().total is None
