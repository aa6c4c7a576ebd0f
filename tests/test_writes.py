"""Jobs that write: restartable streams, staged archive loads, per-day replacement,
resumable window units and per-run outputs."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import brute
from helpers import assert_same_bag, rows_of
from eventlens.operators.windows import WindowSpec
from eventlens.plans import corpus, feed, pairs, search
from eventlens.sinks.time_store import TimeStore


def chunked_copy(data_dir, table, folder, parts):
    """Write the table as ``parts`` files, as lines arriving over time."""
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return t.schema, paths


def stage(folder, files):
    """Expose only ``files`` to the stream by moving them into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        os.rename(f, f"{folder}/{os.path.basename(f)}")


def test_time_store_opens_only_the_files_of_a_range(spark, tmp_path):
    """Rows before the origin, on borders and far away, read back by ranges that need not fit the buckets."""
    times = [-25, -1, 0, 9, 10, 19, 35, 35, 10**12]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate([*times, None])], "t long, v int")
    store = TimeStore.of(rows, str(tmp_path), "t", WindowSpec(15, 10, 0))
    assert store.buckets == [-3, -1, 0, 1, 3, 10**11] and store.windows() == [0, 1, 2, 3, 10**11 - 1, 10**11]
    for start, end in ((-30, 0), (0, 10), (5, 36), (36, 10**12), (10**12, 10**12 + 1)):
        found = store.load(start, end)
        assert sorted(r.t for r in found.collect()) == [t for t in times if start <= t < end]
        assert len(found.inputFiles()) <= 4
    assert TimeStore.of(rows.where("v < 0"), str(tmp_path), "t", store.spec).buckets == store.buckets


def test_per_run_output_refuses_to_overwrite(spark, data_root, tmp_path):
    from eventlens.sinks.text import write_run_output
    counts = corpus.corpus_word_counts(spark, f"{data_root}/sf0.001")
    path = write_run_output(counts, str(tmp_path / "counts-"), 1)
    assert spark.read.parquet(path).count() == counts.count()
    with pytest.raises(Exception):
        write_run_output(counts, str(tmp_path / "counts-"), 1)


def test_parse_jobs_write_their_rejects(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    for job, rejects in ((feed.post_feed_parse, feed.post_feed_rejects), (search.search_log_parse, search.search_log_rejects),
                         (pairs.pair_lines_parse, pairs.pair_lines_rejects)):
        folder = str(tmp_path / job.__name__)
        job(spark, data_dir, folder)
        assert_same_bag(rows_of(spark.read.parquet(folder).where("rejected = 'true'").select("reject.*")), rows_of(rejects(spark, data_dir)), job.__name__)
    search.user_activity_span(spark, data_dir, folder=str(tmp_path / "span"))
    found = spark.read.parquet(str(tmp_path / "span")).where("rejected = 'true'").select("reject.*")
    assert_same_bag(rows_of(found), rows_of(search.search_log_rejects(spark, data_dir).where("reason != 'bad_number'")), "span")
