"""Archive upkeep, user history, threads and hashtags against plain-Python models."""

import collections
import itertools
import json
import re

import pytest
from pyspark import StorageLevel

import brute
from helpers import assert_same_bag, rows_of
from eventlens.plans import archive_upkeep, corpus, feed, raw_files, social, users
from eventlens.sinks import stored

SCALES = ["odd", "sf0.001"]


@pytest.fixture(params=SCALES)
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_export_is_in_key_order(spark, data_dir, tmp_path):
    cells = sorted((c[0].encode(), c[4], c[3]) for c in rows_of(archive_upkeep.post_cells(archive_upkeep.read_table(spark, data_dir, "post_feed")).cells))
    out = archive_upkeep.archive_sorted_export(spark, data_dir, str(tmp_path / "x"))
    assert sorted(rows_of(out)) == [(i + 1, k.decode(), t, v) for i, (k, v, t) in enumerate(cells)]


def test_longer_ids_are_other_users(spark):
    # cells made up for the test: the second key begins like one of user 12
    rows = [("a12500", 500, b"x"), ("a125500", 500, b"y"), ("b12500", 500, b"z"), ("a12500", 2500, b"w")]
    found = archive_upkeep.cells_of_users(spark.createDataFrame(rows, "row_key string, version long, value binary"), [12])
    assert sorted(r.row_key for r in found.collect()) == ["a12500", "b12500"]


def test_receipt_audit(spark, data_dir):
    lines, receipts = collections.Counter(), collections.Counter()
    for r in brute.table(data_dir, "post_feed"):
        kind, o = brute.classify(r["line"])
        stamp = brute.get(o, *{"status": ["timestamp_ms"], "delete": ["delete", "timestamp_ms"]}[kind]) if kind in ("status", "delete") else None
        lines[r["source"], stamp if isinstance(stamp, str) else None] += 1
    for r in brute.table(data_dir, "feed_receipts"):
        receipts[r["source"], r["timestamp_ms"]] += 1
    total = lambda c, source: sum(n for (s, _), n in c.items() if s == source)
    expected = [(s, total(lines, s), total(receipts, s), total(receipts - lines, s), total(lines - receipts, s)) for s in {s for s, _ in [*lines, *receipts]}]
    assert_same_bag(rows_of(feed.feed_receipt_audit(spark, data_dir)), expected)


def test_inverted_index(spark, data_dir):
    index = collections.defaultdict(collections.Counter)
    for r in brute.table(data_dir, "corpus_files"):
        for word in re.findall(r"[^ \n\r]+", r["body"] or ""):
            index[word][r["path"]] += 1
    expected = [(w, *zip(*sorted(c.items(), key=lambda x: x[0].encode()))) for w, c in index.items()]
    assert_same_bag(rows_of(corpus.corpus_inverted_index(spark, data_dir)), expected)


def test_refinements(spark, data_dir):
    per_user = collections.defaultdict(set)
    for r in log_clicks(spark, data_dir):
        q = r.query[1:] if r.query.startswith("[") else r.query
        per_user[r.user_id].add((r.click_ms, (q[:-1] if q.endswith("]") else q).strip(" ").encode()))
    users_of = collections.defaultdict(set)
    for user, clicks in per_user.items():
        for (t, a), (u, b) in itertools.pairwise(sorted(clicks)):
            if a != b and u - t <= 30 * 60_000:
                users_of[a, b].add(user)
    expected = []
    for a in {a for a, _ in users_of}:
        after = sorted((-len(who), b) for (x, b), who in users_of.items() if x == a)[:10]
        expected += [(a.decode(), i + 1, b.decode(), -n) for i, (n, b) in enumerate(after)]
    assert_same_bag(rows_of(users.query_refinements(spark, data_dir)), expected)


def test_versions_and_rollback(spark, data_dir, tmp_path):
    table = str(tmp_path / "t")
    rows = archive_upkeep.archive_version_history(spark, data_dir, table).orderBy("version").collect()
    assert [r.version for r in rows] == list(range(1, len(rows) + 1))
    assert [r.current for r in rows] == [False] * (len(rows) - 1) + [True]
    assert sum(r.cells + r.rejects for r in rows) == len(brute.table(data_dir, "post_feed"))
    assert [r.published_at for r in rows] == sorted(r.published_at for r in rows)
    stored.make_current(spark, table, 1)
    assert [r.version for r in stored.version_history(spark, table).collect() if r.current] == [1]
    assert archive_upkeep.read_archive(spark, table).count() == stored.read_version(spark, table, 1).count() == rows[0].cells


def test_arrival_delays(spark, data_dir):
    delays = collections.defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/feed_receipts.parquet").collect():
        if r.received_ms is not None and brute.as_dec(r.timestamp_ms) is not None:
            delays[r.source].append(r.received_ms - int(r.timestamp_ms))
    got = feed.feed_arrival_delay_quantiles(spark, data_dir).collect()
    assert {r.source: r.n for r in got} == {k: len(v) for k, v in delays.items()}
    for r in got:
        for q, x in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            v, n = delays[r.source], r.n
            assert sum(d <= x for d in v) >= q * n - 0.001 * n - 1 and sum(d < x for d in v) <= q * n + 0.001 * n + 1


def log_clicks(spark, data_dir):
    return users._clicks(spark, data_dir).collect()


def test_preferred_site(spark, data_dir):
    seen = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in log_clicks(spark, data_dir):
        q = r.query[1:] if r.query.startswith("[") else r.query
        q = (q[:-1] if q.endswith("]") else q).strip(" ")
        seen[q][r.url.split("/")[0]].add(r.user_id)
    expected = []
    for q, sites in seen.items():
        site, who = min(sites.items(), key=lambda x: (-len(x[1]), x[0].encode()))
        expected.append((q, len(set().union(*sites.values())), site, len(who)))
    assert_same_bag(rows_of(users.query_preferred_site(spark, data_dir)), expected)


def test_cohorts(spark, data_dir):
    days = collections.defaultdict(set)
    for r in log_clicks(spark, data_dir):
        days[r.user_id].add(r.day)
    every = set().union(*days.values())
    expected = []
    for first in {min(d) for d in days.values()}:
        cohort = [d for d in days.values() if min(d) == first]
        expected += [(first, day, len(cohort), sum(day in d for d in cohort)) for day in every if day >= first]
    assert_same_bag(rows_of(users.user_retention_cohorts(spark, data_dir)), expected)


def test_query_history(spark, data_root, tmp_path):
    data_dir, table = f"{data_root}/odd", str(tmp_path / "h")
    first = collections.defaultdict(dict)
    for r in log_clicks(spark, data_dir):
        first[r.user_id][r.query] = min(r.click_ms, first[r.user_id].get(r.query, r.click_ms))
    expected = []
    for user, queries in first.items():
        order = sorted(queries, key=lambda q: (queries[q], q.encode()))
        expected.append((user, tuple(order), tuple(queries[q] for q in order)))
    for _ in range(2):  # merging every file again changes nothing
        assert_same_bag(rows_of(users.user_query_history(spark, data_dir, table)), expected)


def test_histories_are_shuffled_once(spark):
    history = spark.createDataFrame([("a", ["x", "y"], [5, 7]), ("b", ["x"], [1]), (None, ["z"], [2])], users.HISTORY)
    first = spark.createDataFrame([("a", "y", 3), ("a", "w", 5), ("c", "x", 4), ("c", "x", 4), (None, "z", 1)], "user_id string, query string, first_ms bigint")
    merged = users.merge_queries(history, first)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert_same_bag(rows_of(merged), [("a", ("y", "w", "x"), (3, 5, 5)), ("b", ("x",), (1,)), ("c", ("x",), (4,)), (None, ("z",), (1,))])
    assert rows_of(users.merge_queries(history.where("false"), first.where("false"))) == []


def test_threads(spark, data_dir):
    posts = [json.loads(r["raw"]) for r in feed.post_feed_parse(spark, data_dir).collect() if r.kind == "status"]
    posts = [p for p in posts if brute.as_int(p.get("id")) is not None]
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for p in posts:
        to = brute.as_int(p.get("in_reply_to_status_id"))
        if to is not None and to != p["id"]:
            a, b = sorted((find(p["id"]), find(to)))
            root[b] = a
    groups = collections.defaultdict(list)
    for p in posts:
        if p["id"] in root:
            groups[find(p["id"])].append(p)
    expected = []
    for thread, ps in groups.items():
        times = [t for t in (brute.as_dec(p.get("timestamp_ms")) for p in ps) if t is not None]
        who = {brute.as_int(brute.get(p, "user", "id")) for p in ps} - {None}
        expected.append((thread, len({p["id"] for p in ps}), len(who), min(times, default=None), max(times, default=None)))
    assert_same_bag(rows_of(social.reply_threads(spark, data_dir)), expected)


def test_reply_influence(spark, data_dir):
    posts = [(json.loads(p["raw"]), p) for p in brute.statuses(data_dir) if None not in (p["id"], p["user_id"], p["t"])]
    authors, links = collections.defaultdict(set), collections.defaultdict(set)
    for _, p in posts:
        authors[p["id"]].add(p["user_id"])
    for o, p in posts:
        for b in authors.get(brute.as_int(o.get("in_reply_to_status_id")), set()) - {p["user_id"]}:
            for k in brute.window_members(p["t"], 1556605800000, 3_600_000, 600_000):
                links[k].add((p["user_id"], b))
    expected = {(1556605800000 + k * 600_000, u): r for k, found in links.items() for u, r in page_rank(found).items()}
    assert expected
    # storage options must not change the result; one scale runs with the defaults, the other with these
    options = {} if data_dir.endswith("odd") else {"keep": 1, "max_partitions": 1, "storage_level": StorageLevel.DISK_ONLY}
    got = {(r.window_start, r.user_id): r["rank"] for r in social.window_reply_influence(spark, data_dir, **options).collect()}
    assert got == pytest.approx(expected, rel=1e-7)


def test_ranks_of_circles_and_chains(spark, tmp_path):
    # links made up for the test: a circle, a chain that is longer than one plan, a popular user, a repeated link
    links = {(1, 2), (2, 3), (3, 1), *((i, i + 1) for i in range(10, 40)), *((i, 5) for i in range(50, 60)), (5, 1)}
    frame = spark.createDataFrame([(w, a, b) for w in (0, 7) for a, b in links for _ in range(1 + (a == 1))], "window_id long, a long, b long")
    got = {(r.window_id, r.user_id): r["rank"] for r in social.rank_by_links(frame, str(tmp_path)).collect()}
    assert got == pytest.approx({(w, u): r for w in (0, 7) for u, r in page_rank(links).items()}, rel=1e-7)


def test_ranking_steps_pass_on_only_what_changes(spark, tmp_path):
    """Users whom nobody links to are done with at once, however many steps a circle of links takes."""
    # links made up for the test: many users reply to a few of a circle
    links = spark.range(100, 20_100).selectExpr("0L as window_id", "id as a", "id % 3 as b") \
        .union(spark.range(3).selectExpr("0L", "id", "(id + 1) % 3"))
    jvm, store = spark._jvm, spark.sparkContext._jsc.sc().statusStore()

    def shuffled():
        stages = store.stageList(None, False, False, spark.sparkContext._gateway.new_array(jvm.double, 0), None)
        return {stages.apply(i).stageId(): stages.apply(i).shuffleWriteRecords() for i in range(stages.size())}

    before = shuffled()
    ranks = social.rank_by_links(links, str(tmp_path))
    after = shuffled()
    assert sum(after[k] for k in after.keys() - before.keys()) <= 20 * 20_003
    assert ranks.count() == 20_003


def page_rank(links):
    """Ranks by repeating their definition, with the ranks of users without links shared among all."""
    out = collections.Counter(a for a, _ in links)
    users = {u for link in links for u in link}
    rank = dict.fromkeys(users, 1 / len(users))
    for _ in range(200):
        loose = sum(r for u, r in rank.items() if u not in out)
        new = dict.fromkeys(users, (0.15 + 0.85 * loose) / len(users))
        for a, b in links:
            new[b] += 0.85 * rank[a] / out[a]
        rank = new
    return rank


def test_search_segments(spark, data_dir):
    vectors = collections.defaultdict(collections.Counter)
    for c in brute.clicks(data_dir):
        query = c["query"].removeprefix("[").removesuffix("]")
        vectors[c["user_id"]].update(t for t in re.split("[ ,]+", query) if t)
    vectors = {u: {t: n / sum(x * x for x in v.values()) ** 0.5 for t, n in v.items()} for u, v in vectors.items() if v}
    segments = dict(rows_of(users.search_user_segments(spark, data_dir)))
    assert segments.keys() == vectors.keys() and set(segments.values()) <= set(range(20))

    def mean(members):
        total = collections.Counter()
        for u in members:
            total.update(vectors[u])
        return {t: x / len(members) for t, x in total.items()}

    def distance(v, centre):
        return 1 - 2 * sum(x * centre.get(t, 0) for t, x in v.items()) + sum(x * x for x in centre.values())

    members = collections.defaultdict(list)
    for u, s in segments.items():
        members[s].append(u)
    centres, overall = {s: mean(m) for s, m in members.items()}, mean(list(vectors))
    own = {u: distance(v, centres[segments[u]]) for u, v in vectors.items()}
    nearer = sum(min(distance(v, c) for c in centres.values()) < own[u] - 1e-9 for u, v in vectors.items())
    assert nearer <= 0.01 * len(vectors)
    assert sum(own.values()) <= 0.8 * sum(distance(v, overall) for v in vectors.values())


def test_import_takes_each_file_once(spark, tmp_path):
    # files made up for the test
    files = {"feed/2019-04-30/06 +%.json": b'{"a":1}\r\n\n{"b":2}', "clicks/a.log": "中文\t1\n".encode("gbk"), "text/empty": b"", "text/x": b"a\rb\n"}
    for name, data in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    expected = [("feed", "2019-04-30/06 +%.json", b'{"a":1}'), ("feed", "2019-04-30/06 +%.json", b""), ("feed", "2019-04-30/06 +%.json", b'{"b":2}'),
                ("clicks", "a.log", "中文\t1".encode("gbk")), ("text", "x", b"a"), ("text", "x", b"b")]
    for _ in range(2):
        assert_same_bag(rows_of(raw_files.import_new_files(spark, str(tmp_path / "in"), str(tmp_path / "t"))), expected)
    (tmp_path / "in/text/new").write_bytes(b"c")
    assert_same_bag(rows_of(raw_files.import_new_files(spark, str(tmp_path / "in"), str(tmp_path / "t"))), [*expected, ("text", "new", b"c")])
    assert raw_files.feed_lines(spark, str(tmp_path / "t")).count() == 3 and raw_files.click_lines(spark, str(tmp_path / "t")).count() == 1


def test_import_of_many_small_files_takes_few_tasks(spark, tmp_path):
    """What tasks report to the driver must not grow with the number of files."""
    (tmp_path / "in/text").mkdir(parents=True)
    for i in range(150):
        (tmp_path / f"in/text/{i}").write_text(f"line {i}\n")
    jvm, store = spark._jvm, spark.sparkContext._jsc.sc().statusStore()

    def tasks():
        stages = store.stageList(None, False, False, spark.sparkContext._gateway.new_array(jvm.double, 0), None)
        return {stages.apply(i).stageId(): stages.apply(i).numTasks() for i in range(stages.size())}

    before = tasks()
    raw_files.import_new_files(spark, str(tmp_path / "in"), str(tmp_path / "t"), ("text",))
    after = tasks()
    assert max(after[k] for k in after.keys() - before.keys()) <= 64
    assert raw_files.read_lines(spark, str(tmp_path / "t"), ("text",)).count() == 150
    assert spark.conf.get("spark.sql.files.openCostInBytes") != "256k"
