"""Plain-Python model of every job's result, computed row by row without Spark.

Used by the tests as an independent statement of what every job returns.  It reads the
same Parquet tables with pyarrow and follows each job's definition directly.
"""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json
import re

import pyarrow.parquet as pq

I64 = 2 ** 63
MIN_MS, HOUR_MS, DAY_MS = 60_000, 3_600_000, 86_400_000


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


# ---------------------------------------------------------------- text helpers
def java_split_space(s):
    if s == "":
        return [""]
    r = s.rstrip(" ")
    return [] if r == "" else r.split(" ")


def lines_of(body):
    parts = re.split(r"\r\n|\r|\n", body)
    if parts[-1] == "":
        parts = parts[:-1]
    return parts


# ---------------------------------------------------------------- feed
def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -I64 <= v < I64 else None


def as_dec(v):
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v) and int(v) < I64:
        return int(v)
    return None


def get(o, *path):
    for p in path:
        if not isinstance(o, dict):
            return None
        o = o.get(p)
    return o


def as_str(v):
    return v if isinstance(v, str) else None


def classify(line):
    if re.fullmatch(r"[ \t\r\n]*", line):
        return "blank", None
    try:
        o = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(o, dict):
        return "malformed", None
    if "created_at" in o:
        return "status", o
    if "delete" in o:
        return "delete", o
    return "other", o


def feed_records(data_dir):
    out = []
    for r in table(data_dir, "post_feed"):
        cls, o = classify(r["line"])
        if cls == "status":
            out.append(dict(source=r["source"], kind="status", id=as_int(o.get("id")),
                            user_id=as_int(get(o, "user", "id")), t=as_dec(o.get("timestamp_ms")),
                            lang=as_str(o.get("lang")), created_at=as_str(o.get("created_at")),
                            text=as_str(o.get("text")), raw=r["line"]))
        elif cls == "delete":
            out.append(dict(source=r["source"], kind="delete", id=as_int(get(o, "delete", "status", "id")),
                            user_id=as_int(get(o, "delete", "status", "user_id")),
                            t=as_dec(get(o, "delete", "timestamp_ms")), lang=None, created_at=None, text=None,
                            raw=r["line"]))
    return out


def statuses(data_dir):
    return [r for r in feed_records(data_dir) if r["kind"] == "status"]


def en_timed(data_dir):
    return [r for r in statuses(data_dir) if r["lang"] == "en" and r["t"] is not None]


WWF_O, WWF_S = 1556605800659, 29499


def window_word_counts(data_dir):
    win = collections.defaultdict(list)
    for r in en_timed(data_dir):
        if r["t"] >= WWF_O:
            win[(r["t"] - WWF_O) // WWF_S].append(r["text"])
    k_stop = 0
    while k_stop in win:
        k_stop += 1
    c = collections.Counter()
    for k in range(k_stop):
        for tx in win[k]:
            for w in java_split_space(tx) if tx is not None else []:
                c[(k, w)] += 1
    return [(k, WWF_O + WWF_S * k, w, n) for (k, w), n in c.items()]


def windowed_word_freq(data_dir):
    c = collections.Counter()
    for k, s, w, n in window_word_counts(data_dir):
        c[w] += n
    return [(w, n) for w, n in c.items() if n > 5]


def english_word_totals(data_dir):
    c = collections.Counter()
    for r in statuses(data_dir):
        if r["lang"] == "en" and r["text"] is not None:
            c.update(java_split_space(r["text"]))
    return [(w, n) for w, n in c.items() if n > 5]


def sliding_window_word_counts(data_dir):
    o = 1556605800000
    c = collections.Counter()
    for r in en_timed(data_dir):
        t = r["t"]
        if t < o or r["text"] is None:
            continue
        toks = java_split_space(r["text"])
        for k in range(max(0, (t - o - 300000) // 60000 + 1), (t - o) // 60000 + 1):
            for w in toks:
                c[(o + 60000 * k, w)] += 1
    return [(s, w, n) for (s, w), n in c.items()]


def post_tokens(data_dir):
    return [(r["id"], i, tok) for r in statuses(data_dir) if r["text"] is not None
            for i, tok in enumerate(java_split_space(r["text"]))]


def post_feed_parse(data_dir):
    return [tuple(r[c] for c in ("source", "kind", "id", "user_id", "t", "lang", "created_at", "text", "raw"))
            for r in feed_records(data_dir)]


def feed_validation_summary(data_dir):
    per = collections.defaultdict(lambda: collections.Counter())
    distinct = collections.defaultdict(set)
    for r in table(data_dir, "post_feed"):
        cls, _ = classify(r["line"])
        per[r["source"]][cls] += 1
        per[r["source"]]["lines"] += 1
        distinct[r["source"]].add(r["line"])
    return [(s, c["lines"], c["status"], c["delete"], c["other"], c["malformed"], c["blank"],
             c["lines"] - len(distinct[s])) for s, c in per.items()]


def post_lang_counts(data_dir):
    lines, ids = collections.Counter(), collections.defaultdict(set)
    for r in statuses(data_dir):
        lines[r["lang"]] += 1
        if r["id"] is not None:
            ids[r["lang"]].add(r["id"])
    return [(k, n, len(ids[k])) for k, n in lines.items()]


def hour_label(t):
    d = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)
    return d.strftime("%Y-%m-%d %H:00")


def feed_hourly_volume(data_dir):
    st, de, us = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for r in feed_records(data_dir):
        if r["t"] is None:
            continue
        h = hour_label(r["t"])
        if r["kind"] == "status":
            st[h] += 1
            if r["user_id"] is not None:
                us[h].add(r["user_id"])
        else:
            de[h] += 1
    return [(h, st[h], de[h], len(us[h])) for h in set(st) | set(de)]


def feed_late_arrivals(data_dir):
    c = collections.Counter()
    for r in feed_records(data_dir):
        if r["t"] is None:
            continue
        m = re.search(r"feed/(\d{4})-(\d{2})-(\d{2})/(\d{2})\.json$", r["source"])
        f = int(dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), tzinfo=dt.timezone.utc).timestamp()) * 1000
        e = r["t"] - r["t"] % HOUR_MS
        late = (f - e) // HOUR_MS
        if late >= 1:
            c[(r["source"], late)] += 1
    return [(s, h, n) for (s, h), n in c.items()]


def _utf8(s):
    return s.encode("utf-8", "surrogatepass")


def _first_copy(rows):
    by = collections.defaultdict(list)
    for r in rows:
        by[r["id"]].append(r)
    out = {}
    for i, rs in by.items():
        best = min(rs, key=lambda r: _utf8(r["raw"]))
        out[i] = (best, len(rs))
    return out


def feed_dedupe(data_dir):
    st = [r for r in statuses(data_dir) if r["id"] is not None]
    return [(i, b["user_id"], b["t"], b["raw"], n) for i, (b, n) in _first_copy(st).items()]


def deleted_status_match(data_dir):
    recs = [r for r in feed_records(data_dir) if r["id"] is not None and r["t"] is not None]
    posted, deleted = {}, {}
    for r in recs:
        if r["kind"] == "status":
            cur = posted.get(r["id"])
            if cur is None or (r["t"], r["user_id"] is not None, r["user_id"] or 0) < cur[:3]:
                posted[r["id"]] = (r["t"], r["user_id"] is not None, r["user_id"] or 0, r["user_id"])
        else:
            deleted[r["id"]] = min(deleted.get(r["id"], r["t"]), r["t"])
    return [(i, p[3], p[0], deleted[i], deleted[i] - p[0]) for i, p in posted.items() if i in deleted]


def posts_without_deletion(data_dir):
    recs = feed_records(data_dir)
    gone = {r["id"] for r in recs if r["kind"] == "delete" and r["id"] is not None}
    st = [r for r in recs if r["kind"] == "status" and r["id"] is not None and r["id"] not in gone]
    return [(i, b["user_id"], b["t"], b["raw"]) for i, (b, n) in _first_copy(st).items()]


def post_user_span(data_dir):
    t, ids = {}, collections.defaultdict(set)
    for r in statuses(data_dir):
        if r["user_id"] is None or r["t"] is None:
            continue
        lo, hi = t.get(r["user_id"], (r["t"], r["t"]))
        t[r["user_id"]] = (min(lo, r["t"]), max(hi, r["t"]))
        if r["id"] is not None:
            ids[r["user_id"]].add(r["id"])
    return [(u, lo, hi, hi - lo, len(ids[u])) for u, (lo, hi) in t.items()]


def exact_window_posters(data_dir):
    users, n = collections.defaultdict(set), collections.Counter()
    for r in statuses(data_dir):
        if r["user_id"] is None or r["t"] is None:
            continue
        w = r["t"] - r["t"] % MIN_MS
        users[w].add(r["user_id"])
        n[w] += 1
    return {w: (len(users[w]), n[w]) for w in n}


def english_tokens(data_dir):
    c = collections.Counter()
    for r in statuses(data_dir):
        if r["lang"] == "en" and r["text"] is not None:
            c.update(java_split_space(r["text"]))
    return c


# ---------------------------------------------------------------- search log
def int32(s):
    return re.fullmatch(r"[+-]?[0-9]+", s) is not None and -2 ** 31 <= int(s) < 2 ** 31


def sl_outcome(b):
    if len(b) == 0:
        return "empty", None
    try:
        s = b.decode("gbk")
    except UnicodeDecodeError:
        return "undecodable", None
    f = s.split("\t")
    if len(f) != 6:
        return "bad_fields", None
    if not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", f[0]):
        return "bad_time", f
    if not (int32(f[3]) and int32(f[4])):
        return "bad_number", f
    return "valid", f


def sl_day(source):
    m = re.search(r"access_log\.(\d{8})\.decode\.filter", source)
    return dt.date(int(m[1][:4]), int(m[1][4:6]), int(m[1][6:]))


def click_ms(day, hms):
    h, m, s = (int(x) for x in hms.split(":"))
    return ((day - dt.date(1970, 1, 1)).days * 86400 + h * 3600 + m * 60 + s - 8 * 3600) * 1000


def clicks(data_dir, numbers=False):
    out = []
    for r in table(data_dir, "search_log"):
        o, f = sl_outcome(bytes(r["line"]))
        if o == "valid" or (o == "bad_number" and not numbers):
            d = sl_day(r["source"])
            out.append(dict(source=r["source"], day=d, access_time=f[0], user_id=f[1], query=f[2],
                            result_rank=int(f[3]) if int32(f[3]) else None,
                            click_no=int(f[4]) if int32(f[4]) else None, url=f[5], click_ms=click_ms(d, f[0])))
    return out


def search_log_parse(data_dir):
    return [(c["day"], c["access_time"], c["user_id"], c["query"], c["result_rank"], c["click_no"], c["url"],
             c["click_ms"]) for c in clicks(data_dir, True)]


def search_log_validation_summary(data_dir):
    per, distinct = collections.defaultdict(collections.Counter), collections.defaultdict(set)
    for r in table(data_dir, "search_log"):
        b = bytes(r["line"])
        o, _ = sl_outcome(b)
        per[r["source"]][o] += 1
        per[r["source"]]["lines"] += 1
        distinct[r["source"]].add(b)
    keys = ("valid", "empty", "undecodable", "bad_fields", "bad_time", "bad_number")
    return [(s, c["lines"], *[c[k] for k in keys], c["lines"] - len(distinct[s])) for s, c in per.items()]


def daily_log_line_counts(data_dir):
    chosen = {f"access_log.200806{d:02d}.decode.filter" for d in range(1, 30) if d != 10}
    c = collections.Counter(r["source"] for r in table(data_dir, "search_log") if r["source"] in chosen)
    rows = [(sl_day(s), n) for s, n in c.items()]
    return rows + [(None, sum(c.values()))]


def _group(rows, key, fn):
    g = collections.defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return [fn(k, v) for k, v in g.items()]


def daily_distinct_users(data_dir):
    return _group(clicks(data_dir), lambda c: c["day"], lambda k, v: (k, len(v), len({c["user_id"] for c in v})))


def clicks_by_rank_and_order(data_dir):
    return _group(clicks(data_dir, True), lambda c: (c["result_rank"], c["click_no"]),
                  lambda k, v: (*k, len(v), len({c["user_id"] for c in v})))


def user_daily_clicks(data_dir):
    return _group(clicks(data_dir), lambda c: (c["day"], c["user_id"]),
                  lambda k, v: (*k, len(v), len({c["query"] for c in v})))


def user_activity_span(data_dir):
    sel = [c for c in clicks(data_dir) if c["access_time"] <= "00:02:00"]
    return _group(sel, lambda c: (c["day"], c["user_id"]),
                  lambda k, v: (*k, max(c["click_ms"] for c in v) - min(c["click_ms"] for c in v)))


def click_cut_buckets(data_dir):
    def bucket(t):
        for i, cut in enumerate(("06:00:00", "12:00:00", "18:00:00")):
            if t <= cut:
                return i
        return None
    sel = [dict(c, bucket=bucket(c["access_time"])) for c in clicks(data_dir)]
    sel = [c for c in sel if c["bucket"] is not None]
    return _group(sel, lambda c: (c["day"], c["bucket"]), lambda k, v: (*k, len(v), len({c["user_id"] for c in v})))


def user_span_hourly(data_dir):
    def bucket(t):
        h, m, s = (int(x) for x in t.split(":"))
        secs = h * 3600 + m * 60 + s
        return 0 if secs <= 3600 else (secs - 1) // 3600
    return _group(clicks(data_dir), lambda c: (c["day"], bucket(c["access_time"]), c["user_id"]),
                  lambda k, v: (*k, len(v), max(c["click_ms"] for c in v) - min(c["click_ms"] for c in v)))


def user_span_across_days(data_dir):
    def f(k, v):
        lo, hi = min(c["click_ms"] for c in v), max(c["click_ms"] for c in v)
        return (k, lo, hi, hi - lo, len({c["day"] for c in v}))
    return _group(clicks(data_dir), lambda c: c["user_id"], f)


def user_click_times(data_dir):
    return _group(clicks(data_dir), lambda c: c["user_id"], lambda k, v: (k, sorted(c["click_ms"] for c in v)))


def query_term_counts(data_dir):
    n, cl = collections.Counter(), collections.Counter()
    for c in clicks(data_dir):
        q = c["query"]
        q = q[1:] if q.startswith("[") else q
        q = q[:-1] if q.endswith("]") else q
        terms = [t for t in re.split(r"[ ,]+", q) if t != ""]
        n.update(terms)
        cl.update(set(terms))
    return [(t, n[t], cl[t]) for t in n]


def cookie_long_cast(data_dir):
    ids = set()
    for r in table(data_dir, "search_log"):
        o, f = sl_outcome(bytes(r["line"]))
        if o in ("valid", "bad_time", "bad_number"):
            ids.add(f[1])
    out = []
    for u in ids:
        v = int(u) if re.fullmatch(r"-?[0-9]+", u) and -I64 <= int(u) < I64 else None
        out.append((u, v, v is not None))
    return out


def search_log_head(data_dir):
    cs = clicks(data_dir, True)
    key = lambda c: (c["day"], c["access_time"].encode(), c["user_id"].encode(), c["query"].encode(),
                     c["url"].encode(), c["result_rank"], c["click_no"])
    cs.sort(key=key)
    return [(i + 1, c["day"], c["access_time"], c["user_id"], c["query"], c["result_rank"], c["click_no"], c["url"])
            for i, c in enumerate(cs[:200])]


# ---------------------------------------------------------------- pairs
def pairs(data_dir):
    out = []
    for r in table(data_dir, "pair_lines"):
        m = re.fullmatch(r"([0-9]+)-([0-9]+)", r["line"])
        if m and int(m[1]) < I64 and int(m[2]) < I64:
            out.append((r["source"], int(m[1]), int(m[2])))
    return out


P_O = 1556605800000


def window_members(ts, origin, size, step, closed="left"):
    """Brute force: scan candidate windows around ts."""
    out = []
    if ts < origin:
        return out
    k_hi = (ts - origin) // step + 1
    for k in range(max(0, k_hi - size // step - 3), k_hi + 1):
        s = origin + k * step
        e = s + size
        inside = {"left": s <= ts < e, "both": s <= ts <= e, "right": s < ts <= e}[closed]
        if inside:
            out.append(k)
    return out


def window_table(data_dir, size, step, closed="left", stats=("n", "total")):
    acc = {}
    for _, v, ts in pairs(data_dir):
        for k in window_members(ts, P_O, size, step, closed):
            a = acc.setdefault(k, [0, 0, v, v])
            a[0] += 1
            a[1] += v
            a[2] = min(a[2], v)
            a[3] = max(a[3], v)
    idx = {"n": 0, "total": 1, "min_v": 2, "max_v": 3}
    return {k: tuple(a[idx[s]] for s in stats) for k, a in acc.items()}


def pair_lines_parse(data_dir):
    return pairs(data_dir)


def pair_tumbling_windows(data_dir):
    t = window_table(data_dir, MIN_MS, MIN_MS, stats=("n", "total", "min_v", "max_v"))
    return [(k, P_O + k * MIN_MS, P_O + (k + 1) * MIN_MS, *v) for k, v in t.items()]


def _simple(data_dir, size, step, closed="left"):
    return [(k, P_O + k * step, *v) for k, v in window_table(data_dir, size, step, closed).items()]


def pair_sliding_windows(data_dir):
    return _simple(data_dir, 300_000, MIN_MS)


def pair_gapped_windows(data_dir):
    return _simple(data_dir, MIN_MS, 300_000)


def pair_windows_closed_both(data_dir):
    return _simple(data_dir, MIN_MS, MIN_MS, "both")


def pair_windows_closed_right(data_dir):
    return _simple(data_dir, MIN_MS, MIN_MS, "right")


def pair_window_scope(data_dir):
    t = window_table(data_dir, MIN_MS, MIN_MS)
    return [(k, P_O + k * MIN_MS, *t.get(k, (0, 0))) for k in range(30)]


def pair_windows_until_empty(data_dir):
    t = window_table(data_dir, 10_000, 10_000)
    k = 0
    while k in t:
        k += 1
    return [(j, P_O + j * 10_000, *t[j]) for j in range(k)]


def sliding_window_stats_fine_step(data_dir):
    t = window_table(data_dir, 3_600_000, 10_000, stats=("n", "total", "min_v", "max_v"))
    return [(k, P_O + k * 10_000, *v) for k, v in t.items()]


def pair_time_range(data_dir):
    a, b = 1556609400000, 1556613000000
    preds = {"[a,b]": lambda t: a <= t <= b, "(a,b]": lambda t: a < t <= b, "<=b": lambda t: t <= b,
             ">=a": lambda t: t >= a}
    ps = pairs(data_dir)
    return [(name, sum(1 for _, v, t in ps if f(t)), sum(v for _, v, t in ps if f(t))) for name, f in preds.items()]


def pair_values_by_hour(data_dir):
    g = collections.defaultdict(list)
    for _, v, ts in pairs(data_dir):
        if ts >= P_O:
            g[ts - ts % HOUR_MS].append(v)
    return g


# ---------------------------------------------------------------- corpus
def corpus_lines_split(data_dir):
    return [(r["path"], i + 1, line) for r in table(data_dir, "corpus_files") for i, line in enumerate(lines_of(r["body"]))]


def corpus_word_count(data_dir):
    c = collections.Counter()
    for r in table(data_dir, "corpus_files"):
        for line in lines_of(r["body"]):
            c.update(java_split_space(line))
    return list(c.items())


def split_record_counts(data_dir, b=65_536):
    out = []
    for r in table(data_dir, "corpus_files"):
        body = r["body"]
        raw = body.encode("utf-8")
        if not raw:
            continue
        n_splits = -(-len(raw) // b)
        counts = collections.Counter()
        # line starts: 0 and every position right after a terminator (not at the end)
        offs, pos = [0], 0
        for m in re.finditer(r"\r\n|\r|\n", body):
            pos = len(body[:m.end()].encode("utf-8"))
            if pos < len(raw):
                offs.append(pos)
        for o in offs:
            counts[0 if o == 0 else (o - 1) // b] += 1
        out += [(r["path"], k, k * b, counts[k]) for k in range(n_splits)]
    return out


# ---------------------------------------------------------------- archive
POST_SPLITS = [chr(c) + "0" * 23 for c in range(ord("b"), ord("t") + 1)]
PAIR_SPLITS = [chr(c) + "0" * 10 for c in range(ord("b"), ord("j") + 1)]


def region(key, splits):
    kb = key.encode()
    return sum(1 for s in splits if s.encode() <= kb)


def post_cells(data_dir):
    out = []
    for r in feed_records(data_dir):
        u, t = r["user_id"], r["t"]
        if u is None or t is None:
            continue
        if r["kind"] == "status":
            s = int(hashlib.md5(_utf8(r["raw"])).hexdigest()[:8], 16) % 20
        else:
            s = u % 20
        key = chr(97 + s) + str(u) + str(t)
        out.append((key, "April", "First", t, _utf8(r["raw"]), region(key, POST_SPLITS)))
    return out


def pair_cells(data_dir):
    out = []
    for _, v, t in pairs(data_dir):
        key = chr(97 + t % 10) + f"{t:010d}"
        out.append((key, "April", "First", t, v.to_bytes(8, "big", signed=True), region(key, PAIR_SPLITS)))
    return out


def balance(cells, n):
    g = collections.defaultdict(list)
    for c in cells:
        g[c[5]].append(c[0])
    return [(r, len(g[r]), len(set(g[r])), min(g[r]) if g[r] else None, max(g[r]) if g[r] else None)
            for r in range(n)]


def archive_region_balance(data_dir):
    return balance(post_cells(data_dir), 20)


def pair_region_balance(data_dir):
    return balance(pair_cells(data_dir), 10)


def archive_duplicate_keys(data_dir):
    g = collections.defaultdict(list)
    for c in post_cells(data_dir):
        g[c[0]].append(c[4])
    return [(k, len(v), len(set(v))) for k, v in g.items() if len(v) >= 2]


def post_archive_daily_replace(data_dir):
    out = []
    cells = post_cells(data_dir)
    days = []
    for r in feed_records(data_dir):
        if r["user_id"] is None or r["t"] is None:
            continue
        m = re.search(r"feed/(\d{4})-(\d{2})-(\d{2})/", r["source"])
        days.append(dt.date(int(m[1]), int(m[2]), int(m[3])))
    for c, d in zip(cells, days):
        out.append((*c, d))
    return out


# ---------------------------------------------------------------- streams
def stream_window_counts(data_dir):
    c = collections.Counter()
    for r in statuses(data_dir):
        if r["t"] is not None:
            c[(r["t"] - r["t"] % MIN_MS, r["lang"])] += 1
    return [(w, lang, n) for (w, lang), n in c.items()]


def stream_word_totals(data_dir):
    return list(english_tokens(data_dir).items())


def stream_user_activity_span(data_dir):
    def f(k, v):
        lo, hi = min(c["click_ms"] for c in v), max(c["click_ms"] for c in v)
        return (*k, lo, hi, hi - lo, len(v))
    return _group(clicks(data_dir), lambda c: (c["day"], c["user_id"]), f)


def stream_pair_window_sums(data_dir):
    acc = collections.defaultdict(lambda: [0, 0])
    for _, v, ts in pairs(data_dir):
        a = acc[ts - ts % MIN_MS]
        a[0] += 1
        a[1] += v
    return [(w, n, t) for w, (n, t) in acc.items()]


def stream_feed_parse_quarantine(data_dir):
    return [tuple(r[c] for c in ("source", "kind", "id", "user_id", "t", "lang", "text", "raw"))
            for r in feed_records(data_dir)]


def stream_post_archive_append(data_dir):
    return post_cells(data_dir)


def window_batches_resumable(data_dir):
    win = collections.defaultdict(list)
    for r in en_timed(data_dir):
        if r["t"] >= WWF_O:
            win[(r["t"] - WWF_O) // WWF_S].append(r["text"])
    c = collections.Counter()
    for k, texts in win.items():
        for tx in texts:
            for w in java_split_space(tx) if tx is not None else []:
                c[(k, w)] += 1
    return [(k, WWF_O + WWF_S * k, w, n) for (k, w), n in c.items()]


def post_archive_load(data_dir):
    return post_cells(data_dir)


def pair_archive_load(data_dir):
    return pair_cells(data_dir)


def search_sessions(data_dir, gap=30 * 60 * 1000):
    g = collections.defaultdict(list)
    for c in clicks(data_dir):
        g[(c["day"], c["user_id"])].append(c["click_ms"])
    out = []
    for (day, user), ts in g.items():
        ts.sort()
        session, start, prev, n = 1, ts[0], ts[0], 0
        for t in ts:
            if t - prev > gap:
                out.append((day, user, session, start, prev, n, prev - start))
                session, start, n = session + 1, t, 0
            prev = t
            n += 1
        out.append((day, user, session, start, prev, n, prev - start))
    return out


def feed_hot_accounts(data_dir, min_share=0.05):
    per, tot = collections.Counter(), collections.Counter()
    for r in statuses(data_dir):
        if r["user_id"] is None or r["t"] is None:
            continue
        h = hour_label(r["t"])
        per[(h, r["user_id"])] += 1
        tot[h] += 1
    return [(h, u, n, tot[h], n / tot[h]) for (h, u), n in per.items() if n / tot[h] > min_share]
