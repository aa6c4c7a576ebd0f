"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold.  The join is a grouped prefix join:

1. Every document becomes a set of shingle hashes.  Documents with equal sets are copies
   and travel on as one set.
2. A table of shingle counts (fixed size, built over all documents) orders shingles from
   rare to common.  Two sets that reach the threshold share a shingle among the first few
   of each, the prefix.  Sets with the same size and prefix form one group.
3. Groups of similar size that share a prefix shingle are candidates.  A parity bitmap of each set gives a
   lower bound on the number of shingles in which two sets differ, and pairs that must
   differ too much are dropped.  The survivors fall into clusters that hold every link.
4. The members of each cluster are read again and compared exactly.  A cluster too large
   for one task is cut into blocks, and every pair of blocks is compared by a task.

Nothing is sampled or capped, so every link counts towards the components.  Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.batches import add_columns, mix, slices, word_hashes
from eventlens.operators.graph import components
from eventlens.session import work_dir
from eventlens.sources.tables import table_path

COUNTER_BITS = 20
LIST_LIMIT = 4096
BLOCK_SHINGLES = 1 << 21
KEY_BITS = 23

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes, end to end, and where each set starts.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words, first = word_hashes(texts)
    count = np.diff(first)
    found = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        found = mix(found * _A + words[k:k + len(found)] + _B)
    row = np.repeat(np.arange(len(count)), count)
    whole = row[:len(found)] == row[size - 1:] if len(found) else np.zeros(0, bool)
    hashes, rows = [found[whole]], [row[:len(found)][whole]]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        one = np.full(len(short), n, np.uint64)
        for k in range(n):
            one = mix(one * _A + words[first[short] + k] + _C)
        hashes.append(one)
        rows.append(short)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(count) + 1))


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the shingles of each of 2**20 hash buckets: a table whose size never grows."""
    buckets, shift = 1 << COUNTER_BITS, np.uint64(64 - COUNTER_BITS)
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(buckets, np.int64), [], 0
        for part in slices(batches, "text"):
            hashes, _ = shingle_sets(part.column("text"), size)
            waiting.append((hashes >> shift).astype(np.int64))
            held += len(hashes)
            if held > buckets:
                total += np.bincount(np.concatenate(waiting), minlength=buckets)
                waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=buckets)
        if total.any():
            codec = pa.Codec("zstd")
            cut = np.minimum(total, 2**32 - 1).astype(np.uint32).reshape(parts, -1)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "counts": pa.array(
                [codec.compress(x.tobytes(), asbytes=True) for x in cut], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        codec, total = pa.Codec("zstd"), np.zeros(buckets // parts, np.int64)
        for x in table.column("counts"):
            total += np.frombuffer(codec.decompress(x.as_py(), 4 * len(total), asbytes=True), np.uint32)
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    found = docs.select("text").mapInArrow(count, "part int, counts binary") \
        .groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    total = np.zeros((parts, buckets // parts), np.int64)
    for row in found:
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(total.ravel(), 2**32 - 1).astype(np.uint32)


def _signatures(counts: np.ndarray, size: int, percent: int):
    """Per text: set size, hash of the set, hash of size and prefix, prefix, parity bitmap."""
    shift = np.uint64(64 - COUNTER_BITS)

    def make(texts: pa.Array) -> list[pa.Array]:
        hashes, at = shingle_sets(texts, size)
        n = np.diff(at)
        row = np.repeat(np.arange(len(n)), n)
        full = np.flatnonzero(n)
        sums = lambda x: _per_row(np.add, x, at, full, len(n))
        set_id = mix(sums(mix(hashes ^ _A)) + mix(sums(hashes) + n.astype(np.uint64)))
        order = np.lexsort((hashes, counts[(hashes >> shift).astype(np.int64)], row))
        length = np.where(n, n - (percent * n + 99) // 100 + 1, 0)
        prefix = hashes[order][np.arange(len(hashes)) - at[row] < length[row]]
        ends = np.append(0, np.cumsum(length))
        group = mix(_per_row(np.add, mix(prefix ^ _B), ends, full, len(n)) + n.astype(np.uint64))
        slots = 1 << np.ceil(np.log2(np.clip(2 * n, 512, 1 << 16))).astype(np.int64)
        begin = np.append(0, np.cumsum(slots))
        places = np.bincount(begin[row] + (hashes & (slots[row] - 1).astype(np.uint64)).astype(np.int64), minlength=begin[-1])
        packed, begin = np.packbits((places & 1).astype(bool)), begin // 8
        return [pa.array(n.astype(np.int32)), pa.array(set_id.view(np.int64)), pa.array(group.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(prefix.view(np.int64))),
                pa.array([packed[a:b].tobytes() for a, b in zip(begin, begin[1:])], pa.binary())]

    return make


def _per_row(ufunc, values: np.ndarray, at: np.ndarray, full: np.ndarray, rows: int) -> np.ndarray:
    out = np.zeros(rows, np.uint64)
    if len(full):
        out[full] = ufunc.reduceat(values, at[full])
    return out


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into one table for each value of ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for x in columns:
            changed[1:] |= x[1:] != x[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(x[a] for x in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _edges(a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _spanning(nodes: int, near) -> Iterator[tuple[int, int]]:
    """Edges that connect what ``near(node, others)`` links, looking at no node already connected."""
    left = np.arange(nodes)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            hit = near(node, left)
            for other in left[hit]:
                yield int(node), int(other)
            queue.extend(left[hit])
            left = left[~hit]


def _folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The parity bitmap over fewer slots: a slot of the result stands for every ``size``-th word of the longer one."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def _candidates(percent: int, limit: int):
    """Connect the groups on each posting list whose sizes and bitmaps allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for postings in _runs(batches, ["shingle"]):
            ids = postings.column("grp").to_numpy()
            if len(ids) > limit:  # one cluster: more than needed, and all of it is compared later
                a.extend(ids[1:].tolist())
                b.extend([int(ids[0])] * (len(ids) - 1))
            elif len(ids) > 1:
                n = postings.column("n").to_numpy().astype(np.int64)
                alone = postings.column("alone").to_numpy(zero_copy_only=False)
                whole = [np.frombuffer(x, np.uint64) for x in postings.column("bits").to_pylist()]
                bits = np.array([_folded(x, min(map(len, whole))) for x in whole])

                def near(i, others):
                    most = (100 - percent) * (n[others] + n[i]) // (100 + percent)
                    fits = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64) <= most
                    fits &= 100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])
                    for k in np.flatnonzero(fits & alone[others] & alone[i]):
                        other, size = whole[others[k]], min(len(whole[others[k]]), len(whole[i]))
                        if size > bits.shape[1]:
                            fits[k] = np.bitwise_count(_folded(other, size) ^ _folded(whole[i], size)).sum(dtype=np.int64) <= most[k]
                    sized = 100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])
                    return sized & (fits | ~alone[others] | ~alone[i])

                for i, j in _spanning(len(ids), near):
                    a.append(int(ids[i]))
                    b.append(int(ids[j]))
            if len(a) > 50_000:
                yield _edges(a, b)
                a, b = [], []
        yield _edges(a, b)

    return run


def _links(size: int, percent: int):
    """Compare the sets of each cluster exactly and connect those that reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for ids, hashes, at in _clusters(batches, size):
            n = np.diff(at)
            _, codes = np.unique(hashes, return_inverse=True)
            row = np.repeat(np.arange(len(n)), n)
            mark = np.zeros(int(codes.max()) + 1, bool)

            def near(i, others):
                others = others[100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])]
                mine = codes[at[i]:at[i + 1]]
                mark[mine] = True
                if 4 * len(others) < len(n):
                    shared = np.array([mark[codes[at[j]:at[j + 1]]].sum() for j in others], np.int64)
                else:
                    shared = np.bincount(row[mark[codes]], minlength=len(n))[others]
                mark[mine] = False
                hit = np.zeros(len(n), bool)
                hit[others[100 * shared >= percent * (n[others] + n[i] - shared)]] = True
                return hit

            for i, j in _spanning(len(n), lambda i, others: near(i, others)[others]):
                a.append(int(ids[i]))
                b.append(int(ids[j]))
            if len(a) > 50_000:
                yield _edges(a, b)
                a, b = [], []
        yield _edges(a, b)

    return run


def _clusters(batches: Iterator[pa.RecordBatch], size: int):
    """Ids and shingle sets of each cluster's distinct sets; rows come sorted by cluster, block pair and set."""
    last, ids, sets = None, [], []
    for part in slices(batches, "text"):
        keys = list(zip(*(part.column(k).to_pylist() for k in ("cluster", "i", "j", "set_id"))))
        new = [i for i, k in enumerate(keys) if k != (keys[i - 1] if i else last)]
        if new:
            hashes, at = shingle_sets(part.column("text").take(pa.array(new)), size)
            for x, i in enumerate(new):
                if ids and keys[i][:3] != (keys[i - 1] if i else last)[:3]:
                    if len(ids) > 1:
                        yield np.array(ids), np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))
                    ids, sets = [], []
                ids.append(keys[i][3])
                sets.append(hashes[at[x]:at[x + 1]])
        last = keys[-1]
    if len(ids) > 1:
        yield np.array(ids), np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every long in the column ``row_key`` has its bit set."""
    words, bit = 1 << KEY_BITS - 6, F.shiftrightunsigned("row_key", 58).cast("int")
    found = keys.groupBy(F.pmod("row_key", F.lit(words)).alias("word")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).collect()
    bitmap = np.zeros(words, np.int64)
    for row in found:
        bitmap[row.word] = row.bits
    return bitmap


def _marked(docs: DataFrame, bitmap: np.ndarray, marked: bool) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` has its bit set, or those where it is not set.

    Rows without the bit are surely not among the keys of the bitmap.  Only the others need
    a join, which then moves fewer texts.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("row_key").to_numpy(zero_copy_only=False)
            place = (key.view(np.uint64) >> np.uint64(58)).astype(np.int64)
            yield batch.filter(pa.array((bitmap[key % len(bitmap)] >> place & 1 == marked).astype(bool)))

    return docs.mapInArrow(keep, docs.schema)


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def similar_components(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``): ``doc_id, row_key, n_shingles, root, component_id``.

    Texts link when ``100 * intersection >= percent * union`` of their distinct shingles of
    ``size`` words; ``component_id`` is the smallest ``doc_id`` that links reach.  Texts
    without words, null ones included, link with nothing and keep their own id.  Rows
    without a ``doc_id`` take part and get the component's smallest id, or null if no member
    has one.  Repeated rows stay repeated.  ``row_key`` is Spark's hash of id and text, and
    ``root`` names the component, null for texts without words.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "similar")
    docs = docs.select(F.col("doc_id").cast("long"), "text", row_key().alias("row_key"))
    counts = shingle_counts(docs, size)
    made = add_columns(docs, "text", "n int, set_id long, grp long, prefix array<long>, bits binary", _signatures(counts, size, percent)).drop("text")
    made.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(made.schema).parquet(f"{folder}/rows")

    groups = rows.where("n > 0").groupBy("grp").agg(
        (F.min("set_id") == F.max("set_id")).alias("alone"), F.first("n").alias("n"),
        F.first("bits").alias("bits"), F.first("prefix").alias("prefix"))
    # only groups next to one of a fitting size on a posting list can have a link there
    by_size, n = Window.partitionBy("shingle").orderBy("n", "grp"), F.col("n").cast("long")
    postings = groups.select("grp", "n", F.explode("prefix").alias("shingle")).select(
        "shingle", "grp", ((100 * F.lag(n).over(by_size) >= percent * n) | (100 * n >= percent * F.lead(n).over(by_size))).alias("fits")) \
        .where("fits").select("shingle", "grp")
    postings.write.parquet(f"{folder}/postings")
    postings = spark.read.schema(postings.schema).parquet(f"{folder}/postings")
    # near copies share many shingles: of the posting lists that hold the same groups, one is enough
    shared = postings.groupBy("shingle").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi"), F.count("*").alias("size"),
                                             F.sum(F.xxhash64("grp").cast("decimal(20,0)")).alias("sum")) \
        .groupBy("lo", "hi", "size", "sum").agg(F.min("shingle").alias("shingle"))
    lists = postings.join(shared.select("shingle"), "shingle").join(groups.select("grp", "n", "alone", "bits"), "grp")
    near = lists.select("shingle", "grp", "n", "alone", "bits").repartition("shingle").sortWithinPartitions("shingle") \
        .mapInArrow(_candidates(percent, LIST_LIMIT), "a long, b long")
    clusters = components(near)

    member = rows.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.first("grp").alias("grp"), F.min("row_key").alias("row_key")) \
        .join(clusters, F.col("grp") == F.col("node"), "left") \
        .select("set_id", "n", "row_key", F.coalesce("root", "grp").alias("cluster"))
    sizes = member.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("n").alias("total")).where("sets > 1") \
        .select("cluster", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    chosen = member.join(sizes, "cluster").select("set_id", "cluster", "blocks", "row_key")
    mine = F.pmod(F.hash("set_id"), F.col("blocks"))
    compared = _marked(docs.select("text", "row_key"), _bitmap(chosen), True).join(chosen, "row_key") \
        .select("cluster", "set_id", "text", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select("cluster", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "set_id", "text") \
        .repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "set_id")
    linked = components(compared.mapInArrow(_links(size, percent), "a long, b long"))

    labelled = rows.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "row_key", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("root", "set_id")).alias("root"))
    smallest = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "root", "left").select(
        "doc_id", "row_key", "n_shingles", "root", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` with one document left of each component: the one with the smallest id.

    Texts without words stay.  Of rows that repeat both id and text, one stays.
    """
    if "row_key" in docs.columns:  # a column of the user's own, set aside while ours has the name
        kept = one_of_each(docs.withColumnRenamed("row_key", "__own_row_key"), size, percent)
        return kept.withColumnRenamed("__own_row_key", "row_key")
    spark = docs.sparkSession
    folder = work_dir(spark, "one-of-each")
    found = similar_components(docs, size, percent).select("row_key", "root", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order"))
    found.write.parquet(f"{folder}/rows")
    found = spark.read.schema(found.schema).parquet(f"{folder}/rows")
    kept = found.where("root is not null").groupBy("root").agg(F.min(F.struct("order", "row_key")).alias("first")).select("first.row_key") \
        .unionByName(found.where("root is null").select("row_key").distinct())
    copies = found.groupBy("row_key").agg(F.count("*").alias("copies"))
    unclear = copies.join(kept.withColumn("kept", F.lit(True)), "row_key", "left").where("kept is null or copies > 1")
    bitmap = _bitmap(unclear)
    keyed = docs.withColumn("row_key", row_key())
    rest = _marked(keyed, bitmap, True).join(kept, "row_key").dropDuplicates(["row_key"])
    return _marked(keyed, bitmap, False).unionByName(rest).drop("row_key")


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Every document with the size of its set of three-word shingles and the smallest id its links at 0.9 reach."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return similar_components(docs).select("doc_id", "n_shingles", "component_id")
