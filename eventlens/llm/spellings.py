"""Spelling variants: words one letter apart, each led to its most common form.

Words are compared through their bigrams.  One edit spoils at most one of two disjoint bigrams,
so of any two such bigrams of a word, a neighbour one letter away still holds one, moved by at
most one place.  Bigrams are ordered from rare to common over the whole vocabulary, and only
the three rarest of a word, its prefix, are indexed.  From the prefix, each word chooses as its
pivots the two disjoint bigrams that the fewest words hold.  Of two neighbours, the one whose
prefix ends earlier in the order has a pivot in the other's prefix; so matching all pivots
against all prefixes meets every pair.  Both must hold the bigram in the same place from one
end, with the same letters up to there and in half of what remains.  An edit distance then
verifies the pair.

All joins are sorted merges: their tables grow with the vocabulary, and the keys of a word take
many times the room of the stored word that Spark estimates them by, too much for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import work_dir

RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
TIMES = 5  # a form is at least so many times as common as its variant
PREFIX = 3  # bigrams that one edit can spoil, and one more
GRAM_BUCKETS = 4096


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: the Latin words of ``text``, A-Z lower-cased, with at least six letters and five occurrences."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("word")).where(F.length("word") >= LEAST_LENGTH) \
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _bigrams(word: Column, held: Column) -> Column:
    """Structs of place (from 1), bigram and how many words hold it, by place."""
    def gram(i: Column) -> Column:
        text = F.substr(word, i, F.lit(2))
        return F.struct(i.alias("at"), text.alias("gram"), F.get(held, _bucket(text)).alias("held"))

    return F.transform(F.sequence(F.lit(1), F.length(word) - 1), gram)


def _bucket(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(GRAM_BUCKETS)).cast("int")


def gram_counts(words: DataFrame) -> Column:
    """How many words hold the bigrams of each of 4,096 hash buckets: an array whose size never grows."""
    grams = F.regexp_extract_all("word", F.lit("(?s)(?=(..))"), F.lit(1))
    found = words.select(F.explode(grams).alias("gram")).groupBy(_bucket(F.col("gram")).alias("bucket")).count().collect()
    held = [0] * GRAM_BUCKETS
    for row in found:
        held[row.bucket] = row["count"]
    return F.split(F.lit(",".join(map(str, held))), ",").cast("array<bigint>")


def _pivots(prefix: Column) -> Column:
    """The two disjoint bigrams of ``prefix`` (by place) with the smallest sum of counts, by dynamic programming.

    ``ones`` holds the choices of one bigram so far and ``two`` the cheapest choice of two.  A
    bigram can only follow one that starts at least two places before it.
    """
    gram = "struct<at:int,gram:string,held:bigint>"
    start = F.struct(F.array().cast(f"array<{gram}>").alias("ones"), F.lit(None).cast(f"struct<cost:bigint,a:{gram},b:{gram}>").alias("two"))

    def step(state: Column, g: Column) -> Column:
        free = F.filter(state["ones"], lambda o: o["at"] + 2 <= g["at"])
        best = F.array_min(F.transform(free, lambda o: F.struct((o["held"] + g["held"]).alias("cost"), o.alias("a"), g.alias("b"))))
        return F.struct(F.concat(state["ones"], F.array(g)).alias("ones"), F.array_min(F.array(state["two"], best)).alias("two"))

    return F.aggregate(prefix, start, step, lambda s: F.filter(F.array(s["two"]["a"], s["two"]["b"]), lambda g: g.isNotNull()))


def _keys(word: Column, grams: Column, lengths: tuple[int, ...]) -> Column:
    """Hashes under which a word meets neighbours that share one of ``grams``.

    An edit that spares a bigram lies on one side of it and leaves the rest of the word as it
    was.  It also leaves one half of its own side.  So a key is the word from one end through
    the bigram, with the nearer or the farther half of what remains.  ``lengths`` are the
    differences in length between the word that is cut in halves and this one.
    """
    def halves(side: str, text: Column, kept: Column) -> Column:
        def cut(left: Column) -> Column:
            near = F.shiftright(left, 1)
            return F.array(F.xxhash64(F.lit(side + "near"), F.substr(text, F.lit(1), kept + near)),
                           F.xxhash64(F.lit(side + "far"), F.substr(text, F.lit(1), kept), F.right(text, left - near)))

        rest = F.filter(F.array(*(F.length(text) - kept + d for d in lengths)), lambda left: left >= 0)
        return F.flatten(F.transform(rest, cut))

    both = lambda g: F.concat(halves("head", word, g["at"] + 1), halves("tail", F.reverse(word), F.length(word) - g["at"] + 1))
    return F.array_distinct(F.flatten(F.transform(grams, both)))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word, other`` of distinct words (column ``word``, four letters or more) one edit apart.

    An edit inserts, deletes or replaces one code point.
    """
    spark = words.sparkSession
    word = F.col("word")
    whole = words.select("word", _bigrams(word, gram_counts(words)).alias("grams"))
    order = lambda g: F.struct(g["held"], g["gram"])
    last = F.element_at(F.array_sort(F.transform("grams", order)), PREFIX)
    # a bigram that occurs again in the word belongs to the prefix in every place
    prefix = whole.select("word", "grams", last.alias("last")).select("word", F.filter("grams", lambda g: order(g) <= F.col("last")).alias("prefix"))
    path = f"{work_dir(spark, 'spellings')}/prefixes"
    prefix.write.parquet(path)
    prefix = spark.read.schema(prefix.schema).parquet(path)

    pivots = prefix.select("word", F.explode(_keys(word, _pivots(F.col("prefix")), (0,))).alias("key"))
    index = prefix.select(word.alias("other"), F.explode(_keys(word, F.col("prefix"), (-1, 0, 1))).alias("key"))
    met = pivots.join(index.hint("merge"), "key").where(F.levenshtein("word", "other", 1) == 1).select("word", "other")
    return met.unionByName(met.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()


def spelling_groups(words: DataFrame) -> DataFrame:
    """One row per word of ``words`` (``word, n``, each word once): ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words one edit away.  The most common of them (ties: the first in
    code-point order) is the word's ``form`` if it is at least five times as common; else
    ``form`` and ``form_n`` are null.  ``root`` is where the forms lead in the end, or the word.
    """
    spark = words.sparkSession
    folder = work_dir(spark, "spellings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    words = stored(words.select("word", "n"), "words")
    pairs = near_words(words.select("word")).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")).hint("merge"), "other")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    common = -F.col("best.less") >= TIMES * F.col("n")
    found = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    # each form is five times as common as the one before, so a few doublings reach every end
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    ahead, doubled = steps, 0
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(ahead.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{doubled}")
        ahead, doubled = joined.select("word", "root"), doubled + 1
        if joined.where("moved").isEmpty():
            break
    return found.join(ahead.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """The spelling groups of all words of ``docs`` (column ``text``; null texts have none)."""
    return spelling_groups(word_counts(docs))
