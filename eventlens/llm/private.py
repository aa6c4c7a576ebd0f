"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.  Words
of the same documents are then judged by information: if a word occurs almost only together
with one person's address or number, reading the word tells as much as reading the number.
Over the whole corpus, the pointwise mutual information of word and entity is compared with
the information of the entity itself.  Words that disclose too large a part of it are removed
wherever they stand, also from documents without the address or number.  Everything runs in
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.spans import digest, listed, matches, number_of, of_kind
from eventlens.session import work_dir
from eventlens.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the anchors at a run's start match the same spans as the plain forms, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LETTER = r"[\p{L}\p{N}_]"
WORD = LETTER + "{3,}"

OTHER = r"[^\p{L}\p{N}_]+"

NEAR = 80  # characters on either side that make an entity's surroundings
LEAST_CONTEXTS = 3  # different surroundings in which a word must meet an entity
DISCLOSED = 0.8  # share of an entity's information from which a word is removed
KEY_BITS = 1 << 21  # size of the bitmaps of disclosing words and of texts with such
MOST_SENT = 1_000_000  # disclosing words up to which every task gets them all, so that no text's words are shuffled


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def personal_data(text: Column) -> Column:
    """Structs of kind, start, end and value for all personal data in a text, by kind and then by start."""
    small = lambda value: F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(r"^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return F.concat(
        of_kind(F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(F.array()), "email"),
        of_kind(F.filter(matches(text, IP), lambda m: small(m["value"])), "ip"),
        of_kind(F.filter(matches(text, CARD), lambda m: F.when(F.length(_digits(m["value"])).between(16, 19), _luhn(_digits(m["value"]))).otherwise(False)), "card"),
        of_kind(F.filter(matches(text, PHONE), lambda m: F.length(_digits(m["value"])).between(8, 15)), "phone"))


def _overlaps(found: Column, start: Column, end: Column) -> Column:
    return F.exists(found, lambda o: (o["start"] < end) & (start < o["end"]))


def _surroundings(text: Column, found: Column) -> Column:
    """Each entity with a hash of the text around it, and hashes of the words there that are no part of any entity."""
    def around(m: Column) -> Column:
        begin = F.greatest(m["start"] - NEAR, F.lit(0))
        context = F.substr(text, begin + 1, m["end"] + NEAR - begin)
        words = F.filter(matches(context, WORD), lambda w: ~_overlaps(found, begin + w["start"], begin + w["end"]))
        return F.struct(F.xxhash64(m["kind"], F.lower(m["value"])).alias("entity"), F.xxhash64(context).alias("context"),
                        F.array_distinct(F.transform(words, lambda w: F.xxhash64(F.lower(w["value"])))).alias("words"))

    return F.transform(found, around)


def _words(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.filter(F.split(text, OTHER), lambda w: F.length(w) >= 3), F.lower))


def _any_of(words: Column) -> Column:
    """A pattern that matches these words, and no part of a longer word; null if there are none."""
    # Java looks back by UTF-16 units, of which a letter has one or two
    return F.concat(F.lit(rf"(?<!{LETTER}{{1,2}})(?:"), F.nullif(F.array_join(words, "|"), F.lit("")), F.lit(rf")(?!{LETTER})"))


def _without(text: Column, found: Column) -> Column:
    """The text with a space in place of each entity."""
    def cut(state: Column, m: Column) -> Column:
        part = F.substr(text, state["at"] + 1, m["start"] - state["at"])
        return F.struct(F.greatest(state["at"], m["end"]).alias("at"), F.concat(state["parts"], F.array(part)).alias("parts"))

    places = F.array_sort(F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(places, start, cut, lambda s: F.concat_ws(" ", s["parts"], F.substr(text, s["at"] + 1, F.length(text))))


def telling_words(docs: DataFrame, met: DataFrame) -> DataFrame:
    """Pairs of ``entity`` and ``word`` (both hashed) where the word discloses the entity.

    ``met`` has a row for each text with entities: its ``text_key``, its number of ``copies``,
    its ``entities`` with their surroundings, and hashes of all its ``words`` outside of them.  A
    word counts if it met the entity in at least three different surroundings, so copies of one
    text prove nothing, and if log(p(e,w) / (p(e) p(w))) >= 0.8 * -log p(e), with p the share
    of all documents.  A word far from the entity meets it once for each text.

    Most words can be ruled out before they are paired with entities.  A word meets an entity in
    no more documents than hold the entity, so one in more than e^0.8 * n^0.2 documents can't disclose
    an entity in e of n.  Nor can one in so few that they lack three surroundings.
    """
    places = met.select("text_key", "copies", F.explode("entities").alias("e")).select("text_key", "copies", "e.*")
    often = places.groupBy("entity").agg(F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= LEAST_CONTEXTS).select("entity")
    places = places.join(often, "entity")
    texts = places.groupBy("entity", "text_key").agg(F.first("copies").alias("copies"), F.min("context").alias("context"), F.count_distinct("context").alias("within"))
    entities = texts.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.max("within").alias("within"))
    texts = texts.drop("within").join(entities, "entity")
    words = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("with_word"))
    total = F.lit(float(max(docs.count(), 1)))
    most = F.pow("with_entity", F.lit(DISCLOSED)) * F.pow(total, F.lit(1 - DISCLOSED)) * 1.000001  # spares ties from rounding
    possible = (F.col("with_word") <= most) & (F.col("with_word") * F.col("within") >= LEAST_CONTEXTS)

    reach = texts.groupBy("text_key").agg(F.max("with_entity").alias("with_entity"), F.max("within").alias("within"))
    left = met.select("text_key", "words").join(reach, "text_key").select("text_key", "with_entity", "within", F.explode("words").alias("word")) \
        .join(words, "word").where(possible).select("text_key", "word", "with_word")
    shared = texts.join(left, "text_key").where(possible).select("entity", "word", "context", "copies", "with_entity", "with_word")
    near = places.select("text_key", "entity", "context", F.explode("words").alias("word")).join(left, ["text_key", "word"]).join(entities, "entity") \
        .where(possible).select("entity", "word", "context", F.lit(0).cast("long").alias("copies"), "with_entity", "with_word")
    pairs = shared.unionByName(near).groupBy("entity", "word", "context", "with_entity", "with_word").agg(F.sum("copies").alias("copies")) \
        .groupBy("entity", "word", "with_entity", "with_word").agg(F.count("*").alias("contexts"), F.sum("copies").alias("both")).where(F.col("contexts") >= LEAST_CONTEXTS)
    information = F.log(total / F.col("with_entity"))
    common = F.log(F.least("both", "with_word") * total / (F.col("with_entity") * F.col("with_word")))
    return pairs.where((information > 0) & (common >= DISCLOSED * information)).select("entity", "word")


def _marked(keys: DataFrame) -> Callable[[Column], Column]:
    """Tells whether a hash may be in the one column of ``keys``: false for most others, so that few rows go on.

    The answer comes from a bitmap whose size never grows; the more keys, the more often it is true.
    """
    words = KEY_BITS // 64
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(k, 58).cast("int"))
    found = keys.groupBy(F.pmod(keys.columns[0], F.lit(words)).alias("word")).agg(F.bit_or(bit(F.col(keys.columns[0]))).alias("bits")).collect()
    bits = [0] * words
    for row in found:
        bits[row.word] = row.bits
    bitmap = F.split(F.lit(",".join(map(str, bits))), ",").cast("array<bigint>")
    return lambda key: F.get(bitmap, F.pmod(key, F.lit(words)).cast("int")).bitwiseAND(bit(key)) != 0


def find_private(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, text_key, base, terms``.

    ``base`` holds the personal data found by pattern and ``terms`` the words that disclose
    some of it, in this or another document, as structs of kind, start, end and value.  Null
    texts count as empty.  ``text_key`` is Spark's hash of the text; equal texts get equal
    results.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "private")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text, base = F.col("text"), F.col("base")
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", personal_data(text).alias("base"))
    rows = found.select("doc_id", "text_key", "base", F.when(F.size("base") > 0, _surroundings(text, base)).alias("entities"),
                        F.when(F.size("base") > 0, F.transform(_words(_without(text, base)), lambda w: F.xxhash64(w))).alias("words"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    met = rows.where("entities is not null").groupBy("text_key").agg(F.first("entities").alias("entities"), F.first("words").alias("words"), F.count("*").alias("copies"))
    telling = telling_words(docs, met).select("word").distinct()
    telling.write.parquet(f"{folder}/telling")
    telling = spark.read.schema(telling.schema).parquet(f"{folder}/telling")
    if telling.count() <= MOST_SENT:
        telling = F.broadcast(telling)
    text_key = F.xxhash64("text").alias("text_key")
    may_tell = _marked(telling)
    words = F.array_distinct(F.filter(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: may_tell(F.xxhash64(F.lower(w)))))
    hits = docs.select(text_key, F.explode(words).alias("word")).select("text_key", F.xxhash64(F.lower("word")).alias("word")) \
        .join(telling, "word").select("text_key").distinct()
    hits.write.parquet(f"{folder}/hits")
    hits = spark.read.schema(hits.schema).parquet(f"{folder}/hits")
    # the words of these texts are looked up where the texts are, so that only spans are shuffled
    has_hit = _marked(hits)
    spots = docs.select(text_key, "text").where(has_hit(F.col("text_key"))).withColumn("pattern", _any_of(words)) \
        .select("text_key", F.explode(matches(text, F.col("pattern"))).alias("spot")) \
        .withColumn("word", F.xxhash64(F.lower("spot.value"))).join(telling, "word")
    terms = spots.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("spot.start", "spot.end", "spot.value"))).alias("spots")) \
        .select("text_key", of_kind(F.col("spots"), "term").alias("terms"))
    free = F.filter("terms", lambda t: ~_overlaps(base, t["start"], t["end"]))
    return rows.select("doc_id", "text_key", "base").join(terms, "text_key", "left") \
        .select("doc_id", "text_key", "base", F.coalesce(free, F.array()).alias("terms"))


def remove_private(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data generalised to its kind, as in ``[email]``, and disclosing words to ``[term]``.

    All columns stay; ``n_chars`` follows the text if it is there.
    """
    terms = find_private(docs).where("size(terms) > 0").groupBy("text_key").agg(F.first("terms").alias("__terms"))
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumn("__key", F.xxhash64(text)).join(terms.withColumnRenamed("text_key", "__key"), "__key", "left")
    spans = F.array_sort(F.concat(personal_data(F.col("text")), F.coalesce("__terms", F.array())),
                         lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def put(state: Column, m: Column) -> Column:
        free = F.greatest(state["at"], m["start"])
        new = F.when(m["start"] >= state["at"], F.concat(F.substr("text", state["at"] + 1, m["start"] - state["at"]), F.lit("["), m["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(free, m["end"]).alias("at"), F.concat(state["parts"], F.array(new)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("__spans", start, put, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr("text", s["at"] + 1, F.length("text"))))
    changed = keyed.withColumn("__spans", spans).withColumn("text", F.when(F.size("__spans") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's numbers and spans of personal data, disclosing words among the spans."""
    found = find_private(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", *(number_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
                        digest(listed(F.col("base"))).alias("base_sha256"), listed(F.concat("base", "terms")).alias("spans"))
