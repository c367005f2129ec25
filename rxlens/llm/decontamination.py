"""Find benchmark passages in training documents by winnowed fingerprints.

Every run of 10 words has one fingerprint: the smallest hash among its runs of 5 words.
Equal runs of words have equal fingerprints, so joining the fingerprints of documents and
benchmark finds every shared run of 10 words; a hit is then compared word by word and
extended over all runs beside it that match too. Built from DataFrame functions alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.session import stored

WINDOW = 10
GRAM = 5
#: Everything in ASCII but letters and digits parts words.
_BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z as a-z: runs of letters and digits; all beyond ASCII counts as letters."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.coalesce(F.array_remove(F.split(low, _BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _runs(rows: DataFrame, length: int) -> DataFrame:
    """One row for each word: its place ``at`` and the fingerprint ``mark`` of the run of words from there.

    The fingerprint is the smallest hash among the grams of the run. It is computed after the
    rows are made, in compiled code, and without the words themselves. Runs that would pass a text's end get a mark too;
    it can only lead to a comparison that fails. Texts without words keep one row.
    """
    gram = min(GRAM, length)
    placed = rows.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).select(
        "*", F.posexplode_outer("hashes").alias("at", "first"))
    hashes = [F.xxhash64(*[F.get("hashes", F.col("at") + start + k) for k in range(gram)]) for start in range(length - gram + 1)]
    return placed.withColumn("mark", F.least(*hashes) if len(hashes) > 1 else hashes[0]).drop("hashes", "first")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a passage of ``benchmark``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. A passage is any
    10 consecutive words of an item, or all words of a shorter item. Returns one row per
    input row: ``doc_id``, ``text``, ``n_words``, ``n_hit`` (words in passages) and ``items``
    (ids, as sorted strings, of the items with such passages). Missing texts have no words;
    equal texts get equal results; an empty benchmark hits nothing.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text").cast("string")).alias("words"))
             .where(F.size("words") > 0))
    # Whole items shorter than a window: at most nine further lengths.
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("n")).distinct().collect())
    texts = docs.select(F.coalesce(F.md5("text"), F.lit("")).alias("key"), "text")
    worded = texts.select("key", words_of(F.col("text")).alias("words"))
    passages = {}
    for length in lengths:
        own = items.where(F.size("words") >= WINDOW if length == WINDOW else F.size("words") == length)
        passages[length] = stored(
            _runs(own, length).where(F.col("at") + length <= F.size("words"))
            .select("mark", "item", F.slice("words", F.col("at") + 1, length).alias("words"))
            .groupBy("mark", "words").agg(F.collect_set("item").alias("items"))
            .groupBy("mark").agg(F.collect_list(F.struct("words", "items")).alias("passages")), "passages")

    # One row for each different text: its length, and whether it shares a fingerprint.
    counted = [_runs(worded.select("key", "words", F.size("words").alias("n")), length).drop("words")
               .join(passages[length].select("mark", F.lit(True).alias("met")), "mark", "left")
               .groupBy("key").agg(F.max("n").cast("long").alias("n_words"), F.max("met").alias("met")) for length in lengths]
    if not counted:
        counted = [worded.select("key", F.size("words").cast("long").alias("n_words"), F.lit(False).alias("met"))]
    counted = stored(reduce(DataFrame.union, counted).groupBy("key").agg(F.max("n_words").alias("n_words"), F.max("met").alias("met")),
                     "word-counts")

    # Compare the texts that do, word by word.
    likely = (texts.join(counted.where("met").select("key"), "key").groupBy("key").agg(F.first("text").alias("text"))
              .select("key", words_of(F.col("text")).alias("words")))
    hits = []
    for length in lengths:
        # The run is cut out before the join, so that no row takes its text's whole word list along.
        placed = _runs(likely, length).withColumn("own", F.slice("words", F.col("at") + 1, length)).drop("words")
        hits.append(placed.join(passages[length], "mark")
                    .withColumn("same", F.filter("passages", lambda p: p.words == F.col("own"))).where(F.size("same") > 0)
                    .select("key", F.struct("at", (F.col("at") + length).alias("end")).alias("run"),
                            F.flatten("same.items").alias("items")))
    named = docs.withColumn("key", F.coalesce(F.md5("text"), F.lit(""))).join(counted.drop("met"), "key")
    if not hits:
        return named.select("doc_id", "text", "n_words", F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("items"))
    # Both sets of a text are no longer than the text or the list of items found in it.
    found = (reduce(DataFrame.union, hits).groupBy("key")
             .agg(F.array_sort(F.collect_set("run")).alias("runs"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate(
        "runs", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach")),
        lambda s, r: F.struct((s.n + F.greatest(F.lit(0), r.end - F.greatest(s.reach, r["at"]))).alias("n"),
                              F.greatest(s.reach, r.end).alias("reach")), lambda s: s.n)
    return named.join(found.select("key", covered.alias("n_hit"), "items"), "key", "left").select(
        "doc_id", "text", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
