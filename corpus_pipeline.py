"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``run`` applies the stages in order. Each stage gets what the one before has kept, as a
stored table, and returns the columns of ``documents``; the last one has token ids in place
of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm import byte_pairs, decontamination, jobs, line_dedup, near_duplicates, toxicity
from rxlens.session import stored


def is_blank(text: str) -> Column:
    """Whether a text is missing or holds nothing but white space."""
    return ~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(spark, sf_dir)
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("record"), "text"), model)
    return scored.where("predicted = 0").select("record.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen earlier. Those of which nothing is left go; ``n_chars`` follows the text."""
    left = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("dropped_lines") > 0) & is_blank("text")
    changed = F.when(F.col("dropped_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.where(~emptied).withColumn("n_chars", changed).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, a missing one first.

    Ids can be missing or repeated, so id and text together name a document, and a group by its first one.
    """
    keyed = docs.withColumn("text_key", F.struct("doc_id", F.xxhash64(F.col("text").cast("string")).alias("hash")))
    groups = near_duplicates.near_duplicate_components(keyed.select(F.col("text_key").alias("doc_id"), "text"))
    chosen = groups.where("n_shingles > 0").select(F.col("component_id").alias("chosen")).distinct()
    named = keyed.where(~is_blank("text")).join(chosen, F.col("text_key").eqNullSafe(F.col("chosen")), "left_semi")
    return named.dropDuplicates(["text_key"]).select(*docs.columns).union(docs.where(is_blank("text")))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.benchmark_overlap(docs, jobs.table(spark, sf_dir, "benchmark"))
    hit = found.where("n_hit > 0").select(F.xxhash64("text").alias("hit")).distinct()
    return docs.join(hit, F.xxhash64("text") == F.col("hit"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids in place of the text."""
    return byte_pairs.encode_texts(docs, jobs.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
