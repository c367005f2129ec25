"""The corpus operators applied to the tables of a folder; each job takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm import (
    byte_pairs,
    code_search,
    decontamination,
    filter_audit,
    language_model,
    line_dedup,
    main_text,
    near_duplicates,
    repeated_bytes,
    secrets,
    sharding,
    toxicity,
    vector_codes,
)

SHARDS = 40
#: Every so many rows of the vectors one is a query.
QUERY_EVERY = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> dict[bytes, int]:
    """Merge ranks of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, chosen by its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents of a folder that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.train_toxicity(labels, table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order, dealt to 40 shards of equal length."""
    docs = table(spark, folder, "documents")
    placed = sharding.shuffle_into_shards(docs, SHARDS)
    return placed.select("doc_id", sharding.text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_components(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    found = decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every fiftieth one, by the signs of their numbers."""
    codes = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.when(F.col("embedding").isNotNull(), code_search.sign_code("embedding")).alias("code"))
    return code_search.nearest_neighbours(codes, codes.where(F.col("id") % QUERY_EVERY == 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text of 100 bytes or more."""
    return repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document: counts and places."""
    found = secrets.scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "guess")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that has not seen the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = vocabulary()
    encoded = byte_pairs.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all vectors, from codebooks of 16 entries, and what the codes lose."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codec = vector_codes.learn_codec(vectors)
    if codec is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    encoded = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, codec))
    digest = hashlib.sha256(",".join(map(str, codec.entries.ravel().tolist())).encode()).hexdigest()
    return encoded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model that has not seen one document in seven."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"))
    model = language_model.train_language_model(docs.where("not held_out"))
    return language_model.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes per language, for every order of the filters."""
    return filter_audit.audit_orders(filter_audit.count_failures(table(spark, folder, "documents"), table(spark, folder, "labels")))
