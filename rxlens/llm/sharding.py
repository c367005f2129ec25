"""Shuffle a table into training shards of equal length: scatter, shuffle, write.

Two passes, built from DataFrame functions alone. The first deals every record to one of
many memory-sized buckets by a seeded hash. The second puts each bucket into a random
order (``shuffle`` is a Fisher-Yates shuffle) and writes it. Read one after
another, the buckets are a uniformly random order of all records; shards are equal
stretches of that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.session import stored

BUCKET_BYTES = 16 << 20


def text_bytes(column: str = "text"):
    """Bytes a record takes in a shard: its text in UTF-8 and 16 bytes besides."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 16


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0, text: str = "text",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``docs``, with ``shard`` (0 to n_shards - 1) and ``slot``.

    Row counts of the shards differ by one at most, and ``slot`` counts each shard's rows
    from 0 without gaps. Every row counts by itself, so repeated rows, a frequent key and
    missing values change nothing; an empty table gives an empty result. Columns of
    ``docs`` may have any names. The buckets are written to the shared folder, so the
    order is fixed once the call returns. Rows that a join or grouping has just produced should
    be stored first: a repeated task must find them in the same order.
    """
    total = docs.agg(F.sum(text_bytes(text))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    rows = docs.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row"))
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(buckets)))
    written = stored(
        scattered.repartition(buckets, "bucket")
        .groupBy("bucket").agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("position", "record")), "shards")

    # One small row for every 16 MB of text, so this side stays far below the size of a task.
    sizes = written.groupBy("bucket").agg(F.count("*").alias("size"))
    starts = sizes.select(
        "bucket",
        (F.sum("size").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("start"),
        F.sum("size").over(Window.partitionBy()).alias("total"))
    placed = (written.join(F.broadcast(starts), "bucket")
              .withColumn("place", F.col("start") + F.col("position"))
              .withColumn("shard", F.expr(f"place * {n_shards} div total")))
    return placed.select("record.*", F.col("shard").cast("int").alias("shard"),
                         F.expr(f"place - (shard * total + {n_shards} - 1) div {n_shards}").alias("slot"))
