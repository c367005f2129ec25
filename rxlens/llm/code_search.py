"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is four segments of 16 bits, and each segment has its own index. If two codes
differ in fewer than ``4 * (r + 1)`` bits, some segment differs in ``r`` bits at most. The
search therefore looks up all segment values within a radius that grows bit by bit, segment by
segment, computes the true distance of what it finds, and stops for a query as soon as the
distance that is proven covered reaches its kth best. Table and queries meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16
INDEX_BLOCK, QUERY_BLOCK = 16384, 1024


def sign_code(vector: str) -> Column:
    """A 64-bit code of the signs of a vector's first 64 numbers; missing numbers count as not positive."""
    bits = [F.when(F.get(vector, k) > 0, F.lit(1 << k if k < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
            for k in range(64)]
    code = bits[0]
    for bit in bits[1:]:
        code = code.bitwiseOR(bit)
    return code


@cache
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


def nearest_codes(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, row number and distance of each query's ``k`` nearest codes, ties by smaller id; its own id is left out."""
    by_id = np.argsort(ids, kind="stable")
    codes, ids = codes[by_id], ids[by_id]
    segment = lambda x, s: (x >> np.uint64(s * SEGMENT_BITS) & np.uint64(0xFFFF)).astype(np.int64)
    tables = []
    for s in range(SEGMENTS):
        values = segment(codes, s)
        tables.append((np.argsort(values, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))])))
    open_, reach = np.arange(len(queries)), np.full(len(queries), 65)
    found, dist = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for step in range(SEGMENTS * (SEGMENT_BITS + 1)):
        radius, s = divmod(step, SEGMENTS)
        order, starts = tables[s]
        for part in np.array_split(_flips(radius), max(1, len(_flips(radius)) * len(open_) // 200_000)):
            value = segment(queries[open_], s)[:, None] ^ part
            first, size = starts[value].ravel(), (starts[value + 1] - starts[value]).ravel()
            rows = order[np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())]
            query = np.repeat(np.repeat(open_, len(part)), size)
            apart = np.bitwise_count(codes[rows] ^ queries[query]).astype(np.int64)
            near = (apart <= reach[query]) & (ids[rows] != query_ids[query])
            found, dist = np.concatenate([found, (query * 65 + apart)[near] * len(codes) + rows[near]]), None
        found = np.unique(found)  # by query, distance, id
        query, dist = found // len(codes) // 65, found // len(codes) % 65
        rank = np.arange(len(found)) - np.searchsorted(query, query)
        found, query, dist, rank = (x[rank < k] for x in (found, query, dist, rank))
        last = rank == k - 1
        reach[query[last]] = dist[last]
        open_ = open_[reach[open_] > step]  # all codes within ``step`` bits have been seen
        if not len(open_):
            break
    return query, by_id[found % len(codes)], dist


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, codes, query_ids, queries = (batch.column(c).slice(row, 1).flatten().to_numpy(zero_copy_only=False) for c in range(4))
                query, found, distance = nearest_codes(codes.view(np.uint64), ids, queries.view(np.uint64), query_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(ids[found]), pa.array(distance.astype(np.int32))],
                                                 ["query_id", "neighbour_id", "distance"])
    return run


def _blocks(codes: DataFrame, size: int, prefix: str) -> DataFrame:
    """Rows packed into blocks of about ``size``, numbered from 0."""
    count = codes.count() // size + 1
    return (codes.withColumn(prefix, F.pmod(F.xxhash64("id"), F.lit(count))).groupBy(prefix)
            .agg(F.collect_list("id").alias(f"{prefix}_ids"), F.collect_list("code").alias(f"{prefix}_codes")))


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``table`` nearest to each query by Hamming distance, exactly.

    Both have columns ``id`` and ``code`` (64 bits as a long). Returns ``query_id``, ``rank`` (from 1),
    ``neighbour_id`` and ``distance``; ties go to the smaller id, and a query does not find its own id. Rows without id
    or code are left out, a repeated id counts once (with its smallest code), and a table of
    fewer than ``k`` other rows gives fewer neighbours.
    """
    table, queries = (x.where("id is not null and code is not null").groupBy("id").agg(F.min("code").alias("code"))
                      for x in (table, queries))
    blocks, asked = _blocks(table, INDEX_BLOCK, "index"), _blocks(queries, QUERY_BLOCK, "query")
    # Every query block meets every index block, each pair as one row.
    numbers = table.count() // INDEX_BLOCK + 1
    pairs = (asked.withColumn("index", F.explode(F.sequence(F.lit(0), F.lit(numbers - 1)).cast("array<bigint>")))
             .join(blocks, "index").select("index_ids", "index_codes", "query_ids", "query_codes", "index", "query")
             .repartition("index", "query").drop("index", "query"))
    near = pairs.mapInArrow(_search(k), "query_id long, neighbour_id long, distance int")
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance")
