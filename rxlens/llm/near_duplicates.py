"""Near-duplicate documents: an exact Jaccard join over word shingles.

A document is the set of its distinct five-word shingles. Of two sets with a Jaccard similarity of 3/4 or more, each
lacks at most a quarter of the other's shingles. So with all shingles in one fixed order, the first ``n // 4 + 1`` of
both sets have at least one in common. Those shingles are the join keys.

Order of the shingles: uncommon ones first. A passage that many documents
share thus gives no keys, unless it makes up most of a document.

Within a key each set is compared with a few hubs. Only sets that are not connected after
that are compared with each other, first by a bit sketch and then exactly. A place of a sketch holds the parity of the
shingles hashed to it, so two sketches differ in no more places than their sets in shingles. So no link
between different components is lost, and a large group of copies costs one
comparison for each member and hub instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.components import connected_components
from rxlens.llm.hashing import LOWER_CODES, SpanHash, mix, text_slices, word_spans
from rxlens.session import passing_tables, stored

WORDS = 5
#: A shingle is common when it occurs in this share of the documents.
COMMON_SHARE = 0.005
#: Times that the sets of each key are compared with another hub, drawn for that key, before all that are left are compared.
HUB_TURNS = 1
#: Under keys of up to so many members, pairs are counted; larger keys are compared in blocks of about ``BLOCK`` members.
FEW_MEMBERS, BLOCK = 32, 512
#: Words of sketches that are compared at once within a block.
COMPARED = 1 << 17
#: So many of its large keys each set takes along, to leave out pairs that have met under an earlier one.
LISTED = 16
#: The join keys are worked off in so many shares, since all at once take up several times the texts' space.
SHARES = 2
#: Bytes other than white space (space, tab to carriage return) make words.
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[32, 9, 10, 11, 12, 13]] = False
_STEP = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                                0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]
#: Makes the keys of one size band different from those of all others.
_BAND_CODES = mix(_STEP[1] + np.arange(32, dtype=np.uint64))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. ``np.unique`` looks them up in a hash table first, which takes ten times as long."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """For runs of texts: first row, row after the last, and the sorted shingle hashes of each."""
    for lo, hi, data, offsets in text_slices(column, 1 << 21):
        starts, ends, text = word_spans(data, offsets, _WORD_BYTE)
        words = SpanHash(data, LOWER_CODES).of(starts, ends)
        grams = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k, step in enumerate(_STEP):
            grams += words[k:k + len(grams)] * step
        grams = mix(grams)
        first = np.searchsorted(text, np.arange(hi - lo + 1))
        sets = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= WORDS:
                sets.append(_distinct(grams[a:b - WORDS + 1]))
            else:  # fewer words: the whole sequence is the one shingle
                short = sum((w * s for w, s in zip(words[a:b][:, None], _STEP, strict=False)),
                            np.full(1, b - a, np.uint64))
                sets.append(mix(short)[:b - a])
        yield lo, hi, sets


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sizes = np.array([len(s) for s in sets], np.uint64)
    ends = np.cumsum(sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(np.concatenate(sets) + _STEP[0]))])
    return (mix(sums[ends] - sums[ends - sizes]) + mix(sizes)).view(np.int64)


def _levels(n: int) -> list[int]:
    """Size bands in which a set of ``n`` meets all partners up to 4/3 of its size."""
    band = lambda size: 0 if size < 64 else (int(size).bit_length() - 7) // 2 + 1
    return sorted({band(n), band(n * 4 // 3)})


def _sketch(shingles: np.ndarray, level: int) -> np.ndarray:
    """One bit for each of 1024 or more places: the parity of the shingles hashed to it."""
    bits = 256 * 4 ** max(1, level)
    odd = np.bincount((mix(shingles ^ _STEP[2]) & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, sets in shingle_sets(batch.column(1)):
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(4, COMMON_SHARE * (hi - lo))
            lists = np.zeros(hi - lo + 1, np.int32)
            lists[1:] = often.sum()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(_set_ids(sets)),
                pa.ListArray.from_arrays(pa.array(lists), pa.StructArray.from_arrays(
                    [pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])),
                pa.array([[{"level": k, "bits": _sketch(s, k)} for k in _levels(len(s))] if len(s) else [] for s in sets],
                         pa.list_(pa.struct([("level", pa.int32()), ("bits", pa.list_(pa.int64()))]))),
            ], ["doc_id", "n_shingles", "set_id", "common", "sketches"])


def _keys(shingles: np.ndarray, level: int, common: np.ndarray) -> np.ndarray:
    """The shingles that serve as join keys among sets of a size band: a quarter and one more, uncommon ones first."""
    keys = mix(shingles ^ _BAND_CODES[level])
    often = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(len(keys), bool)
    wanted, rare = len(shingles) // 4 + 1, keys[~often]
    if len(rare) > wanted:
        return np.partition(rare, wanted)[:wanted]
    return np.concatenate([rare, np.sort(keys[often])[:wanted - len(rare)]])


def _signatures(common, share: int):
    """For a share of the keys, rows that meet others by ``meeting``. ``key`` and ``hub`` are set where a key has come before in the same run of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, seen = common.value, set()
        for batch in batches:
            for _, _, sets in shingle_sets(batch.column(0)):
                keys, owners, levels = [], [], []
                for s, owner in zip(sets, _set_ids(sets).tolist(), strict=True):
                    if len(s) == 0 or owner in seen:
                        continue
                    seen.add(owner)  # copies within a task send their keys once
                    for level in _levels(len(s)):
                        found = _keys(s, level, often)
                        keys.append(found[found % np.uint64(SHARES) == share])
                        owners.append(np.full(len(keys[-1]), owner, np.int64))
                        levels.append(np.full(len(keys[-1]), level, np.int32))
                if not sum(map(len, keys)):
                    continue
                key, owner, level = (np.concatenate(x) for x in (keys, owners, levels))
                order = np.lexsort((owner, key))
                key, owner, level = key[order].view(np.int64), owner[order], level[order]
                new = np.concatenate([[True], key[1:] != key[:-1]])
                hub = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
                apart = (mix((key ^ owner).view(np.uint64))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(new, key, apart)), pa.array(owner), pa.array(level), pa.array(key, mask=new), pa.array(hub, mask=new)],
                    ["meeting", "set_id", "level", "key", "hub"])
    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, sets in shingle_sets(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(sets)),
                                              pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "shingles"])


def _differing(a: str, b: str) -> Column:
    """Places in which two bit sketches differ."""
    return F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")


def _folded(bits: str) -> Column:
    """The sketch with a quarter of the places, as if the shingles had been hashed to those."""
    return F.expr(f"transform(slice({bits}, 1, size({bits}) div 4), (x, i) -> x ^ {bits}[i + size({bits}) div 4]"
                  f" ^ {bits}[i + size({bits}) div 2] ^ {bits}[i + 3 * size({bits}) div 4])")


def _alike_in_size(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b), with their level, whose sizes allow a similarity of 3/4; ``n_a`` and ``n_b`` are added."""
    size = lambda c: sketches.select(F.col("set_id").alias(c), "level", F.col("n").alias(f"n_{c}"))
    return (pairs.join(size("a"), ["a", "level"]).join(size("b"), ["b", "level"])
            .where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)"))


def _close(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b), with their level, whose sizes and sketches allow a similarity of 3/4, as a stored table.

    Sketches take far more space than pairs. So they travel only for pairs alike in size, and the long ones
    only for the few pairs that pass the folded ones, once the space of those is free again.
    """
    pairs = _alike_in_size(pairs, sketches)
    with passing_tables(pairs.sparkSession) as keep:
        for bits in ("folded", "bits"):
            side = lambda c, bits=bits: sketches.select(F.col("set_id").alias(c), "level", F.col(bits).alias(f"bits_{c}"))
            passed = (pairs.join(side("a"), ["a", "level"]).join(side("b"), ["b", "level"])
                      .where(7 * _differing("bits_a", "bits_b") <= F.expr("n_a + n_b")))
            if bits == "folded":
                pairs = keep(passed.select("level", "a", "b", "n_a", "n_b"), "folded-pairs")
        return stored(passed.select("a", "b").distinct(), "close-pairs")


def _close_in_block(rows: pa.Table) -> pa.Table:
    """The pairs of a block of one key's members whose sizes and folded sketches allow a similarity of 3/4.

    Near copies share many keys. A pair is left out if both sets list an earlier key, since it has met there.
    """
    rows = rows.sort_by("n").combine_chunks()
    key, lists = rows["key"][0].as_py(), rows["listed"].combine_chunks()
    listed = np.full((len(rows), LISTED), np.iinfo(np.int64).max)
    listed[np.arange(LISTED) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    ids, n, root, part = (rows[c].to_numpy() for c in ("set_id", "n", "root", "part"))
    bits = rows["folded"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
    within = len(np.unique(part)) == 1
    last = np.searchsorted(n, 4 * n // 3, "right")
    found = [np.zeros((0, 2), np.int64)]
    step = max(1, COMPARED // bits.size)  # short sketches: many members at once, since a call for each takes longer than its work
    for lo in range(0, len(ids), step):
        one = np.arange(lo, min(lo + step, len(ids)))[:, None]
        other = np.arange(lo + 1, last[one[-1, 0]])
        a, b = np.nonzero((other > one) & (other < last[one]) & (root[other] != root[one]) & (within | (part[other] != part[one])))
        a, b = a + lo, b + lo + 1
        close = 7 * np.bitwise_count(bits[b] ^ bits[lo if step == 1 else a]).sum(1, dtype=np.int64) <= n[a] + n[b]
        a, b = a[close], b[close]
        for k in _distinct(a) if len(a) else a:
            near = b[a == k]
            near = near[~np.isin(listed[near], listed[k][listed[k] < key]).any(1)]
            found.append(np.stack([np.full(len(near), ids[k]), ids[near]], 1))
    pairs = np.concatenate(found)
    return pa.table({"level": np.full(len(pairs), rows["level"][0].as_py(), np.int32), "a": pairs.min(1), "b": pairs.max(1)})


def _close_by_key(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The same for all sets that share a key and are in different components.

    ``members`` has ``key``, ``level``, ``set_id``, ``root`` and ``n_members`` of the key. Two linked sets have
    at least 3/7 of their sizes' sum in common, so each misses a known number of shingles at most, and all its keys beyond that
    number are shared. Pairs that meet
    under keys of few members are therefore counted, and most drop out before any sketch is read. A pair
    may have further keys in common that have many members; under those, all are compared, in blocks of bounded size.
    """
    few = members.where(F.col("n_members") <= FEW_MEMBERS).select("key", "level", "set_id", "root")
    a, b = few.alias("a"), few.alias("b")
    met = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.root") != F.col("b.root")) & (F.col("a.set_id") < F.col("b.set_id")))
           .groupBy("a.level", F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).agg(F.count(F.lit(1)).alias("shared")))
    met = (_alike_in_size(met, sketches)
           .where("shared > (3 * (n_a + n_b) + 6) div 7 - greatest(n_a, n_b) + greatest(n_a, n_b) div 4").select("level", "a", "b"))

    # The largest component under a key is not compared with itself: its parts, numbered -1, -2, ..., meet only those of the rest.
    many = members.where(F.col("n_members") > FEW_MEMBERS)
    largest = (many.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n_largest"))
               .groupBy("key").agg(F.max(F.struct("n_largest", F.col("root").alias("largest"))).alias("l")).select("key", "l.*"))
    listed = many.groupBy("set_id", "level").agg(F.slice(F.array_sort(F.collect_set("key")), 1, LISTED).alias("listed"))
    parts = lambda n: F.ceil(n / BLOCK).cast("int")
    inner, rest = parts(F.col("n_largest")), parts(F.col("n_members") - F.col("n_largest"))
    inside, dealt = F.col("root") == F.col("largest"), F.xxhash64("set_id")
    blocks = (many.join(largest, "key").where("n_members > n_largest")
              .join(listed.join(sketches.select("set_id", "level", "n", "folded"), ["set_id", "level"]), ["set_id", "level"])
              .withColumn("part", F.when(inside, -1 - F.pmod(dealt, inner)).otherwise(F.pmod(dealt, rest)).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.when(inside, 0).otherwise(-inner), rest - 1)))
              .select("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "level", "set_id", "root", "n", "folded", "listed"))
    close = blocks.groupBy("key", "x", "y").applyInArrow(_close_in_block, "level int, a long, b long")
    with passing_tables(members.sparkSession) as keep:  # one after the other, so that their shuffled rows are not on disk together
        return _close(keep(met, "met-by-few").union(keep(close, "met-in-blocks")).distinct(), sketches)


def _linked(pairs: DataFrame, docs: DataFrame, holders: DataFrame) -> DataFrame:
    """The stored pairs (a, b) whose exact Jaccard similarity is 3/4 or more, from the texts that ``holders`` names."""
    with passing_tables(docs.sparkSession) as keep:
        wanted = keep(pairs.select("a").union(pairs.select("b")).distinct().join(holders, F.col("a") == F.col("set_id"))
                      .select("holder").distinct(), "holders")
        sets = keep(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi").select("text")
                    .mapInArrow(_full_sets, "set_id long, shingles array<long>"), "shingle-sets")
        side = lambda c: sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"s_{c}"))
        return stored(pairs.join(side("a"), "a").join(side("b"), "b")
                      .withColumn("common", F.size(F.array_intersect("s_a", "s_b")))
                      .where("100 * common >= 75 * (size(s_a) + size(s_b) - common)").select("a", "b").distinct(), "links")


def _shared_keys(docs: DataFrame, common, share: int) -> DataFrame:
    """For a share of the keys, the sets that have a key in common with another one, the key's hub.

    Members that a task has already joined to a hub are dealt out evenly; hubs meet by key.
    """
    signed = docs.select("text").mapInArrow(_signatures(common, share), "meeting long, set_id long, level int, key long, hub long")
    return (signed.withColumn("hub", F.min(F.coalesce("hub", "set_id")).over(Window.partitionBy("meeting")))
            .where("hub <> set_id").select(F.coalesce("key", "meeting").alias("key"), "level", "set_id", "hub"))


def _apart_by_key(members: DataFrame, roots: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Members of the keys that hold more than one component, with their component, as a table stored by ``keep``."""
    with passing_tables(members.sparkSession) as brief:
        placed = brief(members.join(roots, F.col("set_id") == F.col("node"), "left")
                      .select("key", "level", "set_id", F.coalesce("root", "set_id").alias("root")), "placed")
        split = (placed.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count(F.lit(1)).alias("n_members"))
                 .where("x <> y").select("key", "n_members"))
        return keep(placed.join(split, "key"), "apart")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Component of near duplicates for every document.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of characters other than white
    space, A-Z read as a-z. Two documents are linked when the Jaccard similarity of their
    sets of five-word shingles is 0.75 or more; a text of fewer words is one shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``set_id`` (equal for equal
    sets), ``component_id`` (smallest doc_id reachable over links). Missing and blank texts
    have no shingles, link to nothing and keep their own doc_id. Repeated rows give repeated
    results; a missing doc_id is ignored as a component's name unless it has no other.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    with passing_tables(spark) as keep:
        with passing_tables(spark) as brief:
            read = brief(docs.mapInArrow(
                _summaries, f"doc_id {id_type}, n_shingles long, set_id long, common array<struct<shingle:long,n:long>>, "
                            "sketches array<struct<level:int,bits:array<long>>>"), "shingle-summary")
            summary = stored(read.select("doc_id", "n_shingles", "set_id"), "shingle-counts")
            known = read.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("sketches").alias("sketches"))
            sketches = keep(known.select("set_id", "n", F.explode("sketches").alias("s")).select("set_id", "n", "s.level", "s.bits")
                            .withColumn("folded", _folded("bits")), "sketches")
            # At most 2 / COMMON_SHARE times the mean number of shingles in a document.
            often = (read.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.n").alias("n"))
                     .where(F.col("n") >= COMMON_SHARE / 2 * summary.count()).select("shingle").toPandas())
        holders = summary.groupBy("set_id").agg(F.min("doc_id").alias("holder"))
        common = spark.sparkContext.broadcast(np.sort(often["shingle"].to_numpy(np.int64).view(np.uint64)))

        def joined(roots: DataFrame, pairs: DataFrame) -> DataFrame:
            """The components after the links among ``pairs`` are added."""
            known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
            return connected_components(known.union(_linked(pairs, docs, holders)))

        with passing_tables(spark) as brief:
            with passing_tables(spark) as briefer:
                shared = reduce(DataFrame.union, [briefer(_shared_keys(docs, common, share), "shared-keys") for share in range(SHARES)])
                stars = shared.select("level", F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
                roots = connected_components(_linked(_close(stars, sketches), docs, holders))
                members = brief(shared.select("key", "level", "set_id").union(shared.select("key", "level", F.col("hub"))).distinct(), "members")

            # A set meets a different hub under each of its keys; that joins most of what the first hub has missed.
            for turn in range(HUB_TURNS):
                with passing_tables(spark) as briefer:
                    apart = _apart_by_key(members, roots, briefer)
                    order = F.struct(F.xxhash64("key", "set_id", F.lit(turn)), F.col("set_id").alias("b"), F.col("root").alias("other"))
                    hubs = apart.groupBy("key").agg(F.min(order).alias("hub")).select("key", "hub.b", "hub.other")
                    pairs = apart.join(hubs, "key").where("root <> other").select("level", F.col("set_id").alias("a"), "b").distinct()
                    roots = joined(roots, _close(pairs, sketches))
            apart = _apart_by_key(members, roots, keep)

        # What is still apart is compared in full.
        roots = joined(roots, _close_by_key(apart, sketches))

    placed = (summary.groupBy("set_id").agg(F.min("doc_id").alias("first"))
              .join(roots, F.col("set_id") == F.col("node"), "left")
              .select("set_id", "first", F.coalesce("root", "set_id").alias("root")))
    named = placed.join(placed.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(
        "set_id", "component_id")
    return (summary.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", "set_id",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
