"""Remove repeated passages: every byte of a 100-byte string that also starts earlier.

Texts are parsed into overlapping phrases by a rolling hash. Among the 24-byte grams of a
100-byte window, the one with the smallest hash is the window's trigger; consecutive
windows with the same trigger make a phrase. Equal windows have equal triggers at equal places, wherever
they stand, so only phrases with a repeated trigger can hold repeated windows. Of those, equal
phrases form a dictionary that keeps each one's first place, and all windows of a later
occurrence are repeats. Windows are compared one by one only between different phrases
that share a trigger and some 75 bytes around it: at the borders of repeated passages.

Phrases with different triggers never meet, so the triggers are worked off in ``SHARES`` equal
shares. Each share reads all texts again, and only its own phrases take up disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rxlens.llm.hashing import SpanHash, mix, text_slices
from rxlens.session import passing_tables, stored

LENGTH = 100
GRAM = 24
SHARES = 2
_PLACE = np.uint64((1 << 24) - 1)
#: First and last start of a window, counted from its trigger, in three zones. The windows of a zone have a core in common.
_ZONES = ((GRAM - LENGTH, -51), (-50, -26), (-25, 0))
_CORE_BITS = 21


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:len(x) - step], x[step:])
        done += step
    return x


def _cores(hashes: SpanHash, first: np.ndarray, count: np.ndarray, trigger: np.ndarray) -> np.ndarray:
    """Short hashes of what all windows of a zone have in common, side by side in one number."""
    packed = np.zeros(len(first), np.uint64)
    for low, high in _ZONES:
        used = (first <= trigger + high) & (first + count > trigger + low)
        core = hashes.of(np.where(used, trigger + high, 0), np.where(used, trigger + low + LENGTH, 0))
        packed = packed << np.uint64(_CORE_BITS) | core >> np.uint64(64 - _CORE_BITS)
    return packed


def _phrases(data: np.ndarray, offsets: np.ndarray, share: int) -> tuple[np.ndarray, ...]:
    """Of every phrase whose trigger is in the share: text number, packed windows, trigger, phrase hash and cores.

    Windows are packed as the first one's start, the bytes from there to the trigger, and their number.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    hashes = SpanHash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    lowest = _sliding_min(grams & ~_PLACE | at.astype(np.uint64) & _PLACE, LENGTH - GRAM + 1)
    starts = at[:len(lowest)]
    trigger = starts + ((lowest - starts.astype(np.uint64)) & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(lowest)]
    whole = starts + LENGTH <= offsets[text + 1]
    starts, trigger, text = starts[whole], trigger[whole], text[whole]
    if not len(starts):
        return _phrases(data[:0], offsets, share)
    new = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(new, len(starts)))
    mine = grams[trigger[new]] % np.uint64(SHARES) == share
    new, count = new[mine], count[mine]
    first, trigger = starts[new], trigger[new]
    phrase = mix(hashes.of(first, first + count - 1 + LENGTH) + (trigger - first).astype(np.uint64))
    windows = first - offsets[text[new]] << 16 | trigger - first << 8 | count
    return text[new], windows, grams[trigger], phrase, _cores(hashes, first, count, trigger)


def _phrase_rows(share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases of a share. One for each trigger meets those of other runs of texts by ``meeting``, the others are dealt out evenly.

    ``trigger`` is set for triggers that repeat within the run.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in text_slices(batch.column(1), 1 << 20):
                text, windows, trigger, phrase, cores = _phrases(data, offsets, share)
                _, first, back, times = np.unique(trigger, return_index=True, return_inverse=True, return_counts=True)
                repeated, sent = times[back] > 1, np.zeros(len(trigger), bool)
                sent[first] = True
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(sent, trigger, mix(trigger + np.arange(len(trigger), dtype=np.uint64))).view(np.int64)),
                    batch.column(0).take(pa.array(text + lo)), pa.array(windows), pa.array(phrase.view(np.int64)),
                    pa.array(cores.view(np.int64)), pa.array(trigger.view(np.int64), mask=~repeated)],
                    ["meeting", "row", "windows", "phrase", "cores", "trigger"])
    return run


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the single windows of each wanted piece, side by side."""
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column(1)):
            wanted = batch.column(2).slice(lo, hi - lo)
            text = np.repeat(np.arange(hi - lo), pc.list_value_length(wanted).to_numpy())
            core, piece = wanted.flatten().flatten()
            first, count = piece.to_numpy() >> 8, piece.to_numpy() & 255
            ends = np.cumsum(count)
            start = np.repeat(first + offsets[text] - (ends - count), count) + np.arange(ends[-1])
            hashes = pa.array(SpanHash(data).of(start, start + LENGTH).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                core, batch.column(0).take(pa.array(text + lo)), pa.array(first),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), hashes)], ["core", "row", "first", "windows"])


def _zone_pieces(phrases: DataFrame) -> DataFrame:
    """The windows of each phrase by zone: ``core``, ``phrase``, ``row`` and ``piece`` (first start and number)."""
    start, ahead, count = F.shiftright("windows", 16), F.shiftright("windows", 8).bitwiseAND(255), F.col("windows").bitwiseAND(255)
    zones = []
    for k, (low, high) in enumerate(_ZONES):
        core = F.shiftright("cores", _CORE_BITS * (len(_ZONES) - 1 - k)).bitwiseAND((1 << _CORE_BITS) - 1)
        begin, end = F.greatest(F.lit(0), ahead + low), F.least(count, ahead + high + 1)
        zones.append(F.struct(F.xxhash64("trigger", F.lit(k), core).alias("core"), (end - begin).alias("n"),
                              ((start + begin) * 256 + end - begin).alias("piece")))
    return (phrases.select("phrase", "row", F.explode(F.array(*zones)).alias("zone")).where("zone.n > 0")
            .select("zone.core", "phrase", "row", "zone.piece"))


def _cut(text: bytes, ranges: list[int]) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left; ranges are packed as start and length."""
    if not ranges:
        return 0, 0, text
    packed = np.sort(np.asarray(ranges, np.int64))
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, packed >> 9, 1)
    np.add.at(edge, (packed >> 9) + (packed & 511), -1)
    gone = np.cumsum(edge[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _share_repeats(docs: DataFrame, kind: str, share: int) -> tuple[DataFrame, DataFrame]:
    """By row, for one share of the triggers: ranges of phrases that stand earlier too, and pieces whose windows are to be compared."""
    with passing_tables(docs.sparkSession) as keep:
        phrases = docs.mapInArrow(_phrase_rows(share), f"meeting long, row {kind}, windows long, phrase long, cores long, trigger long")
        repeated = keep(
            phrases.withColumn("times", F.count("*").over(Window.partitionBy("meeting"))).where("trigger is not null or times > 1")
            .select("row", "windows", F.coalesce("trigger", "meeting").alias("trigger"), "phrase", "cores"), "phrases")

        place = F.struct("row", "windows")
        dictionary = keep(repeated.groupBy("phrase").agg(F.min(place).alias("first"), F.min("trigger").alias("trigger"), F.min("cores").alias("cores")), "dictionary")
        later = (repeated.select("row", "windows", "phrase").join(dictionary.select("phrase", "first"), "phrase").where(place > F.col("first"))
                 .select("row", F.expr(f"(shiftright(windows, 16) * 512) + (windows & 255) + {LENGTH - 1}").alias("range")))
        later = stored(later.groupBy("row").agg(F.collect_list("range").alias("ranges")), "ranges")

        several = lambda rows, key: (rows.groupBy(key).agg(F.min("phrase").alias("x"), F.max("phrase").alias("y"))
                                     .where("x <> y").select(key))
        mixed = dictionary.join(several(dictionary, "trigger"), "trigger").select("trigger", "phrase", "cores", "first.*")
        pieces = keep(_zone_pieces(mixed), "pieces")
        wanted = (pieces.join(several(pieces, "core"), "core").groupBy("row")
                  .agg(F.collect_list(F.struct("core", "piece")).alias("wanted")))
        return later, stored(wanted, "wanted")


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Whole texts without the bytes of 100-byte strings that start earlier in the corpus too.

    ``docs`` needs ``doc_id`` and ``text``. Earlier means: in a smaller doc_id (a missing one
    comes first), among equal doc_ids in the text with the smaller hash, or in the same text at an earlier byte.
    Strings do not cross texts and are compared in the input, not in what is left. Rows equal in both columns count
    as one. Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining
    bytes, which may split a character). Missing texts are empty.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("row")
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(row, "text")
    kind = docs.schema["row"].dataType.simpleString()
    shares = [_share_repeats(docs, kind, share) for share in range(SHARES)]
    by_row = lambda rows, column: rows.groupBy(F.col("row").alias("holder")).agg(F.flatten(F.collect_list(column)).alias(column))

    wanted = by_row(reduce(DataFrame.union, [pieces for _, pieces in shares]), "wanted")
    with passing_tables(docs.sparkSession) as keep:
        windows = keep(docs.join(wanted, F.col("row").eqNullSafe(F.col("holder"))).select("row", "text", "wanted")
                       .mapInArrow(_window_rows, f"core long, row {kind}, first long, windows array<long>"), "windows")
        # Equal windows have equal cores, so hashes travel side by side and are taken apart where they meet.
        start = F.struct("row", "start")
        single = (windows.repartition("core").select("core", "row", "first", F.posexplode("windows").alias("at", "window"))
                  .select("core", "window", "row", (F.col("first") + F.col("at")).alias("start"))
                  .withColumn("earliest", F.min(start).over(Window.partitionBy("core", "window"))).where(start > F.col("earliest")))
        single = stored(single.groupBy("row").agg(F.collect_list(F.col("start") * 512 + LENGTH).alias("ranges")), "ranges")

    ranges = by_row(reduce(DataFrame.union, [later for later, _ in shares], single), "ranges")
    joined = docs.join(ranges, F.col("row").eqNullSafe(F.col("holder")), "left").select("row", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [t.encode() for t in part.column(1).to_pylist()]
                done = [_cut(t, r) for t, r in zip(texts, part.column(2).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array([d[0] for d in done], pa.int64()),
                    pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.binary())],
                    ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = StructType([joined.schema["row"], *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
                         StructField("kept", BinaryType())])
    return joined.mapInArrow(cut, schema).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
