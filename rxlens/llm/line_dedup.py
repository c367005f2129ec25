"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Near repeats are found by deletion neighbourhoods. A line of ``n`` words has ``n`` variants
with one word left out. Two lines differ by one exchanged word when they share a variant
with the same place left out, and by one added word when a variant of one is the other. Equal
hashes thus prove the edit distance, and a minimum for each hash finds the earliest line
without forming pairs. Only lines that share their first or their last words with another
line emit variants: a single edit cannot change both ends. Shared ends are marked in a bit map of
fixed size that every task gets, so texts need not be moved to find such lines; where a bit is marked by chance, a line
emits variants in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.hashing import BYTE_CODES, SpanHash, mix, text_slices, word_spans
from rxlens.session import stored

#: Words a line needs for a repeat with one word changed to count; exact repeats of any length do.
MIN_NEAR_WORDS = 8
#: Size of the map that marks shared line ends: 16 MB.
MAP_BITS = 1 << 27
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[32, *range(9, 14)]] = False
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of every line: text number, line number; hashes of all words; each line's first word."""
    breaks = np.flatnonzero(data == 10)
    text_of_break = np.searchsorted(offsets, breaks, "right") - 1
    per_text = np.bincount(text_of_break, minlength=len(offsets) - 1) + 1
    text = np.repeat(np.arange(len(per_text)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = np.empty(len(text), np.int64)
    starts[number == 0] = offsets[:-1]
    starts[number > 0] = breaks + 1
    begin, end, _ = word_spans(data, offsets, _WORD_BYTE)
    first = np.append(np.searchsorted(begin, starts), len(begin))
    return text, number, SpanHash(data, BYTE_CODES).of(begin, end), first


def _sequence_hash(words: np.ndarray) -> np.ndarray:
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), _BASE)]))
    return np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1])])


def _line_keys(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """For lines that start at the words ``first``: their ids and their end keys.

    End keys are hashes of a line's first and last words, as many as a line one word shorter or longer has too.
    """
    sums = _sequence_hash(words)
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), _INVERSE)]))
    span = lambda a, b: (sums[b] - sums[a]) * back[a]
    start, stop = first[:-1], first[1:]
    n = stop - start
    ids, long = span(start, stop), np.flatnonzero(n >= MIN_NEAR_WORDS)
    start, stop = start[long], stop[long]
    size, shorter = (1 << (np.frexp(m)[1].astype(np.int64) - 2) for m in (n[long], np.maximum(n[long] - 1, MIN_NEAR_WORDS)))
    ends = np.stack([span(a, b) + (2 * s + k).astype(np.uint64) for s in (size, shorter)
                     for k, (a, b) in enumerate(((start, start + s), (stop - s, stop)))], axis=1)
    wanted = np.ones(ends.shape, bool)
    wanted[:, 2:] = (size != shorter)[:, None]
    offsets = np.zeros(len(n) + 1, np.int32)
    offsets[long + 1] = wanted.sum(axis=1)
    return ids, pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(mix(ends[wanted]).view(np.int64)))


def _variants(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the line without each of its words: alone, and together with the place left out."""
    sums = _sequence_hash(words)
    short = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    return mix(short), mix(mix(short) + np.arange(1, len(words) + 1, dtype=np.uint64))


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, _, data, offsets in text_slices(batch.column(1)):
            text, number, words, first = _lines(data, offsets)
            ids, ends = _line_keys(words, first)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text + lo)), pa.array(number.astype(np.int32)),
                pa.array(np.diff(first).astype(np.int32)), pa.array(ids.view(np.int64)), ends,
            ], ["at", "line", "n_words", "line_id", "ends"])


def _marked(hashes: DataFrame) -> Broadcast:
    """A map of MAP_BITS bits with one for each value of the only column."""
    place = F.pmod(F.col(hashes.columns[0]), F.lit(MAP_BITS))
    words = (hashes.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas())
    bits = np.zeros(MAP_BITS // 64, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def _variant_rows(shared: Broadcast):
    """For each line with a marked end its keys: itself, then its variants without and with the place left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = shared.value, set()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                _, _, words, first = _lines(data, offsets)
                ids, ends = _line_keys(words, first)
                place = ends.flatten().to_numpy().view(np.uint64) % np.uint64(MAP_BITS)
                hit = marks[place >> np.uint64(6)] >> (place & np.uint64(63)).astype(np.int64) & 1
                line = np.repeat(np.arange(len(ids)), np.diff(ends.offsets.to_numpy()))
                owners, keys = [], []
                for at in np.unique(line[hit > 0]):
                    if (me := ids[at]) in seen:
                        continue
                    seen.add(me)  # copies within a task emit once
                    owners.append(me)
                    keys.append(np.concatenate([mix(np.array([me])), *_variants(words[first[at]:first[at + 1]])]))
                if keys:
                    ends_at = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(owners).view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(ends_at), pa.array(np.concatenate(keys).view(np.int64)))], ["line_id", "keys"])
    return run


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line left out of ``text`` that repeats an earlier line of the table.

    ``docs`` needs ``doc_id`` and ``text``; other columns may have any names and stay. Lines end
    at a line feed. A line counts as repeated when an earlier one has the same words, or, from
    8 words on, the same but for one word exchanged, added or left out; whether that earlier line
    stays does not matter. Blank lines always stay. A line written without spaces is one word,
    so its exact repeats count, whatever its length. Earlier means: smaller
    doc_id (a missing one first), then the text's hash, then the line number. Rows equal in both
    doc_id and text count as one and get the same result. Missing texts stay missing.
    Adds ``dropped_lines``, the number of lines left out.
    """
    keyed = docs.select(F.struct("*").alias("record"), F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("hash")).alias("at"),
                        F.col("text").cast("string").alias("whole"))
    at = keyed.schema["at"].dataType.simpleString()
    lines = stored(keyed.where("whole is not null").select("at", "whole").mapInArrow(
        _line_rows, f"at {at}, line int, n_words int, line_id long, ends array<long>"), "lines")

    # The first place of each different line.
    known = stored(lines.where(F.col("n_words") > 0).groupBy("line_id")
                   .agg(F.min(F.struct("at", "line")).alias("first")), "known-lines")
    ends = lines.where(F.col("n_words") > 0).select("line_id", F.explode("ends").alias("end"))
    shared = _marked(ends.groupBy("end").agg(F.min("line_id").alias("x"), F.max("line_id").alias("y")).where("x <> y").select("end"))
    # The role a line has under a key: itself (0), without a word (1), without the word at a certain place (2).
    role = F.when(F.col("pos") == 0, 0).when(2 * F.col("pos") < F.col("n_keys"), 1).otherwise(2).cast("byte")
    variants = stored(keyed.where("whole is not null").select("whole").mapInArrow(_variant_rows(shared), "line_id long, keys array<long>")
                      .dropDuplicates(["line_id"]).join(known.select("line_id", "first"), "line_id")
                      .select("line_id", "first", F.size("keys").alias("n_keys"), F.posexplode("keys").alias("pos", "key"))
                      .select("key", "line_id", role.alias("role"), "first"), "line-variants")
    # Most keys belong to one line alone.
    earliest = stored(variants.groupBy("key").agg(
        F.min("line_id").alias("x"), F.max("line_id").alias("y"),
        *[F.min(F.when(F.col("role") == r, F.col("first"))).alias(f"first_{r}") for r in range(3)]).where("x <> y").drop("x", "y"), "shared-variants")
    near = (variants.join(earliest, "key")
            .where("role = 0 and first_1 < first or role = 1 and first_0 < first or role = 2 and first_2 < first")
            .select("line_id", F.lit(True).alias("near")).distinct())

    judged = known.join(near, "line_id", "left").select("line_id", "first", "near")
    flags = (lines.join(judged, "line_id", "left")
             .withColumn("drop", F.col("first").isNotNull() & (F.col("near").isNotNull() | (F.struct("at", "line") != F.col("first"))))
             .groupBy(F.col("at").alias("place")).agg(F.array_sort(F.collect_set(F.struct("line", "drop"))).alias("flags"))
             .where(F.exists("flags", lambda f: f["drop"])))
    kept = F.expr("transform(filter(zip_with(split(whole, '\\n', -1), flags, (l, f) -> struct(l, f.drop as gone)), x -> not x.gone), x -> x.l)")
    text = F.when(F.col("flags").isNull(), F.col("whole")).otherwise(F.array_join(kept, "\n"))
    dropped = F.coalesce(F.size(F.filter("flags", lambda f: f["drop"])), F.lit(0))
    return (keyed.join(flags, F.col("at").eqNullSafe(F.col("place")), "left")
            .select(*[text.alias("text") if c == "text" else F.col(f"record.`{c}`") for c in docs.columns if c != "dropped_lines"],
                    F.when(F.col("flags").isNull(), 0).otherwise(dropped).alias("dropped_lines")))
