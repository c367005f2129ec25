"""Score texts by an n-gram language model whose counts are held in log-frequency Bloom filters.

A count is kept by its order of magnitude: an n-gram of level q is entered in the filter q times, as
(n-gram, 1) to (n-gram, q). Asking for (n-gram, 1), (n-gram, 2) and so on until one is missing gives the level back,
never too low and seldom too high. The words themselves keep exact counts.

Each n-gram belongs to one *slice* by its hash. The number of slices follows the size of the
corpus, so that a slice is built by one task from a bounded number of distinct n-grams. Slices are sent to the workers in
packs of bounded size, and a worker holds one pack at a time while it scores a run of texts. All packs
together take some two bytes for each word of the corpus on every machine's disk.

A word's probability after its predecessors is their joint count, smoothed towards the word's
probability after one predecessor fewer, and at last towards its share of all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rxlens.llm.hashing import LOWER_CODES, SpanHash, mix, text_slices, word_spans
from rxlens.session import stored

#: Levels grow by this factor: counts of 1, 2, 3, 4-5, 6-7, 8-11, ...
LEVEL_BASE = 1.5
#: Bits in the filter for each entry, and how many of them an entry sets.
BITS, PROBES = 12, 6
#: Bytes of text for each slice, and slices sent together.
SLICE_BYTES, PACK = 16 << 20, 2
#: Bytes of text whose n-grams are counted or looked up together.
CHUNK_BYTES = 8 << 20
#: N-grams entered or probed, and tokens scored, in one go; what is computed on the way takes several times their space.
STEP = 1 << 17
#: How many sightings the shorter context counts for when n-gram counts are smoothed.
SMOOTHING = 30.0

_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False


def levels(counts: np.ndarray) -> np.ndarray:
    """The level of each count; 0 for a count of 0."""
    return np.where(counts > 0, 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(LEVEL_BASE) + 1e-9), 0).astype(np.int64)


def typical_counts(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that have each level."""
    smallest = lambda q: np.ceil(LEVEL_BASE ** (q - 1.0) - 1e-9)
    return np.where(level > 0, (smallest(level) + smallest(level + 1) - 1) / 2, 0)


def _bits_of(hashes: np.ndarray, level: int | np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The places in a filter of ``size`` bits that stand for (n-gram, level)."""
    first = mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    step = mix(first) | np.uint64(1)
    for k in range(PROBES):
        yield (first + np.uint64(k) * step) % np.uint64(size)


def fill_filter(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter, as bytes, with the level of every n-gram."""
    level = levels(counts)
    size = 8 * max(1, int(level.sum()) * BITS // 8)
    bits = np.zeros(size, bool)
    for at in range(0, len(hashes), STEP):
        own, own_level = hashes[at:at + STEP], level[at:at + STEP]
        for q in range(1, int(own_level.max()) + 1):
            for place in _bits_of(own[own_level >= q], q, size):
                bits[place] = True
    return np.packbits(bits, bitorder="little")


def probe_filter(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The level of every n-gram: how many entries in a row are found."""
    level = np.zeros(len(hashes), np.int64)
    for at in range(0, len(hashes), STEP):
        left, q = np.arange(at, min(at + STEP, len(hashes))), 0
        while len(left):
            q += 1
            for k, place in enumerate(_bits_of(hashes[left], q, 8 * len(data))):
                hit = (data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                if k == 0:
                    found = hit
                else:
                    found &= hit
            left = left[found]
            level[left] = q
    return level


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, each text followed by an end token, and the first token of each text."""
    starts, ends, text = word_spans(data, offsets, _WORD_BYTE)
    words, n_texts = SpanHash(data, LOWER_CODES).of(starts, ends), len(offsets) - 1
    first = np.searchsorted(text, np.arange(n_texts + 1)) + np.arange(n_texts + 1)
    tokens = np.full(len(words) + n_texts, _END)
    tokens[np.arange(len(words)) + text] = words
    return tokens, first


def _token_runs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about CHUNK_BYTES: first row, row after the last, tokens, and each text's first token."""
    begin, held, size = 0, [], 0
    for _, hi, data, offsets in text_slices(column):
        held.append(_tokens(data, offsets))
        size += len(data)
        if size >= CHUNK_BYTES or hi == len(column):
            starts = np.cumsum([0, *[len(tokens) for tokens, _ in held]])
            yield begin, hi, np.concatenate([tokens for tokens, _ in held]), np.concatenate(
                [*[first[:-1] + at for (_, first), at in zip(held, starts[:-1], strict=True)], starts[-1:]])
            begin, held, size = hi, [], 0


def _grams(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length from 2 to ``order``, the hash of the n-gram that ends at each token; texts begin with start tokens."""
    out, gram = [], tokens
    for n in range(1, order):
        before = np.roll(tokens, n)
        for k in range(n):
            at = first[:-1] + k
            before[at[at < first[1:]]] = _START
        gram = mix(gram * np.uint64(3) + before)
        out.append(gram)
    return out


def _by_slice(hashes: np.ndarray, n_slices: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(n_slices)).astype(np.int64)


def _added(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, sorted, with their counts added up."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
    return hashes[heads], np.add.reduceat(counts[order].astype(np.int64), heads) if len(hashes) else np.zeros(0, np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A model's slices, in packs of (words, counts, filter) by slice number, and its totals."""

    packs: list[Broadcast]
    n_slices: int
    order: int
    train_texts: int
    train_tokens: int
    train_words: int


def train_language_model(docs: DataFrame, order: int = 2, text: str = "text") -> LanguageModel:
    """Count all words and n-grams up to ``order`` of the texts of ``docs``; missing texts are empty."""
    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    n_texts, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_slices = 1 + size // SLICE_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, tokens, first in _token_runs(batch.column(0)):
                for kind, hashes in (("word", tokens), ("gram", np.concatenate([*_grams(tokens, first, order), tokens[:0]]))):
                    hashes, counts = np.unique(hashes, return_counts=True)
                    owner = _by_slice(hashes, n_slices)
                    ranked = np.argsort(owner, kind="stable")
                    ends = np.searchsorted(owner[ranked], np.arange(n_slices + 1))
                    parts = {s: own for s, own in enumerate(np.split(ranked, ends[1:-1])) if len(own)}
                    yield pa.RecordBatch.from_arrays([
                        pa.array(list(parts), pa.int64()), pa.array([kind] * len(parts), pa.string()),
                        pa.array([hashes[own].tobytes() for own in parts.values()], pa.binary()),
                        pa.array([counts[own].astype(np.uint32).tobytes() for own in parts.values()], pa.binary())],
                        ["slice", "kind", "hashes", "counts"])

    def gathered(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
        own = table.filter(pc.equal(table["kind"], kind))
        return _added(*(np.frombuffer(b"".join(own[c].to_pylist()), t) for c, t in (("hashes", np.uint64), ("counts", np.uint32))))

    def merge(table: pa.Table) -> pa.Table:
        words, counts = gathered(table, "word")
        return pa.table({"slice": table["slice"][:1], "words": [words.tobytes()], "counts": [counts.tobytes()],
                         "filter": [fill_filter(*gathered(table, "gram")).tobytes()], "n_words": [len(words)], "n_tokens": [int(counts.sum())]})

    slices = stored(texts.mapInArrow(count, "slice long, kind string, hashes binary, counts binary").groupBy("slice").applyInArrow(
        merge, "slice long, words binary, counts binary, filter binary, n_words long, n_tokens long"), "language-model")
    tokens, words = slices.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    packs = []
    for first in range(0, n_slices, PACK):
        rows = slices.where(F.col("slice").between(first, first + PACK - 1)).toArrow().to_pylist()
        packs.append(docs.sparkSession.sparkContext.broadcast({
            r["slice"]: (np.frombuffer(r["words"], np.uint64), np.frombuffer(r["counts"], np.int64), np.frombuffer(r["filter"], np.uint8))
            for r in rows}))
    return LanguageModel(packs, n_slices, order, n_texts, tokens, words)


def _opened(pack: Broadcast) -> dict:
    """A pack read from the worker's own copy, which the worker does not keep in memory after its use."""
    value = pack.value
    vars(pack).pop("_value", None)
    return value


def _looked_up(model: LanguageModel, words: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact counts of distinct words and typical counts of distinct n-grams, pack by pack."""
    word_counts, gram_levels = np.zeros(len(words), np.int64), np.zeros(len(grams), np.int64)
    sorted_by = []
    for hashes in (words, grams):
        owner = _by_slice(hashes, model.n_slices)
        ranked = np.argsort(owner, kind="stable")
        sorted_by.append((ranked.astype(np.uint32), np.searchsorted(owner[ranked], np.arange(model.n_slices + 1))))
    for pack in model.packs:
        for s, (known, counts, data) in _opened(pack).items():
            (by_word, word_ends), (by_gram, gram_ends) = sorted_by
            own = by_word[word_ends[s]:word_ends[s + 1]]
            if len(known):
                at = np.minimum(np.searchsorted(known, words[own]), len(known) - 1)
                word_counts[own] = np.where(known[at] == words[own], counts[at], 0)
            own = by_gram[gram_ends[s]:gram_ends[s + 1]]
            gram_levels[own] = probe_filter(data, grams[own])
    return word_counts, typical_counts(np.arange(gram_levels.max(initial=0) + 1))[gram_levels]


def _numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, sorted, and the number of each hash among them."""
    order = np.argsort(hashes).astype(np.uint32)
    distinct = hashes[order]
    new = np.concatenate([[True], distinct[1:] != distinct[:-1]])[:len(distinct)]
    distinct, number = distinct[new], np.empty(len(hashes), np.uint32)
    number[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return distinct, number


def _scores(model: LanguageModel, tokens: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Tokens, known tokens, sum of log10 word shares and log10 probability of each text.

    All texts are looked up together, since each lookup reads the whole model, and then scored a few at a time.
    """
    words, word_at = _numbered(tokens)
    grams, gram_at = _numbered(np.concatenate([*_grams(tokens, first, model.order), tokens[:0]]))
    word_counts, gram_counts = _looked_up(model, words, grams)
    gram_at = gram_at.reshape(model.order - 1, len(tokens))
    cuts = np.unique([*np.searchsorted(first, np.arange(0, len(tokens), STEP)), len(first) - 1])
    figures = []
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        own = slice(first[lo], first[hi])
        figures.append(_figures(model, word_counts[word_at[own]], gram_counts[gram_at[:, own]], first[lo:hi + 1] - first[lo]))
    return [np.concatenate(column) for column in zip(*figures, strict=True)]


def _figures(model: LanguageModel, count: np.ndarray, joint: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The same for texts whose tokens have these counts, alone and with one, two, ... predecessors."""
    share = (count + 1) / (model.train_tokens + model.train_words + 1)
    chance = share
    for k, own in enumerate(joint):
        # The predecessors of a token are the n-gram that ends one token earlier; before a text's first token stands its start.
        context = np.concatenate([[0.0], (count if k == 0 else joint[k - 1])[:-1]])
        context[first[:-1]] = model.train_texts
        chance = (np.minimum(own, context) + SMOOTHING * chance) / (context + SMOOTHING)
    add = lambda values: np.add.reduceat(values, first[:-1])
    return [np.diff(first), add((count > 0).astype(np.int64)), add(np.log10(share)), add(np.log10(chance))]


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with figures of every whole text.

    ``n_tokens`` (words and one end), ``n_known`` (tokens met in training), ``base_score`` (sum of the log10 shares of the tokens,
    one added to each count) and ``score`` (log10 probability by the model). Missing texts are empty.
    """
    figures = [StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()),
               StructField("score", DoubleType())]
    kept = [c for c in docs.columns if c != text and c not in {f.name for f in figures}]
    packed = docs.select(F.col(f"`{text}`").cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("record"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, tokens, first in _token_runs(batch.column(0)):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo, hi - lo), *map(pa.array, _scores(model, tokens, first))],
                                                 ["record", *[f.name for f in figures]])

    schema = StructType([packed.schema["record"], *figures])
    return packed.mapInArrow(run, schema).select(*[F.col(f"record.`{c}`") for c in kept], *[f.name for f in figures])
