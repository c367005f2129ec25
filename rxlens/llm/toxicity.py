"""Toxicity scores: a bidirectional gated recurrent network with attention pooling.

Each word enters the network as the sum of a word vector and of character vectors (hashed
beginnings and ending of the word). Two recurrent layers read a window of words forwards and
backwards, attention pools their states, and a linear layer gives the window's logit.
Windows overlap by half and cover the whole text, whatever its length. A document's score
is a logistic function of the largest and the mean logit of its windows, fitted on
documents that the network has not seen; neither may lower it. Training runs in numpy on a
bounded sample of labelled rows, of which it reads the whole texts; scoring runs in Spark tasks over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rxlens.llm.hashing import LOWER_CODES, SpanHash, text_slices, word_spans
from rxlens.session import stored

WINDOW, STEP = 48, 24
INPUTS, STATES = 12, 8
BUCKETS = 1 << 13
#: Windows whose gradients are computed at once.
_AT_ONCE = 2048
#: Character inputs: so many first bytes of a word (negative: last bytes).
_AFFIXES = (4, 6, 9, -5)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[128:] = True
for _first, _last in ("09", "AZ", "az"):
    _WORD_BYTE[ord(_first):ord(_last) + 1] = True


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (word, then affixes), and each text's first word."""
    starts, ends, text = word_spans(data, offsets, _WORD_BYTE)
    hashes = SpanHash(data, LOWER_CODES)
    spans = [(starts, ends)] + [(starts, np.minimum(ends, starts + k)) if k > 0 else (np.maximum(starts, ends + k), ends)
                                for k in _AFFIXES]
    rows = [(hashes.of(a, b) >> np.uint64(7)) % np.uint64(BUCKETS) + np.uint64(k * BUCKETS) for k, (a, b) in enumerate(spans)]
    return np.stack(rows, 1).astype(np.int32), np.searchsorted(text, np.arange(len(offsets)))


def _window_starts(n_words: int) -> np.ndarray:
    return np.arange(0, max(1, n_words - STEP), STEP)


def _windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts, each given as the features of its words.

    Returns the features of all words and one empty word, the places in them of each window's words, which of
    these are words of the text, and the number of each window's text.
    """
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    features = np.concatenate([*texts, np.zeros((1, 1 + len(_AFFIXES)), np.int32)])
    starts = [_window_starts(b - a) + a for a, b in zip(first[:-1], first[1:], strict=True)]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    places = np.concatenate(starts)[:, None] + np.arange(WINDOW)
    live = places < first[owner + 1, None]
    return features, np.where(live, places, len(features) - 1), live.astype(np.float32), owner


class WindowNetwork:
    """The recurrent network. ``logits`` scores windows; ``fit`` trains by Adam."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        near = lambda *shape: draw.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
        self.p = {"vectors": draw.normal(0, 0.1, (BUCKETS * (1 + len(_AFFIXES)), INPUTS)).astype(np.float32),
                  "attend": near(2 * STATES, 1)[:, 0], "out": near(2 * STATES, 1)[:, 0], "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"w{way}": near(INPUTS, 3 * STATES), f"u{way}": near(STATES, 3 * STATES),
                       f"c{way}": np.zeros(3 * STATES, np.float32)}

    def _states(self, inputs: np.ndarray, places: np.ndarray, live: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden states (time, window, state) of one direction; windows shorter than others stand still."""
        u, h, n = self.p[f"u{way}"], np.zeros((len(places), STATES), np.float32), STATES
        out = np.zeros((places.shape[1], len(places), STATES), np.float32)
        for t in range(places.shape[1]) if way == "f" else reversed(range(places.shape[1])):
            x, m, r = inputs[places[:, t]], live[:, t, None], h @ u
            gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:, :2 * n] + r[:, :2 * n]))
            z, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n:] + reset * r[:, 2 * n:])
            if trace is not None:
                trace.append((t, h, z, reset, new, r[:, 2 * n:]))
            h = h + m * (1 - z) * (new - h)
            out[t] = h
        return out

    def _pool(self, states: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.where(live.T > 0, states @ self.p["attend"], -30)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        return weight, np.einsum("tb,tbh->bh", weight, states)

    def logits(self, features: np.ndarray, places: np.ndarray, live: np.ndarray) -> np.ndarray:
        """One logit per window. ``places``: row in ``features`` of each word of each window."""
        x = self.p["vectors"][features[:, 0]]
        for k in range(1, features.shape[1]):
            x = x + self.p["vectors"][features[:, k]]
        states = np.concatenate([self._states(x @ self.p[f"w{w}"] + self.p[f"c{w}"], places, live, w) for w in "fb"], 2)
        return self._pool(states, live)[1] @ self.p["out"] + self.p["bias"][0]

    def _gradients(self, features: np.ndarray, live: np.ndarray, blame) -> dict[str, np.ndarray]:
        """Gradients for windows ``features`` (window, word, feature); ``blame`` maps logits to their gradient."""
        p, n, (count, width) = self.p, STATES, live.shape
        x = p["vectors"][features].sum(2).reshape(-1, INPUTS)
        places, traces = np.arange(count * width).reshape(count, width), {"f": [], "b": []}
        states = np.concatenate([self._states(x @ p[f"w{w}"] + p[f"c{w}"], places, live, w, traces[w]) for w in "fb"], 2)
        weight, pooled = self._pool(states, live)
        d = blame(pooled @ p["out"] + p["bias"][0])
        g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        to_pooled = d[:, None] * p["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_weight = weight * (to_weight - (weight * to_weight).sum(0)) * live.T
        g["attend"] = np.einsum("tb,tbh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * p["attend"]
        to_x = np.zeros_like(x)
        for k, w in enumerate("fb"):
            to_h, to_in = np.zeros((count, n), np.float32), np.zeros((count, width, 3 * n), np.float32)
            g[f"u{w}"] = np.zeros_like(p[f"u{w}"])
            for t, h, z, reset, new, r in reversed(traces[w]):
                to_h = to_h + to_states[t, :, k * n:(k + 1) * n]
                m = live[:, t, None]
                to_new = to_h * m * (1 - z) * (1 - new ** 2)
                to_z = to_h * m * (h - new) * z * (1 - z)
                to_reset = to_new * r * reset * (1 - reset)
                to_in[:, t] = np.concatenate([to_z, to_reset, to_new], 1)
                to_r = np.concatenate([to_z, to_reset, to_new * reset], 1)
                g[f"u{w}"] += h.T @ to_r
                to_h = to_h * (1 - m * (1 - z)) + to_r @ p[f"u{w}"].T
            flat = to_in.reshape(-1, 3 * n)
            g[f"w{w}"], g[f"c{w}"] = x.T @ flat, flat.sum(0)
            to_x += flat @ p[f"w{w}"].T
        rows = features.reshape(-1, features.shape[2])
        g["vectors"] = np.stack([sum(np.bincount(r, column, len(p["vectors"])) for r in rows.T) for column in to_x.T], 1)
        return g

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 350, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> None:
        """Train on documents given as the features of all their words. A document's logit leans on its highest windows."""
        draw, first, second = np.random.default_rng(seed), {}, {}
        sides = [np.flatnonzero(labels == y) for y in (0, 1)]
        for step in range(1, steps + 1):
            chosen = np.concatenate([draw.choice(side, batch // 2) for side in sides])
            features, places, live, owner = _windows([texts[i] for i in chosen])
            logits = np.concatenate([self.logits(features, places[at:at + _AT_ONCE], live[at:at + _AT_ONCE])
                                     for at in range(0, len(places), _AT_ONCE)])
            lean = np.exp(np.clip(logits, -20, 20))
            lean /= np.bincount(owner, lean)[owner]
            whole = np.bincount(owner, lean * logits)
            blame = (lean * ((1 / (1 + np.exp(-whole)) - labels[chosen]) / len(chosen))[owner]).astype(np.float32)
            # Windows with hardly any part in the error hardly change the gradient.
            felt = np.flatnonzero(np.abs(blame) >= 0.01 * np.abs(blame).max())
            parts = [self._gradients(features[places[part]], live[part], lambda _, part=part: blame[part])
                     for part in np.split(felt, range(_AT_ONCE, len(felt), _AT_ONCE))]
            for k in self.p:
                g = sum(part[k] for part in parts)
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g ** 2
                self.p[k] = (self.p[k] - rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9 ** step))
                             / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


class ToxicityModel:
    """A trained network and the weights that turn a document's window logits into its score."""

    def __init__(self, network: WindowNetwork, weights: np.ndarray) -> None:
        self.network, self.weights = network, weights

    def score(self, largest: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.stack([largest, mean, np.ones_like(mean)], 1) @ self.weights)))


def _document_logits(network: WindowNetwork, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of whole texts: first row, row after the last, and the largest and mean window logit of each."""
    for lo, hi, data, offsets in text_slices(column, 1 << 19):
        features, first = _word_features(data, offsets)
        features = np.concatenate([features, np.zeros((1, features.shape[1]), np.int32)])
        starts = [_window_starts(b - a) + a for a, b in zip(first[:-1], first[1:], strict=True)]
        owner = np.repeat(np.arange(hi - lo), [len(s) for s in starts])
        starts, logits = np.concatenate(starts), []
        for at in range(0, len(starts), 4096):
            places = starts[at:at + 4096, None] + np.arange(WINDOW)
            live = places < first[owner[at:at + 4096] + 1, None]
            logits.append(network.logits(features, np.where(live, places, len(features) - 1), live.astype(np.float32)))
        logits = np.concatenate(logits).astype(np.float64)
        heads = np.searchsorted(owner, np.arange(hi - lo))
        yield lo, hi, np.maximum.reduceat(logits, heads), np.add.reduceat(logits, heads) / np.bincount(owner)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of all words of each text, as bytes."""
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column(0)):
            features, first = _word_features(data, offsets)
            rows = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), *(c.slice(lo, hi - lo) for c in batch.columns[1:])],
                                             ["words", *batch.schema.names[1:]])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with intercept by Newton steps; a small penalty keeps the weights finite."""
    spread = x.std(0) + 1e-6
    x = np.concatenate([x / spread, np.ones((len(x), 1))], 1)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        keep = np.diag([0.3] * (x.shape[1] - 1) + [1e-3])
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (p - y) + keep @ w)
    return w / np.append(spread, 1)


def _rising(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """As :func:`_logistic` for two columns, but no column may lower the result.

    With few rows the fit can turn a column round. The first one then stands alone, and keeps a small weight at least.
    """
    w = _logistic(x, y)
    if w[:2].min() < 0:
        w = np.insert(_logistic(x[:, :1], y), 1, 0.0)
    if w[0] < 0.05:
        w = np.array([0.05, 0.0, np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)) - 0.05 * x[:, 0].mean()])
    return w


def train_toxicity(labelled: DataFrame, texts: DataFrame | None = None, max_rows: int = 3000, seed: int = 0) -> ToxicityModel:
    """Fit a model on ``labelled`` with columns ``text`` and ``toxic`` (0 or 1).

    With ``texts`` (``doc_id``, ``text``), ``labelled`` has ``doc_id`` in place of the text, and only the texts of chosen
    rows are looked up. The fit sees at most ``max_rows`` documents for the network, half of them toxic if
    there are so many, and as many others, drawn evenly, for the score's weights. Rows without a label are left out. With
    no rows of one of the two labels, every score is the share of toxic rows.
    """
    key = "text" if texts is None else "doc_id"
    rows = labelled.where("toxic is not null").select(
        key, F.col("toxic").cast("int").alias("toxic"), F.xxhash64(F.col(key).cast("string"), F.lit(seed)).alias("order")
    ).withColumn("later", F.pmod("order", F.lit(3)) == 0)
    counts = {(r.later, r.toxic): r["count"] for r in rows.groupBy("later", "toxic").count().collect()}
    toxic, clean = (counts.get((False, y), 0) + counts.get((True, y), 0) for y in (1, 0))
    network = WindowNetwork(seed)
    if not all(counts.get((later, y)) for later in (False, True) for y in (0, 1)):
        return ToxicityModel(network, np.array([0, 0, np.log((toxic + 0.5) / (clean + 1))]))

    parts = [(f"not later and toxic = {y}", max_rows // 2) for y in (0, 1)] + [("later", max_rows)]
    chosen = reduce(DataFrame.union, [rows.where(part).orderBy("order").limit(n) for part, n in parts])
    if texts is not None:
        # At most 2 * max_rows short rows, so every task can have them all.
        chosen = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    chosen = stored(chosen.select(F.col("text").cast("string").alias("text"), "toxic", "order", "later"), "toxicity-sample")
    first = (chosen.where("not later").select("text", "toxic", "order").mapInArrow(_training_rows, "words binary, toxic int, order long")
             .orderBy("order", "words").collect())
    network.fit([np.frombuffer(r.words, np.int32).reshape(-1, 1 + len(_AFFIXES)) for r in first], np.array([r.toxic for r in first]), seed=seed)
    found = window_logits(chosen.where("later").select("text", "toxic"), network).select("toxic", "largest", "mean").toPandas().to_numpy(float)
    return ToxicityModel(network, _rising(found[:, 1:], found[:, 0]))


def window_logits(docs: DataFrame, network: WindowNetwork, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but its text, with the ``largest`` and ``mean`` logit over a text's windows."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = [c for c in docs.columns if c not in (text, "largest", "mean")]
    packed = docs.select(docs[f"`{text}`"].cast("string").alias("text"),
                         F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in kept]).alias("record"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, largest, mean in _document_logits(shared.value, batch.column(0)):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo, hi - lo), pa.array(largest), pa.array(mean)],
                                                 ["record", "largest", "mean"])

    schema = StructType([packed.schema["record"], StructField("largest", DoubleType()), StructField("mean", DoubleType())])
    return packed.mapInArrow(run, schema).select(*[F.col(f"record.`{c}`") for c in kept], "largest", "mean")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Only the text enters the score. Missing and empty texts get the score of one empty
    window; rows keep their repeats and other columns.
    """
    largest, mean, constant = (F.lit(float(w)) for w in model.weights)
    scored = window_logits(docs, model.network, text)
    score = 1 / (1 + F.exp(-(largest * F.col("largest") + mean * F.col("mean") + constant)))
    return (scored.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .drop("largest", "mean"))
