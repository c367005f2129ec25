"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are cut into parts, and every part position has a codebook of its own, learned in rounds:
assign each part to its nearest entry, then move each entry to the mean of its parts. All numbers
are integers, so results do not depend on how rows are spread over tasks. Each task sends one sum
for each entry, never its rows.

The nearest entry is found through a grid. A part is first placed in a coarse cell. The first time
a cell is met, entries that cannot be nearest to any point of it are ruled out: those whose least
distance from the cell's box is above another entry's greatest one. What remains is remembered for
the cell, and only those entries are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rxlens.llm.hashing import mix
from rxlens.session import stored

#: Components become whole multiples of 1 / UNIT; those beyond LARGEST multiples count as LARGEST.
UNIT, LARGEST = 4096, 1 << 27
#: Cells remembered for one codebook.
_CELLS = 1 << 17


class GridCodebook:
    """The entries of one part position, and for each grid cell met so far those that can be nearest."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self._shift = max(1, int(np.ptp(entries, 0).max()).bit_length() - 2)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self._possible = np.zeros((0, len(self.entries)), bool)

    def _add(self, keys: np.ndarray, cells: np.ndarray) -> None:
        """Find the entries that can be nearest somewhere in each of some new cells."""
        if len(self._keys) + len(keys) > _CELLS:
            self._forget()
        low = (cells << self._shift)[:, None]
        high = low + (1 << self._shift) - 1
        least = (np.maximum(np.maximum(low - self.entries, self.entries - high), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(self.entries - low), np.abs(self.entries - high)) ** 2).sum(2)
        place = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, place, keys)
        self._cells = np.insert(self._cells, place, cells, 0)
        self._possible = np.insert(self._possible, place, least <= most.min(1)[:, None], 0)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``parts`` its nearest entry, of equally near ones the first, and the squared distance."""
        cells, keys = parts >> self._shift, np.zeros(len(parts), np.uint64)
        for column in cells.T:
            keys = mix(keys + column.astype(np.uint64))
        met, first = np.unique(keys, return_index=True)
        new = ~np.isin(met, self._keys, assume_unique=True)
        if new.any():
            if len(self._keys) + new.sum() > _CELLS:
                new[:] = True
            self._add(met[new], cells[first[new]])
        at = np.searchsorted(self._keys, keys)
        # Should two cells have the same hash, all entries are compared.
        possible = self._possible[at] | (self._cells[at] != cells).any(1)[:, None]
        row, entry = np.nonzero(possible)
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(parts))))
        equal = np.flatnonzero(distance == best[row])
        return entry[equal[np.searchsorted(row[equal], np.arange(len(parts)))]], best


def whole_vectors(column: pa.Array, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column whose numbers are all present and finite, and these vectors as whole numbers.

    With ``length``, vectors of another length are left out too.
    """
    column = column.cast(pa.large_list(pa.float64()))
    size = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    kept = size > 0 if length is None else size == length
    taken = column.filter(pa.array(kept))
    flat = pc.fill_null(taken.flatten(), np.nan).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(size[kept])]).astype(int)
    finite = np.add.reduceat(np.isfinite(flat), starts[:-1]) == size[kept] if len(flat) else np.zeros(0, bool)
    rows = np.flatnonzero(kept)[finite]
    if len(set(size[rows])) > 1:
        raise ValueError("the vectors have several lengths; name the wanted one")
    values = flat[np.repeat(finite, size[kept])].reshape(len(rows), -1)
    return rows, np.clip(np.floor(values * UNIT), -LARGEST, LARGEST).astype(np.int64)


class VectorCodec:
    """Codebooks for the parts of a vector: an array (part, entry, place in the part)."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self._books = [GridCodebook(book) for book in entries]

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def __reduce__(self):
        return VectorCodec, (self.entries,)

    def codes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each part's nearest entry (vector, part), and the squared distances summed over parts."""
        parts = vectors.reshape(len(vectors), *self.entries.shape[::2])
        found = [book.nearest(parts[:, k]) for k, book in enumerate(self._books)]
        return np.stack([entry for entry, _ in found], 1), sum(distance for _, distance in found)


def _moved(vectors: DataFrame, codec: VectorCodec) -> np.ndarray:
    """The entries after one round: the mean of the parts nearest to each, rounded down; unused ones stay."""
    shared, (n_parts, n_entries, width) = vectors.sparkSession.sparkContext.broadcast(codec), codec.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, 1 + width), np.int64)
        for batch in batches:
            _, whole = whole_vectors(batch.column(0), codec.length)
            if len(whole):
                codes, _ = shared.value.codes(whole)
                entry = (codes + np.arange(n_parts) * n_entries).ravel()
                np.add.at(total, entry, np.insert(whole.reshape(-1, width), 0, 1, axis=1))
        entry, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(place), pa.array(total[entry, place])], ["entry", "place", "total"])

    found = vectors.mapInArrow(sums, "entry long, place long, total long").groupBy("entry", "place").agg(F.sum("total").alias("total"))
    total = np.zeros((n_parts * n_entries, 1 + width), np.int64)
    for r in found.collect():  # at most one row for each number of the codebooks
        total[r.entry, r.place] = r.total
    count = total[:, :1]
    means = np.where(count > 0, total[:, 1:] // np.maximum(count, 1), codec.entries.reshape(-1, width))
    return means.reshape(codec.entries.shape)


def learn_codec(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16,
                rounds: int = 6) -> VectorCodec | None:
    """Codebooks learned from all vectors, starting with the parts of those with the smallest ``key``.

    Vectors that are missing, empty, or hold a missing or non-finite number take no part, nor do those of another
    length than the first one. None is returned when no vector is left. With fewer vectors than ``entries``,
    the codebooks are as much shorter. Components beyond 32768 count as 32768.
    """
    number = F.col(f"`{vector}`").cast("array<double>")
    usable = (F.size(number) > 0) & F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    first = (vectors.where(usable).select(F.col(f"`{key}`").alias("key"), number.alias("vector"))
             .orderBy(F.col("key").asc_nulls_last(), "vector"))
    start = first.limit(1).collect()
    if not start:
        return None
    length = len(start[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} numbers have no {parts} equal parts")
    chosen = first.where(F.size("vector") == length).limit(entries).collect()
    _, whole = whole_vectors(pa.array([r.vector for r in chosen], pa.list_(pa.float64())))
    codec = VectorCodec(whole.reshape(len(whole), parts, -1).transpose(1, 0, 2))
    only = vectors.select(number.alias("vector"))
    for _ in range(rounds):
        codec = VectorCodec(_moved(only, codec))
    return codec


def encode_vectors(vectors: DataFrame, codec: VectorCodec, vector: str = "embedding") -> DataFrame:
    """The other columns of all usable rows, with ``code`` (a byte for each part) and ``error`` (squared distance from the vector)."""
    kept = [c for c in vectors.columns if c not in (vector, "code", "error")]
    packed = vectors.select(F.col(f"`{vector}`").cast("array<double>").alias("vector"),
                            F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("record"))
    shared = vectors.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch.column(0), codec.length)
            if len(rows):
                codes, error = shared.value.codes(whole)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(rows)), pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(error)],
                    ["record", "code", "error"])

    schema = StructType([packed.schema["record"], StructField("code", BinaryType()), StructField("error", LongType())])
    return packed.mapInArrow(run, schema).select(*[F.col(f"record.`{c}`") for c in kept], "code", "error")


def with_label_errors(encoded: DataFrame, label: str = "label") -> DataFrame:
    """``encoded`` with ``label_error``: the error summed over all rows of the same label, missing ones together."""
    rows = stored(encoded, "vector-codes")
    totals = rows.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(totals, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
