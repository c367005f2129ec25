"""Byte-level BPE: encode texts to token ids by tree reduction, and decode them.

Encoding is a reduction over a tree. A piece of text is halved until its parts are short,
each part is merged by rank, and neighbours are joined by encoding a window around
their border anew. The window grows until its first and last tokens fit the tokens beside it.
Two tokens fit when encoding their joined bytes gives the same two tokens. A sequence in
which all neighbours fit is the encoding of its bytes, so the rest needs no second look.
Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: White space as Unicode defines it; the module's own class has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _split_pattern(letter: str, number: str, space: str) -> str:
    """The split pattern that the vocabulary's README gives (it is GPT-2's), with its classes of characters as parameters."""
    return (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+")


_split_any = regex.compile(_split_pattern(r"\p{L}", r"\p{N}", _SPACE)).findall
_split_ascii = re.compile(_split_pattern("A-Za-z", "0-9", r"\t-\r ")).findall


def split_pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    return _split_ascii(text) if text.isascii() else _split_any(text)


#: Bytes of a part that is merged at once, of parts worth remembering, and of parts halved evenly.
_LEAF, _RECURRING, _SHORT = 24, 8, 64
_REMEMBERED = 400_000
#: Rank of two tokens that do not merge.
_NEVER = 1 << 40
_SLICE_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of ``base64 id`` lines; the id is the merge rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PieceEncoder:
    """Encodes pieces of bytes by merge ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._parts: dict[bytes, list[bytes]] = {}
        self._borders: dict[bytes, list[bytes]] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of a short piece: join the pair of lowest rank, leftmost first, until none is left."""
        rank, parts = self.ranks.get, [piece[i:i + 1] for i in range(len(piece))]
        costs = [rank(piece[i:i + 2], _NEVER) for i in range(len(piece) - 1)]
        while costs and (best := min(costs)) < _NEVER:
            i = costs.index(best)
            joined = parts[i] = parts[i] + parts.pop(i + 1)
            del costs[i]
            if i < len(costs):
                costs[i] = rank(joined + parts[i + 1], _NEVER)
            if i:
                costs[i - 1] = rank(parts[i - 1] + joined, _NEVER)
        return parts

    def _merge_long(self, piece: bytes) -> list[bytes]:
        """The same for windows of any length, with a heap of candidate pairs."""
        n = len(piece)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := self.ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = ends[i]
            if middle in (0, n) or ends[middle] != stop:
                continue  # one of the two has been merged since
            ends[i], ends[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := self.ranks.get(piece[i:ends[stop]])) is not None:
                    heapq.heappush(heap, (r, i, ends[stop]))
            if i and (r := self.ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        parts, at = [], 0
        while at < n:
            parts.append(piece[at:ends[at]])
            at = ends[at]
        return parts

    def fits(self, left: bytes, right: bytes) -> bool:
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) > _REMEMBERED:
                self._fits.clear()
            known = self._fits[left, right] = self.merge(left + right) == [left, right]
        return known

    def _border(self, window: bytes) -> list[bytes]:
        if len(window) > _SHORT:
            return self._merge_long(window)
        known = self._borders.get(window)
        if known is None:
            if len(self._borders) > _REMEMBERED:
                self._borders.clear()
            known = self._borders[window] = self.merge(window)
        return known

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of both texts together, from their separate encodings."""
        if not left or not right or self.fits(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            middle = self._border(b"".join(left[len(left) - i:] + right[:j]))
            settled = i == len(left) or self.fits(left[-i - 1], middle[0])
            settled_after = j == len(right) or self.fits(middle[-1], right[j])
            if settled and settled_after:
                return left[:len(left) - i] + middle + right[j:]
            i, j = i * (1 if settled else 2), j * (1 if settled_after else 2)

    def encode(self, piece: bytes) -> list[bytes]:
        """Tokens of a piece of any length. Short parts recur, so their tokens are remembered."""
        known = self._parts.get(piece)
        if known is not None:
            return known
        n = len(piece)
        if n <= _LEAF:
            return self._remember(piece, [piece] if piece in self.ranks else self.merge(piece))
        half = n // 2 if n <= _SHORT else _SHORT << ((n - 1) // _SHORT).bit_length() - 1
        made = self.join(self.encode(piece[:half]), self.encode(piece[half:]))
        return self._remember(piece, made) if n <= _RECURRING else made

    def _remember(self, piece: bytes, tokens: list[bytes]) -> list[bytes]:
        if len(self._parts) > _REMEMBERED:
            self._parts.clear()
        self._parts[piece] = tokens
        return tokens


class _Pieces(dict):
    """Ids of the pieces seen so far, as little-endian bytes; a bounded memory.

    Only the ranks are sent to the workers, and each worker remembers pieces from task to task.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._encoder = PieceEncoder(ranks)
        self._codes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}

    def __reduce__(self):
        return _Pieces, (self._encoder.ranks,)

    def __missing__(self, piece: str) -> bytes:
        tokens = self._encoder.encode(piece.encode())
        ids = b"".join([self._codes[t] for t in tokens])
        if len(piece) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def _add_binary(rows: DataFrame, source: Column, name: str, make, kept: list[str]) -> DataFrame:
    """Columns ``kept`` of ``rows`` and a binary column ``name`` that ``make()`` computes from ``source``."""
    packed = rows.select(F.struct(F.lit(0).alias("_"), *[rows[f"`{c}`"] for c in kept]).alias("record"), source.alias("value"))
    schema = StructType([packed.schema["record"], StructField("value", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(at, _SLICE_ROWS)
                made = [convert(x) if x else b"" for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(made, pa.binary())], ["record", "value"])

    done = packed.mapInArrow(run, schema)
    return done.select(*[F.col(f"record.`{c}`") for c in kept], F.col("value").alias(name))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the text column by ``ids``: its tokens as little-endian unsigned 32-bit integers.

    ``ranks`` is sent to every task once; its size is that of the vocabulary. Each match of
    the split pattern is encoded separately, and no text is read as a special token. A missing
    or empty text has no ids. All other columns, rows and repeats stay as they are; a column
    that already has the name ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_Pieces(ranks))

    def make():
        piece = shared.value.__getitem__
        return lambda value: b"".join(map(piece, split_pieces(value)))

    return _add_binary(docs, docs[f"`{text}`"].cast("string"), ids, make, [c for c in docs.columns if c not in (text, ids)])


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``: the bytes that the token ids in column ``ids`` stand for.

    Missing ids give no bytes. An id outside the vocabulary raises an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def make():
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        return lambda value: b"".join(map(token, np.frombuffer(value, "<u4").tolist()))

    return _add_binary(encoded, encoded[f"`{ids}`"], decoded, make, [c for c in encoded.columns if c != decoded])
