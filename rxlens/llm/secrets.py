"""Find credentials in texts: fixed patterns, and values that are hard to guess.

Three patterns find assignments to names of secrets, access keys and long hexadecimal runs.
Beyond them, a value that follows a word for a credential is rated by the number of
guesses an attacker needs. The value is cut into common words, dates, repeated characters,
keyboard walks and brute-force stretches; dynamic programming finds the cheapest cut. Values that
cost many guesses are reported, ordinary words are not.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+", re.A)
_HEX = re.compile(r"[0-9a-f]{24,}", re.A)
_CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private)[ _-]?key|auth)["']?"""
                      r"""(?:[^\S\n]*+|\s{0,3})(?:is|[:=]|=>|->)(?:[^\S\n]*+|\s{0,3})["']?([^\s"'<>,;]{6,})""", re.A | re.I)
KINDS = ("assign", "access", "hex", "guess")
#: Powers of ten of the guesses from which a value in a credential's context is reported.
HARD_TO_GUESS = 9.0

#: Words that people often put into passwords, most used first.
_WORDS = ("password admin welcome login letmein dragon monkey master hello secret sunshine princess football "
          "baseball shadow superman batman summer winter spring autumn test guest root user pass love money "
          "access killer soccer hockey flower cheese computer internet server change example default token").split()
_KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_NEIGHBOURS = {(a, b) for row in (*_KEY_ROWS, "abcdefghijklmnopqrstuvwxyz")
               for x, y in zip(row, row[1:], strict=False) for a, b in ((x, y), (y, x))}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
_DIGIT = re.compile("[0-9]")
#: Letters that can be read aloud pass for a word that the list lacks, at so many powers of ten.
_LETTERS = re.compile("[a-z]{3,}")
_NO_VOWELS = re.compile("[^aeiouy]{5,}")
_LONGEST_WORD = 14
_UNLISTED_WORD = 5.0
_PLAIN = str.maketrans("4301$@57", "aeoisast")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    log10_guesses: float | None


def _readable_words(low: str) -> Iterator[tuple[int, int]]:
    """Runs of 3 to 14 letters with a vowel in or after them and no five other characters in a row from there on."""
    hard = [run.span() for run in _NO_VOWELS.finditer(low)]
    k = 0
    for letters in _LETTERS.finditer(low):
        start, end = letters.span()
        while k < len(hard) and hard[k][0] <= end:
            k += 1
        if k:
            start = max(start, min(hard[k - 1][1] - 5, end) + 1)
        vowel = max(low.rfind(v, start, end) for v in "aeiouy")
        while start <= vowel and end - start >= 3:
            yield start, min(start + _LONGEST_WORD, end)
            start += _LONGEST_WORD


def log10_guesses(value: str) -> float:
    """Power of ten of the guesses for ``value``, over its cheapest cut into known parts.

    Time grows with the length of the value and not faster, as tokens and keys can be long.
    """
    n, low = len(value), value.replace("\u0130", "i").lower()  # the one letter that gets longer in lower case
    plain = low.translate(_PLAIN)
    alphabet = sum(size for size, found in (
        (10, re.search("[0-9]", value)), (26, re.search("[a-z]", value)), (26, re.search("[A-Z]", value)),
        (33, re.search("[^0-9a-zA-Z]", value))) if found)
    each = math.log10(max(alphabet, 10))
    parts: dict[int, list[tuple[int, float]]] = {}  # by their end: start and cost
    for rank, word in enumerate(_WORDS, 1):
        at = plain.find(word)
        while at >= 0:
            changed = sum(a != b for a, b in zip(value[at:at + len(word)], word, strict=True))
            parts.setdefault(at + len(word), []).append((at, math.log10(rank + 1) + 0.3 * min(changed, 3)))
            at = plain.find(word, at + 1)
    for start, stop in _readable_words(low):
        parts.setdefault(stop, []).append((start, _UNLISTED_WORD))
    for digit in _DIGIT.finditer(value):
        if date := _DATE.match(value, digit.start()):
            parts.setdefault(date.end(), []).append((date.start(), 2.1 if date.end() - date.start() == 4 else 4.6))
    best = array("d", [0.0])
    same = walk = 0  # where the run of one character, and that of neighbouring keys, began
    for i in range(1, n + 1):
        if i > 1:
            if low[i - 2] != low[i - 1]:
                same = i - 1
            if (low[i - 2], low[i - 1]) not in _NEIGHBOURS:
                walk = i - 1
        cost = best[i - 1] + each
        if i - same >= 3:
            cost = min(cost, best[same] + each + math.log10(i - same))
        if i - walk >= 3:
            cost = min(cost, best[walk] + 2.0 + math.log10(i - walk))
        for start, part in parts.get(i, ()):
            cost = min(cost, best[start] + part)
        best.append(cost)
    return best[n]


def find_secrets(text: str) -> list[Span]:
    """All spans in a text by start, then kind; places count code points, the end is exclusive."""
    spans = [Span("assign", *m.span(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [Span("access", *m.span(), None) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [Span("hex", *m.span(), None) for m in _HEX.finditer(text)]
    for m in _CONTEXT.finditer(text):
        if (cost := log10_guesses(m[1])) >= HARD_TO_GUESS:
            spans.append(Span("guess", *m.span(1), round(cost, 2)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``secrets``: an array of kind, start, end and log10_guesses.

    Whole texts are scanned. Missing and empty texts have an empty array. Other columns, rows and repeats stay.
    """
    kept = [c for c in docs.columns if c not in (text, "secrets")]
    packed = docs.select(docs[f"`{text}`"].cast("string").alias("text"),
                         F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in kept]).alias("record"))
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("log10_guesses", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                secrets = [[s._asdict() for s in find_secrets(t)] if t else [] for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(secrets, found)], ["record", "secrets"])

    schema = packed.select("record").schema.simpleString()[len("struct<record:"):-1]
    done = packed.mapInArrow(run, f"record {schema}, secrets array<struct<kind:string,start:int,end:int,log10_guesses:double>>")
    return done.select(*[F.col(f"record.`{c}`") for c in kept], "secrets")
