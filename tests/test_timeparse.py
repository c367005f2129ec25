"""The sale-time parser against a plain-Python reading of the same forms, on generated
texts: every accepted form, impossible dates, out-of-range fields, padding and junk."""

from __future__ import annotations

import datetime as dt
import random
import re

from rxlens.functions.timeparse import parse_sale_time

_H = r"(\d{1,2})"


def python_reading(text):
    """Reference reading in plain Python, one form after another."""
    if text is None:
        return None
    t = text.strip(" ")
    forms = [
        (rf"(\d{{4}})-(\d{{1,2}})-(\d{{1,2}})(?:[ T]{_H}:(\d{{2}}):(\d{{2}}))?", (0, 1, 2, 3, 4, 5)),
        (rf"(\d{{1,2}})/(\d{{1,2}})/(\d{{4}})(?: {_H}:(\d{{2}})(?::(\d{{2}}))?)?", (2, 0, 1, 3, 4, 5)),
        (rf"(\d{{1,2}})/(\d{{1,2}})/(\d{{4}}) {_H}:(\d{{2}})", (2, 1, 0, 3, 4, None)),
    ]
    for pattern, order in forms:
        m = re.fullmatch(pattern, t)
        if not m:
            continue
        g = m.groups()
        y, mo, d, h, mi = (int(g[i]) if i is not None and g[i] else 0 for i in order[:5])
        s = int(g[order[5]]) if order[5] is not None and g[order[5]] else 0
        try:
            return dt.datetime(y, mo, d, h, mi, s)
        except ValueError:
            continue
    return None


def _texts(seed: int, n: int):
    rnd = random.Random(seed)

    def num(lo, hi, pad):
        v = rnd.randint(lo, hi)
        return f"{v:02d}" if pad and rnd.random() < 0.5 else str(v)

    out = []
    for _ in range(n):
        y = rnd.choice(["2021", "2023", "2024", "0000", "1999", "20240"])
        m, d = num(0, 14, True), num(0, 32, True)
        h, mi, s = num(0, 25, True), f"{rnd.randint(0, 61):02d}", f"{rnd.randint(0, 61):02d}"
        form = rnd.randrange(9)
        text = [f"{y}-{m}-{d} {h}:{mi}:{s}", f"{y}-{m}-{d}T{h}:{mi}:{s}", f"{y}-{m}-{d}",
                f"{m}/{d}/{y} {h}:{mi}:{s}", f"{m}/{d}/{y} {h}:{mi}", f"{m}/{d}/{y}",
                f"{d}/{m}/{y} {h}:{mi}", f"{d}.{m}.{y}",
                rnd.choice(["", "NA", "N/A", "null", "tbd", " ", "2024-02-29 10:00", "x2024-01-01"])][form]
        if rnd.random() < 0.15:
            text = " " * rnd.randint(1, 2) + text + " " * rnd.randint(0, 2)
        out.append(text)
    return out + [None]


def test_parser_matches_python_reading(spark):
    texts = _texts(7, 3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, datum STRING")
    got = {r.i: r.t for r in df.select("i", parse_sale_time("datum").alias("t")).collect()}
    mismatches = [(texts[i], got[i], python_reading(texts[i])) for i in range(len(texts))
                  if got[i] != python_reading(texts[i])]
    assert not mismatches, mismatches[:10]
    assert sum(v is not None for v in got.values()) > 500
