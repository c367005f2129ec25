"""Vector codes, language-model scores and the filter audit on small made-up rows, each against a plain version."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlens.llm import filter_audit, language_model, vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry, in Python numbers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows
                  if v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[k * width:(k + 1) * width] for k in range(parts)]
    books = [[cut(v)[k] for _, v in kept[:entries]] for k in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    choose = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for k, book in enumerate(books):
            own = defaultdict(list)
            for _, v in kept:
                own[choose(cut(v)[k], book)].append(cut(v)[k])
            books[k] = [[sum(c) // len(own[e]) for c in zip(*own[e], strict=True)] if own[e] else old for e, old in enumerate(book)]
    codes = {i: [choose(p, b) for p, b in zip(cut(v), books, strict=True)] for i, v in kept}
    return books, {i: (bytes(codes[i]), sum(far(p, b[e]) for p, b, e in zip(cut(v), books, codes[i], strict=True))) for i, v in kept}


def test_vector_codes_match_all_comparisons(spark):
    draw = random.Random(1)
    centres = [[draw.gauss(0, 0.3) for _ in range(12)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(centres)], draw.choice(["a", "b", None])) for i in range(300)]
    rows += [(400 + i, rows[7][1], "a") for i in range(50)]  # copies
    rows += [(500, None, "a"), (501, [1.0] * 11 + [None], "a"), (502, [float("nan")] * 12, None), (503, [float("inf")] * 12, "b"), (-1, [], "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").withColumn("a.code", F.lit("note")).repartition(5)
    codec = vector_codes.learn_codec(table, parts=4, entries=6, rounds=3)
    books, expected = plain_codes([r[:2] for r in rows], 4, 6, 3)
    assert codec.entries.tolist() == books
    got = vector_codes.with_label_errors(vector_codes.encode_vectors(table, codec)).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == expected and len(got) == len(expected)
    labels, sums = {r[0]: r[2] for r in rows}, Counter()
    for i, (_, error) in expected.items():
        sums[labels[i]] += error
    assert all(r.label_error == sums[r.label] and r["a.code"] == "note" for r in got)


def test_grid_finds_the_nearest_entry_and_the_first_of_equals():
    draw = np.random.default_rng(3)
    for spread in (1, 40, 3000):
        entries = draw.integers(-spread, spread + 1, (16, 3))
        entries[5] = entries[2]
        book = vector_codes.GridCodebook(entries)
        for _ in range(3):
            parts = draw.integers(-3 * spread, 3 * spread + 1, (500, 3))
            all_distances = ((parts[:, None] - entries) ** 2).sum(2)
            nearest, distance = book.nearest(parts)
            assert (nearest == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def test_vector_tables_without_usable_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, [None])], "vec_id long, embedding array<float>")
    assert vector_codes.learn_codec(rows) is None
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.learn_codec(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<float>"))


def tokens_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def test_word_counts_are_exact_and_seen_phrases_more_likely(spark):
    draw = random.Random(2)
    phrases = [" ".join(f"w{draw.randrange(60)}" for _ in range(6)) for _ in range(12)]
    texts = [" ".join(draw.choice(phrases) for _ in range(draw.randint(1, 8))) for _ in range(200)]
    texts += [None, "", " \n", "É X é x\x0bq", "word " * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `a.score` string").repartition(4)
    held = docs.unionByName(spark.createDataFrame([(900, " ".join(phrases), "x"), (901, " ".join(" ".join(phrases).split()[::-1]), "x"),
                                                   (902, "never seen", "x")], docs.schema))
    counts = Counter(t for text in texts for t in tokens_of(text))
    total, distinct = sum(counts.values()), len(counts)
    for order in (1, 2, 3):
        model = language_model.train_language_model(docs, order)
        assert (model.train_texts, model.train_tokens, model.train_words) == (len(texts), total, distinct)
        got = {r.doc_id: r for r in language_model.score_texts(held, model).collect()}
        assert len(got) == len(texts) + 3
        for i, text in [*enumerate(texts), (902, "never seen")]:
            own = tokens_of(text)
            assert (got[i].n_tokens, got[i].n_known, got[i]["a.score"]) == (len(own), sum(t in counts for t in own), "x")
            assert math.isclose(got[i].base_score, sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own), rel_tol=1e-9)
        assert all(math.isfinite(r.score) and r.score <= 0 for r in got.values())
        if order == 1:
            assert got[900].score == pytest.approx(got[900].base_score)
        else:
            assert got[900].score > got[901].score + 10 and got[900].score > got[900].base_score + 10


def test_model_scores_are_near_those_of_exact_counts(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 50}" for _ in range(40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    singles, pairs = Counter(), Counter()
    for text in texts:
        own = tokens_of(text)
        singles.update(own)
        pairs.update(zip(["start", *own], own, strict=False))
    singles_total = sum(singles.values()) + len(singles) + 1
    singles["start"] = len(texts)
    model = language_model.train_language_model(docs, 2)
    for r in language_model.score_texts(docs, model).collect():
        own = tokens_of(texts[r.doc_id])
        exact = sum(math.log10((pairs[a, b] + language_model.SMOOTHING * (singles[b] + 1) / singles_total) / (singles[a] + language_model.SMOOTHING))
                    for a, b in zip(["start", *own], own, strict=False))
        assert abs(r.score - exact) < 0.1 * len(own)


def test_filters_give_back_levels():
    draw = np.random.default_rng(1)
    hashes, counts = draw.integers(0, 2**63, 20_000).astype(np.uint64), draw.geometric(0.3, 20_000) ** 3
    data = language_model.fill_filter(hashes, counts)
    found, wanted = language_model.probe_filter(data, hashes), language_model.levels(counts)
    assert (found >= wanted).all() and (found > wanted).mean() < 0.01
    assert (language_model.probe_filter(data, hashes + np.uint64(1)) > 0).mean() < 0.01


def test_language_model_works_in_little_memory():
    """Filling a filter and scoring a run of texts take a bounded number of bytes for each token beside the tokens themselves."""
    n = 1_000_000
    tokens = language_model.mix(np.arange(n, dtype=np.uint64) // np.uint64(2))
    words, counts = np.unique(tokens, return_counts=True)
    peaks = []

    def measured(call, *args):
        tracemalloc.start()
        try:
            result = call(*args)
            peaks.append(tracemalloc.get_traced_memory()[1] / n)
        finally:
            tracemalloc.stop()
        return result

    data = measured(language_model.fill_filter, tokens[::2], np.ones(n // 2, np.int64))
    pack = SimpleNamespace(value={0: (words, counts, data)})
    model = language_model.LanguageModel([pack], 1, 2, 1000, n, len(words))
    figures = measured(language_model._scores, model, tokens, np.arange(0, n + 1, 1000))
    assert [len(f) for f in figures] == [1000] * 4 and figures[0].sum() == figures[1].sum() == n
    assert peaks[0] < 25 and peaks[1] < 85, peaks


def test_no_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = language_model.train_language_model(docs.where("false"))
    assert [r.n_known for r in language_model.score_texts(docs, model).orderBy("doc_id").collect()] == [0, 0]


def test_audit_matches_filtering_in_every_order(spark):
    draw = random.Random(8)

    def text():
        words = [f"w{draw.randrange(draw.choice([40, 4000]))}" for _ in range(draw.choice([20, 150]))]
        if draw.random() < 0.3:
            words = [w.upper() + "ABCDEF" for w in words]
        return " ".join(words) + draw.choice(["", "", " 5%", "\n|"])

    rows = [(i, text(), draw.choice(["en", "de", None])) for i in range(80)]
    rows += [(100 + i, draw.choice(rows)[1], draw.choice(["en", "fr"])) for i in range(40)]
    rows += [(200, None, "en"), (201, "", "en"), (202, "Ünï " * 100, "de")]
    labels = [(r[0], draw.choice([0, 1, None]), draw.choice([0, 1])) for r in rows if draw.random() < 0.7]
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    by_text = defaultdict(list)
    for i, t, _ in rows:
        by_text[t or ""].append(i)

    def fails(i, t):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                "D": bool(re.search("[#$%&*|]", t)), "E": min(by_text[t]) < i}

    parts, expected, shapley = defaultdict(list), {}, Counter()
    for i, t, lang in rows:
        parts[lang or ""].append((i, fails(i, t)))
    for part, own in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [(i, x) for i, x in left if x[f]]
                left = [(i, x) for i, x in left if not x[f]]
                shapley[part, f] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), sum(x[f] for _, x in own) - len(gone), sum(x[f] and sum(x.values()) == 1 for _, x in own),
                    sum(marks.get(i, (False, False))[0] for i, _ in gone), sum(marks.get(i, (False, False))[1] for i, _ in gone))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    got = filter_audit.audit_orders(filter_audit.count_failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert len(got) == 600 * len(parts)


def test_orders_through_edges_are_all_orders():
    for n in (1, 3, 5):
        through = filter_audit.orders_through_edges(n)
        assert sum(w for (state, _), w in through.items() if state == 0) == math.factorial(n)
        assert all(w == math.factorial(bin(s).count("1")) * math.factorial(n - bin(s).count("1") - 1) for (s, _), w in through.items())


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_orders(filter_audit.count_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
