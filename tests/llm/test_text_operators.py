"""Corpus operators on small made-up texts, each against a brute-force version or an exact round trip."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rxlens.llm import near_duplicates
from rxlens.llm.byte_pairs import PieceEncoder, decode_ids, encode_texts
from rxlens.llm.code_search import nearest_neighbours
from rxlens.llm.components import connected_components
from rxlens.llm.decontamination import benchmark_overlap
from rxlens.llm.line_dedup import drop_repeated_lines
from rxlens.llm.near_duplicates import near_duplicate_components
from rxlens.llm.repeated_bytes import remove_repeated_bytes
from rxlens.llm.sharding import shuffle_into_shards
from rxlens.session import checkpoint_root, matching_paths

SCHEMA = "doc_id long, text string, `a.key` string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, shared passages, and odd rows."""
    draw = random.Random(5)
    word = lambda: draw.choice(["alpha", "Beta", "gamma,", "dé", "eps"]) + str(draw.randrange(400))
    passages = [" ".join(word() for _ in range(draw.randint(6, 50))) for _ in range(8)]
    texts = []
    for _ in range(60):
        if texts and draw.random() < 0.4:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            texts.append("\n".join(draw.choice(passages) if draw.random() < 0.4 else " ".join(word() for _ in range(draw.randint(1, 40)))
                                   for _ in range(draw.randint(1, 5))))
    out = [(i, t, "x") for i, t in enumerate(texts)]
    return [*out, (90, None, "x"), (91, "", "x"), (92, " \n\t", "x"), (93, "one", None), (94, "a" * 5000, "x"), (None, texts[3], "x"), out[7], out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_join_chains_and_ignore_self_links(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(12)] + [(20, 21), (30, 30)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(k, 0) for k in range(13)} | {(20, 20), (21, 20)}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = defaultdict(list)
    for g, row in zip(group, rows, strict=True):
        first[g] += [row[0]] if row[0] is not None else []
    expected = Counter((row[0], len(s), min(first[g], default=None)) for row, s, g in zip(rows, sets, group, strict=True))
    got = near_duplicate_components(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == expected


@pytest.mark.parametrize("few, block", [(32, 512), (3, 4), (0, 5)])
def test_sets_that_meet_by_key_lose_no_link(spark, monkeypatch, few, block):
    monkeypatch.setattr(near_duplicates, "FEW_MEMBERS", few)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw, sets = np.random.default_rng(3), []
    for size in (5, 40, 90, 300):  # made-up shingles: copies that differ more and more
        base = draw.integers(0, 2**63, size, np.uint64)
        for changed in range(0, size // 3 + 2, max(1, size // 12)):
            sets.append(np.unique(np.concatenate([base[changed:], draw.integers(0, 2**63, changed, np.uint64)])))
    members, sketches = [], []
    for i, s in enumerate(sets):
        for level in near_duplicates._levels(len(s)):
            sketches.append((i, level, len(s), near_duplicates._sketch(s, level).tolist()))
            members += [(int(k), level, i, i) for k in near_duplicates._keys(s, level, np.zeros(0, np.uint64)).view(np.int64)]
    times = Counter(m[0] for m in members)
    got = near_duplicates._close_by_key(
        spark.createDataFrame([(*m, times[m[0]]) for m in members if times[m[0]] > 1], "key long, level int, set_id long, root long, n_members long"),
        spark.createDataFrame(sketches, "set_id long, level int, n long, bits array<long>").withColumn("folded", near_duplicates._folded("bits"))).collect()
    links = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j])
             if 4 * len(np.intersect1d(a, b)) >= 3 * len(np.union1d(a, b))}
    assert links and links <= {(r.a, r.b) for r in got}
    assert len(got) == len(set(got))


@pytest.mark.parametrize("common", [0, 10, 95, 100])
def test_join_keys_are_the_uncommon_shingles_first(common):
    shingles = np.sort(np.random.default_rng(7).integers(0, 2**63, 100, np.uint64))  # made up
    alone = lambda s: near_duplicates._keys(np.array([s]), 1, np.zeros(0, np.uint64))[0]
    order = sorted((i < common, alone(s)) for i, s in enumerate(shingles))
    assert sorted(near_duplicates._keys(shingles, 1, shingles[:common])) == sorted(k for _, k in order[:26])


def test_equal_sets_have_equal_numbers_wherever_they_stand():
    a, b, none = np.array([3, 5, 2**64 - 1], np.uint64), np.array([4], np.uint64), np.zeros(0, np.uint64)
    first, empty, other, again, last = near_duplicates._set_ids([a, none, b, a, none])
    assert first == again == near_duplicates._set_ids([a])[0] and first != other
    assert empty == last == 0


@pytest.mark.parametrize("compared", [1, 50, 1 << 17])
def test_members_of_a_block_can_be_compared_singly_or_together(monkeypatch, compared):
    monkeypatch.setattr(near_duplicates, "COMPARED", compared)
    draw = np.random.default_rng(8)  # made up: sketches of near copies in some components, each with other keys listed
    n, root, part = draw.integers(60, 100, 40), draw.integers(0, 9, 40), draw.integers(0, 2, 40)
    bits = [[int(draw.integers(0, 2**9)), 7] for _ in n]
    listed = [sorted({5, *draw.integers(0, 20, 2).tolist()}) for _ in n]
    rows = pa.table({"key": [5] * 40, "level": pa.array([1] * 40, pa.int32()), "set_id": range(40), "root": root, "part": part, "n": n,
                     "folded": bits, "listed": listed})
    got = near_duplicates._close_in_block(rows).to_pydict()
    assert sorted(zip(got["a"], got["b"], strict=True)) == [
        (i, j) for i in range(40) for j in range(i + 1, 40)
        if root[i] != root[j] and part[i] != part[j] and max(n[i], n[j]) <= 4 * min(n[i], n[j]) // 3
        and 7 * (bits[i][0] ^ bits[j][0]).bit_count() <= n[i] + n[j] and not {k for k in listed[i] if k < 5} & set(listed[j])]


def test_members_of_one_component_are_not_dealt_out_against_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_MEMBERS", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    dealt, compare = spark.sparkContext.accumulator(0), near_duplicates._close_in_block

    def counted(rows):
        dealt.add(rows.num_rows)
        return compare(rows)

    monkeypatch.setattr(near_duplicates, "_close_in_block", counted)
    shingles = np.random.default_rng(4).integers(0, 2**63, 100, np.uint64)  # made up: 80 equal sets in one component, one outside it
    sketch = near_duplicates._sketch(shingles, 1).tolist()
    members = spark.createDataFrame([(7, 1, i, min(i, 1), 81) for i in range(81)], "key long, level int, set_id long, root long, n_members long")
    sketches = spark.createDataFrame([(i, 1, 100, sketch) for i in range(81)], "set_id long, level int, n long, bits array<long>")
    got = near_duplicates._close_by_key(members, sketches.withColumn("folded", near_duplicates._folded("bits"))).collect()
    assert {(r.a, r.b) for r in got} == {(0, i) for i in range(1, 81)}
    assert dealt.value == 80 + 21  # each member once; the outsider once for each of their 20 parts and once for its own


def test_pairs_that_share_many_large_keys_are_found_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_MEMBERS", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    found, compare = spark.sparkContext.accumulator(0), near_duplicates._close_in_block

    def counted(rows):
        pairs = compare(rows)
        found.add(pairs.num_rows)
        return pairs

    monkeypatch.setattr(near_duplicates, "_close_in_block", counted)
    sketch = near_duplicates._sketch(np.random.default_rng(5).integers(0, 2**63, 100, np.uint64), 1).tolist()  # made up: 10 sets under 25 keys
    members = spark.createDataFrame([(key, 1, i, i, 10) for key in range(25) for i in range(10)], "key long, level int, set_id long, root long, n_members long")
    sketches = spark.createDataFrame([(i, 1, 100, sketch) for i in range(10)], "set_id long, level int, n long, bits array<long>")
    got = near_duplicates._close_by_key(members, sketches.withColumn("folded", near_duplicates._folded("bits"))).collect()
    assert {(r.a, r.b) for r in got} == {(i, j) for j in range(10) for i in range(j)}
    assert found.value == 45


def test_pairs_of_unlike_size_are_not_compared(spark, monkeypatch):
    given, close = [], near_duplicates._close

    def noted(pairs, sketches):
        given.extend((r.a, r.b) for r in pairs.collect())
        return close(pairs, sketches)

    monkeypatch.setattr(near_duplicates, "_close", noted)
    shingles = np.random.default_rng(6).integers(0, 2**63, 200, np.uint64)  # made up: sets that begin alike and share one key
    sizes = [74, 100, 133, 200]
    members = spark.createDataFrame([(7, 1, i, i, len(sizes)) for i in range(len(sizes))], "key long, level int, set_id long, root long, n_members long")
    sketches = spark.createDataFrame([(i, 1, n, near_duplicates._sketch(shingles[:n], 1).tolist()) for i, n in enumerate(sizes)],
                                     "set_id long, level int, n long, bits array<long>")
    got = near_duplicates._close_by_key(members, sketches.withColumn("folded", near_duplicates._folded("bits"))).collect()
    assert given == [(1, 2)]
    assert {(r.a, r.b) for r in got} == {(1, 2)}


def test_shards_are_even_and_lose_nothing(docs, rows):
    got = shuffle_into_shards(docs, 7, seed=3, bucket_bytes=4000).collect()
    assert Counter((r.doc_id, r.text, r["a.key"]) for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_benchmark_overlap_matches_a_scan(spark, docs, rows):
    items = [(1, rows[0][1]), (2, "one"), (3, None), (4, "no such words"), (5, " ".join(rows[5][1].split()[:12]))]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(str(item))
    expected = Counter()
    for doc_id, text, _ in rows:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if names := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        expected[doc_id, len(own), len(hit), tuple(sorted(found))] += 1
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).drop("text").collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == expected


def test_benchmark_overlap_holds_very_long_texts(spark):
    draw = random.Random(9)
    item = " ".join(f"item{draw.randrange(10**6)}" for _ in range(2000))
    long = [f"word{draw.randrange(10**6)}" for _ in range(20_000)]
    texts = [" ".join(long[:9000] + item.split()[100:120] + long[9000:]), f"{item} {item}", " ".join(long)]
    got = benchmark_overlap(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                            spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {0: (20_020, 20, ["7"]), 1: (4000, 4000, ["7"]), 2: (20_000, 0, [])}


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_repeated_lines_match_a_scan(spark, rows):
    rows = list({r[0]: r for r in rows if r[0] is not None}.values())
    seen, expected = [], {}
    for doc_id, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            if not words or not any(o == words or min(len(o), len(words)) >= 8 and within_one_edit(o, words) for o in seen):
                kept.append(line)
            seen.append(words)
        expected[doc_id] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    texts = ["All rights reserved.\n\n版权所有不得转载\nfirst", "版权所有不得转载\n\nsecond\nAll rights reserved.", "first\nsecond"]
    got = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.dropped_lines) for r in got] == [(texts[0], 0), ("\nsecond", 2), ("", 2)]


def test_repeated_bytes_match_a_scan(spark, rows):
    rows = list({r[0]: r for r in rows if r[0] is not None}.values())
    seen, expected = set(), {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        expected[doc_id] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == expected


def test_repeated_bytes_leave_no_phrases_on_disk(spark):
    # Made-up texts: a passage of 300 bytes stands in all of them, between different ones.
    draw = random.Random(3)
    words = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = words(300)
    folders = lambda: set(matching_paths(spark, f"{checkpoint_root(spark)}/rxlens/*"))
    before = folders()
    texts = [(i, words(200) + passage + words(200)) for i in range(5)]
    removed = [r.n_removed for r in remove_repeated_bytes(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert removed[0] == 0 and min(removed[1:]) >= 300
    assert {f.rsplit("/", 1)[1].split("-")[0] for f in folders() - before} == {"ranges", "wanted"}


def test_tree_encoding_equals_merging_at_once():
    alphabet = [bytes([c]) for c in b"abc"]
    pieces = alphabet + [b"ab", b"bc", b"abc", b"aa", b"aaaa", b"ca", b"bca", b"cab"]
    encoder = PieceEncoder({p: k for k, p in enumerate(pieces)})
    draw = random.Random(1)
    for size in (1, 5, 30, 64, 65, 129, 700):
        text = bytes(draw.choice(b"abc") for _ in range(size))
        assert encoder.encode(text) == encoder.merge(text)
        assert encoder.encode(b"a" * size) == encoder.merge(b"a" * size)


def test_tokens_decode_to_the_text(docs, rows):
    ranks = {bytes([c]): c for c in range(256)} | {b"al": 256, b"alpha": 257, b" b": 258, b"ph": 259, b"pha": 260}
    got = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded), r["a.key"]) for r in got) == Counter((i, (t or "").encode(), k) for i, t, k in rows)


def test_search_matches_all_distances(spark):
    draw = np.random.default_rng(2)
    codes = draw.integers(-2**63, 2**63 - 1, 400)
    codes[50:90] = codes[0]
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(None, 1), (999, None)], "id long, code long")
    got = defaultdict(list)
    for r in nearest_neighbours(table, table.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.neighbour_id))
    for q in range(0, 400, 50):
        assert got[q] == sorted((bin(int(c ^ codes[q]) & (1 << 64) - 1).count("1"), i) for i, c in enumerate(codes) if i != q)[:5]


@pytest.mark.parametrize("operator", [near_duplicate_components, drop_repeated_lines, remove_repeated_bytes,
                                      lambda d: shuffle_into_shards(d, 4), lambda d: benchmark_overlap(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
