"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t)) for i, t in rows], SCHEMA)


def test_copies_leave_no_stub_of_their_short_lines(spark):
    text = "Terms\nThis line has quite a few words in it\nAll rights reserved."
    docs = documents(spark, [(1, text), (2, text), (3, "Terms\nnew")])
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, text, len(text)), (3, "new", 3)]


def test_different_texts_stay_under_missing_and_repeated_ids(spark):
    texts = [" ".join(f"{word}{k}" for k in range(12)) for word in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[3]), (5, texts[2]), (None, None), (7, " ")]
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted(
        [("None", texts[0]), ("None", texts[1]), ("5", texts[2]), ("5", texts[3]), ("None", "None"), ("7", " ")])


def test_copies_with_blank_lines_leave_no_empty_row(spark):
    text = "The first of three paragraphs\n\nThe second of three paragraphs\n \t\r\nThe third of three paragraphs"
    got = corpus_pipeline.drop_repeated_lines(spark, documents(spark, [(1, text), (2, text), (3, "\n"), (4, None)]), "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in got] == [(1, text), (3, "\n"), (4, None)]
