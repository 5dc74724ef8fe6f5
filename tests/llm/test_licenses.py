"""License scan against plain searches; the texts are made up."""

from __future__ import annotations

import re

import pytest

from ledgerlens.llm import licenses

LINES = [
    "Released under the MIT License. Under the mit license; Apache License, Version 2.0 and CC BY-NC 4.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "SPDX-License-Identifier: GPL-2.0-or-later",
    "licensed under the GNU Lesser General Public License, version 3",
    "mit der Lizenz, version two of the story, under a tree",
    "CC BY-NC-SA 4.0 " * 2000,
    "",
    None,
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(LINES)], "doc_id long, text string")
    return {row.doc_id: row for row in licenses.find_licenses(docs).collect()}


def test_every_signature_has_one_keyword_within_reach():
    for signature in licenses.SIGNATURES:
        assert signature.pattern.count("@") == 1
        re.compile(signature.pattern)
        spaces = [part.count(" ") + 7 * part.count("{1,8}") for part in signature.pattern.split("@")]
        assert max(spaces) <= licenses.REACH


def test_phrases_stand_wherever_their_words_do(scanned):
    for i, text in enumerate(LINES):
        words = re.findall(licenses.WORD, (text or "").lower())
        expected = sorted(
            (at, at + len(own), label)
            for label, phrase in licenses.PHRASES
            for own in [phrase.replace("@", "").split()]
            for at in range(len(words))
            if words[at : at + len(own)] == own
        )
        assert scanned[i].n_words == len(words)
        assert [(x.start, x.end, x.label) for x in scanned[i].licenses if x.fixed] == expected


def test_contained_detections_give_way(scanned):
    free = lambda i: [(x.label, x.level) for x in scanned[i].licenses if not x.fixed]
    assert free(1) == [("gpl", licenses.TEXT)]
    assert free(2) == [("gpl-2", licenses.TAG)]
    assert free(3) == [("lgpl-3", licenses.NOTICE)]
    assert free(4) == free(6) == free(7) == []
    assert free(5) == [("cc-by-nc-sa", licenses.NAME)] * 2000


def test_resolution_equals_comparing_all_pairs(spark):
    import random

    draw = random.Random(5)
    spans = {(s := draw.randrange(30), s + draw.randint(1, 9), draw.randrange(4), draw.randrange(9)) for _ in range(200)}
    rows = [(1, 7, *span, rule == 0) for *span, rule in spans for span in [[*span, rule]]]
    found = spark.createDataFrame(rows, "doc_id long, _text long, start int, end int, level int, rule int, fixed boolean")
    kept = {(r.start, r.end, r.level, r.rule) for r in licenses._resolved(found).collect()}

    def beaten(x):
        return any(y[0] <= x[0] and y[1] >= x[1] and y[2] <= x[2] and (y[1] - y[0], -y[2], -y[3]) > (x[1] - x[0], -x[2], -x[3]) for y in spans)

    assert kept == {x for x in spans if x[3] == 0 or not beaten(x)}


def test_odd_rows(odd_docs, no_docs):
    found = licenses.find_licenses(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(row.licenses == [] for row in found)
    assert licenses.find_licenses(no_docs).count() == 0


def test_query_columns(spark, data_dir):
    df = licenses.document_licenses(spark, f"{data_dir}/sf0.001")
    assert df.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = df.collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and (r.n_base > 0) == (r.first_word is not None) for r in rows)
