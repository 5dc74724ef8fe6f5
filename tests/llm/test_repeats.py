"""Search for periodic runs against comparing every word with the one a period later; the texts are made up."""

from __future__ import annotations

import random

import numpy as np

from ledgerlens.llm import repeats


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // repeats.TIMES + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(repeats.LEAST, repeats.TIMES * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda run: (run[0], run[2]))


def made_up(draw: random.Random, longest: int) -> list[bytes]:
    words = [bytes([97 + draw.randrange(draw.choice([1, 2, 3]))]) for _ in range(draw.randint(0, longest))]
    if words and draw.random() < 0.6:
        first = draw.randrange(len(words))
        period = 1 + draw.randrange((len(words) - first) // 3 + 1)
        words[first:] = [words[min(first + i % period, len(words) - 1)] for i in range(len(words) - first)]
    return words


def test_equals_plain_search_whatever_is_searched_together():
    draw = random.Random(1)
    for _ in range(400):
        texts = [made_up(draw, 70) for _ in range(draw.randint(1, 4))]
        found = list(repeats._searched(texts))
        for words, (runs, collapsed) in zip(texts, found):
            expected = plain_runs(words)
            assert list(map(tuple, runs.tolist())) == expected
            gone = {i for start, length, q in expected for i in range(start + q, start + length)}
            assert collapsed == b" ".join(word for i, word in enumerate(words) if i not in gone)


def test_common_prefixes():
    words = np.random.default_rng(2).integers(0, 2, 500)
    words[200:400] = words[:200]
    prefixes = repeats.CommonPrefixes(np.append(words, 2 + np.arange(repeats.PERIOD)))
    a, b = np.random.default_rng(3).integers(0, 500, (2, 3000))
    a, b = a[a != b], b[a != b]

    def plain(i, j):
        k = 0
        while max(i, j) + k < 500 and words[i + k] == words[j + k]:
            k += 1
        return k

    assert prefixes(a, b).tolist() == [plain(i, j) for i, j in zip(a.tolist(), b.tolist())]


def test_odd_rows(odd_docs, no_docs):
    rows = repeats.find_repetitions(odd_docs).collect()
    assert len(rows) == odd_docs.count() and {"lang", "secrets", "shard"} <= set(rows[0].asDict())
    for row in rows:
        words = (row.text or "").split()
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == ([(0, 24000, 6)] if row.doc_id == 5 else [])
        assert row.collapsed == " ".join(words[:6] if row.doc_id == 5 else words)
    assert repeats.find_repetitions(no_docs).count() == 0


def test_summary(spark):
    docs = spark.createDataFrame([(1, "x " * 6 + "a b c " * 4), (2, "none here"), (3, None)], "doc_id long, text string")
    rows = {row.doc_id: row for row in repeats.repetition_summary(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 6, 12, 3, 4000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
