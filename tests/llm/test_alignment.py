"""Alignment of two tokenizers against both libraries run on whole texts; the texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import alignment

TEXTS = [
    "A plain sentence, with words and 1234 numbers.", "A plain sentence again.\n\n  Indented  line \t\n", "  leading and trailing  ", " ", "\n",
    "naïve façade 😀 数据 ½ ﬁ", "<|endoftext|> and </s> are plain text here", "under_score▁mark", "it's they'll  don't", "", None, "a" * 3000, "word " * 2000,
    "line break\x1c here\r\n next", "A plain sentence, with words and 1234 numbers.",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def expected(files):
    """Groups and links of every text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, two, known = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), alignment.Tokenizers(*files)
    one.encode_special_tokens = True
    out = []
    for text in TEXTS:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        parts = [[table[i] for i in ids] for table, ids in ((known.first_bytes, a), (known.second_bytes, b))]
        if not text or any(b"".join(part) != b" " + text.encode() for part in parts):
            out.append(([], [], [], []))
            continue
        spans = [[(i, end - len(raw), end) for i, raw, end in zip(ids, part, np.cumsum(list(map(len, part))))] for ids, part in zip((a, b), parts)]
        links, j = [], 0
        for i, start, end in spans[0]:
            while spans[1][j][2] <= start:
                j += 1
            k = j
            while k < len(b) and spans[1][k][1] < end:
                links.append((i, spans[1][k][0]))
                k += 1
        shared = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in spans)
            for low, high in zip([0, *shared], shared)
        ]
        out.append((a, b, groups, links))
    return out


def test_equals_whole_texts(spark, files, expected, monkeypatch):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    counts = Counter(pair for *_, links in expected for pair in set(links))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    monkeypatch.setattr(alignment, "FAN_IN", 2)  # several rounds of merges
    rows = {row.doc_id: row for row in alignment.align_tokens(docs, *files).collect()}
    assert len(rows) == len(TEXTS)
    for i, (a, b, groups, links) in enumerate(expected):
        assert tuple(rows[i])[1:] == (
            len(a), len(b), len(groups), len(links), sum(counts[pair] == most[pair[0]] for pair in links), sum(counts[pair] for pair in links), ";".join(groups)
        )


def test_merge_of_runs(monkeypatch):
    monkeypatch.setattr(alignment, "_BLOCK", 7)
    draw = np.random.default_rng(4)
    runs = [np.unique(draw.integers(0, 300, n), return_counts=True) for n in (0, 1, 50, 400)]
    total = Counter()
    for pairs, counts in runs:
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
    blocks = list(alignment.merged([alignment._packed(*run) for run in runs]))
    pairs, counts = (np.concatenate(parts).tolist() for parts in zip(*blocks))
    assert list(zip(pairs, counts)) == sorted(total.items())


def test_odd_rows(odd_docs, no_docs, files):
    rows = alignment.align_tokens(odd_docs, *files).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert all(tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "") for r in rows if r.doc_id in (2, 3))
    assert alignment.align_tokens(no_docs, *files).count() == 0


def test_query_columns(spark, data_dir):
    df = alignment.aligned_documents(spark, f"{data_dir}/sf0.001")
    assert df.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert all((r.n_a == 0) == (r.groups_sha256 == "") and r.n_links == r.n_a + r.n_b - r.n_groups for r in df.collect())
