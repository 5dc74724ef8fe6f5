"""Registered jobs on whole tables, and inputs on which results once depended on chance; all texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline
from ledgerlens.llm import bpe, caps, decontamination, secrets, sharding, simhash, toxicity, warc

JOBS = {
    toxicity.toxicity_scores: ("documents", ["doc_id", "held_out", "score", "predicted"]),
    caps.vector_groups: ("embeddings", ["vec_id", "n_links", "component_id", "kept"]),
    bpe.encoded_documents: ("documents", ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
    sharding.sharded_documents: ("documents", ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]),
    secrets.document_secrets: ("documents", ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
    simhash.simhash_groups: ("documents", ["doc_id", "fingerprint", "component_id"]),
    warc.archived_pages: ("pages", ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_for_each_input_row(spark, data_dir, job):
    table, columns = JOBS[job]
    found = job(spark, f"{data_dir}/sf0.001")
    given = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    assert found.columns[: len(columns)] == columns
    assert sorted(r[0] for r in found.collect()) == sorted(r[0] for r in given.select(columns[0]).collect())


def plain_score(model: toxicity.Classifier, words: list[str]) -> float:
    """Every filter at every word and at the end of one text, with nothing but padding after it."""
    vectors = [model.embedding[toxicity._features(word)].sum(0) for word in words] + [np.zeros(toxicity.DIMS)] * 3
    peaks = [
        np.max([sum(vectors[at + j] @ model.filters[w][j] for j in range(w)) + model.filter_bias[w] for at in range(len(words) + 1)], axis=0)
        for w in toxicity.WIDTHS
    ]
    return 1 / (1 + np.exp(-(np.concatenate(peaks) @ model.output + model.bias)))


def test_scores_equal_a_plain_convolution_in_any_company(monkeypatch):
    model = toxicity.Classifier.untrained(3)
    model.embedding *= 100
    draw = np.random.default_rng(1)
    texts = [[f"w{i}" for i in draw.integers(0, 30, n)] for n in (0, 1, 2, 5, 0, 40, 3)]
    expected = [plain_score(model, words) for words in texts]
    assert model.scores(texts) == pytest.approx(expected, rel=1e-4)
    assert [model.scores([words])[0] for words in texts] == pytest.approx(expected, rel=1e-4)
    monkeypatch.setattr(toxicity, "_WORDS", 7)  # long texts in pieces
    assert model.scores(texts[::-1])[::-1] == pytest.approx(expected, rel=1e-4)


def test_vectors_with_one_dimension_link_by_sign(spark):
    rows = [(1, 0, [2.0]), (2, 0, [0.5]), (3, 0, [-1.0]), (4, 0, [0.0]), (5, 0, []), (6, 1, [2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in caps.near_duplicate_vectors(vectors).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6)}


def test_repeated_groups_may_take_another_alternative_each_time():
    for pattern, match in (("(?:foo|bar){2}", "foobar"), ("(?:abc|xyz){9,}", "abcxyz" * 5), ("(?:foo|bar)?baz", "baz")):
        assert re.fullmatch(pattern, match)
        assert any(all(trigram in match for trigram in clause) for clause in secrets.trigram_query(pattern))


def test_shards_of_an_empty_table_read_back_empty(spark, tmp_path, no_docs):
    schema = sharding.write_shards(no_docs, f"{tmp_path}/shards")
    assert sharding.read_shards(spark, f"{tmp_path}/shards", schema).count() == 0


def test_short_benchmark_items_are_found_as_wholes():
    items = [(1, "two words"), (2, "Two words!"), (3, "one"), (4, "..."), (5, "five words are one shingle")]
    leaks = decontamination.Benchmark(items).leaks("here are two words and two words, not one two")
    assert sorted(leaks) == [(1, 1.0, 2, 4), (2, 1.0, 2, 4), (3, 1.0, 8, 9)]
    assert decontamination.Benchmark(items[:1]).leaks("words two") == []
    assert decontamination.Benchmark(items).leaks("") == []


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    draw = np.random.default_rng(2)
    prose = lambda n=60: " ".join(f"word{i}" for i in draw.integers(0, 5000, n))
    passage, copied = prose(30), prose()
    texts = {1: prose(), 2: copied, 3: copied, 4: prose(20) + " " + passage + " " + prose(20), 5: "password = abcdefgh12345 " + prose(), 6: None}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()] + [(7, copied, "en", "web", 1), (7, prose(), "en", "web", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One of the copies goes, the passage's document goes, and the other text of document 7 stays.
    assert sorted(r.doc_id for r in found) == [1, 2, 5, 6, 7]
    assert all(r.reversible and r.n_tokens == len(r.token_ids) for r in found)
