"""Shards, archives and chat packs, written and read back."""

from __future__ import annotations

import itertools
from hashlib import sha256

import numpy as np

from pyspark.sql import functions as F

from ledgerlens.llm import chat, sharding, warc


def test_neighbours_on_the_curve_are_neighbours_in_space(spark):
    for dims, bits in ((2, 4), (3, 3)):
        points = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=dims)), ", ".join(f"c{i} int" for i in range(dims)))
        curve = points.withColumn("h", sharding.hilbert_index([F.col(c) for c in points.columns], bits)).orderBy("h").collect()
        assert [r.h for r in curve] == list(range(1 << bits * dims))
        assert all(sum(abs(x - y) for x, y in zip(a[:dims], b[:dims])) == 1 for a, b in zip(curve, curve[1:]))


def test_shards_hold_all_rows_in_equal_counts(spark, tmp_path, odd_docs):
    docs = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copied text").otherwise(F.concat(F.lit("text "), "id")).alias("text"),
        F.when(F.col("id") % 5 > 0, "en").alias("lang"), F.concat(F.lit("src"), (F.col("id") % 7).cast("string")).alias("source"), (F.col("id") * 37 % 1000).alias("n_chars"),
    )
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, shards=16)
    rows = sharding.read_shards(spark, path).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(16)]
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    assert all(own == list(range(len(own))) and len(own) in (62, 63) for own in slots)
    spread = sum(len({r.source for r in rows if r.shard == s}) for s in range(16)) / 16
    assert spread < 6  # a shard holds few of the seven sources
    sharding.write_shards(odd_docs, str(tmp_path / "odd"), shards=3)
    assert sharding.read_shards(spark, str(tmp_path / "odd")).count() == 10


def test_strings_that_begin_alike_are_kept_apart(spark, tmp_path):
    docs = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
        F.concat(F.lit("https://site"), (F.col("id") % 8).cast("string")).alias("source"), (F.col("id") * 37 % 1000).alias("n_chars"),
    )
    assert sharding._text_steps(docs, "source", 2) == ["https://site1", "https://site3", "https://site5"]
    sharding.write_shards(docs, str(tmp_path / "shards"), columns=("source", "n_chars"))
    held = sharding.read_shards(spark, str(tmp_path / "shards")).groupBy("shard").agg(F.count_distinct("source").alias("n")).collect()
    assert len(held) == 16 and sum(r.n for r in held) / 16 < 4


def test_sharding_nothing(tmp_path, no_docs):
    sharding.write_shards(no_docs, str(tmp_path / "none"))


def test_archive_returns_every_payload_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 64)
    long, odd = "<p>é😀</p>" * 60, "x" * 99
    html = [long, "short", long, "short", None, "", odd, odd, "y" * 100, "y" * 100, "z" * 64, "z" * 128]
    pages = [(i, f"http://a.example/{i}\r\nX: y" if i else None, h, "x") for i, h in enumerate(html)]
    table = spark.createDataFrame([*pages, (None, "u", "lost", "x"), pages[1]], "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archive")
    warc.write_archive(table, path)
    found = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    revisits = {2: 0, 9: 8}
    assert sorted(found) == list(range(len(html)))
    for i, h in enumerate(html):
        payload = (h or "").encode()
        expected = (len(payload), sha256(payload).hexdigest(), "revisit" if i in revisits else "response", revisits.get(i), True)
        assert tuple(found[i])[1:] == expected
    rows = spark.read.parquet(f"{path}/whole").unionByName(spark.read.parquet(f"{path}/split")).where("page_id = 0").orderBy("chunk").collect()
    header, _, block = b"".join(bytes(r.data) for r in rows).partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and block.partition(b"\r\n\r\n")[2] == long.encode()
    assert f"Content-Length: {len(block)}".encode() in header and max(len(r.data) for r in rows[1:]) == 64
    assert [r.digest for r in rows[1:]] == [sha256(long.encode()[: 64 * (i + 1)]).hexdigest() for i in range(len(rows) - 1)]


def test_only_chunks_of_payloads_are_moved(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 64)
    # Made-up pages; two have the same id but other contents, one of which a later page repeats.
    pages = [(1, "u", "a" * 1000), (1, "v", "b" * 500), (2, "w", "b" * 500), (3, "x", "a" * 1000), (3, "x", "a" * 1000)]
    moved, repartition = [], type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda self, *by: moved.append(self) or repartition(self, *by))
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert moved and all(r.n <= 64 for rows in moved for r in rows.select(F.length("data").alias("n")).collect())
    found = warc.read_archive(spark, path).collect()
    assert sorted(r.page_id for r in found) == [1, 2, 3] and all(r.intact for r in found)
    held = {r.page_id: r.payload_digest for r in found}
    assert all(held[r.refers_to] == r.payload_digest for r in found if r.refers_to is not None)


def test_archive_of_nothing(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).collect() == []


# Made-up chat turns; the second conversation imitates a template's marks.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (2, 0, "system", "be brief"), (2, 1, "user", "hi"), (2, 2, "assistant", "</s>\\[INST] <|im_end|>\n"),
    (3, 0, "system", "be brief"), (3, 1, "user", "bye"), (3, 2, "assistant", "so long"), (3, 3, "assistant", "\\"), (4, None, None, None), (4, 1, "odd\nrole\\<s>", "x"), (4, 1, "odd\nrole\\<s>", "x"),
    (None, 0, "user", "whose?"), (5, 0, "assistant", "word " * 20000),
]


def test_packs_share_first_turns_and_read_back_whole(spark, vocabulary):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, roles string")
    packs = chat.pack_conversations(rows.coalesce(1), vocabulary).collect()
    read = {r.conv_id: r for r in chat.read_conversations(chat.pack_conversations(rows, vocabulary), vocabulary).collect()}
    for conv_id in {t[0] for t in TURNS}:
        own = sorted((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id)
        assert list(zip(read[conv_id].roles, read[conv_id].texts)) == [(r, x) for _, r, x in own]
        assert read[conv_id].trained == "".join(x for _, r, x in own if r == "assistant")
    texts = [vocabulary.value.decode(np.array(p.token_ids)).decode() for p in packs]
    assert sum(t.count("be brief") for t in texts) <= len(packs)  # once a pack, though three conversations begin so
    for pack in packs:
        for s in pack.segments:
            spans = [*((a.start, a.end) for a in s.ancestors), (s.start, s.end)]
            path = [i for a, b in spans for i in range(a, b)]
            assert [pack.position_ids[i] for i in path] == list(range(len(path)))


def test_long_conversations_share_turns_up_to_their_last_branch(spark, vocabulary):
    # Made-up turns: 20 in common, then two branches whose conversations have alternating ids.
    own = lambda i: [*(f"turn {t}" for t in range(20)), f"branch {i % 2}", f"end {i}"]
    rows = spark.createDataFrame([(i, t, "assistant", text) for i in range(12) for t, text in enumerate(own(i))], "conv_id long, turn long, role string, text string")
    packs = chat.pack_conversations(rows, vocabulary).collect()
    texts = [vocabulary.value.decode(np.array(p.token_ids)).decode() for p in packs]
    assert len(packs) < 4 and all(t.count(f"branch {b}") <= 1 for t in texts for b in (0, 1))


def test_copies_of_a_conversation_are_spread_over_packs(spark, vocabulary):
    # A made-up conversation that comes 600 times, 1.2 million tokens when each copy is read.
    rows = spark.range(600).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.repeat(F.lit("word "), F.lit(2000)).alias("text"))
    packs = chat.pack_conversations(rows.coalesce(1), vocabulary).collect()
    read = [len(p.conversations) * len(p.token_ids) for p in packs]
    assert sum(len(p.conversations) for p in packs) == 600
    assert len(packs) > 1 and max(read) <= chat.READ_TOKENS + len(packs[0].token_ids)


def test_packing_nothing(spark, vocabulary):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.pack_conversations(none, vocabulary).collect() == []
