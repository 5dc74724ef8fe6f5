"""Near duplicates by SimHash fingerprints and a covering code of anchors.

A fingerprint sums up a text's word shingles in 64 bits; texts are linked when
their fingerprints differ in at most ``max_bits`` bits. To find such pairs
without comparing all, the fingerprint is cut into ``max_bits // 2 + 1`` parts,
one of which then differs in at most one bit. The anchors of a part are the
words of a covering code: every value has one within the code's radius. A
fingerprint is stored at its own anchor and looked for at every anchor within
that radius plus the one bit that may differ, so no pair can be missed.

Rows per fingerprint are fixed (about 16 a part), and a fingerprint has at most
2,080 others within two bits, so neither copies nor skew make the work grow
faster than the input. Equal fingerprints are reduced to one row first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.sources.storage import shared_dir

SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """64-bit SimHash of a UTF-8 text as a signed integer; 0 where it has no word."""
    from xxhash import xxh64_intdigest

    tokens = text.lower().split() if text else []
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(words))))
    total, ones = 0, np.zeros(64, np.int64)
    while len(hashes := np.fromiter(map(xxh64_intdigest, islice(shingles, _CHUNK), repeat(SEED)), np.uint64)):
        total += len(hashes)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255  # sums of 255 rows fit a byte
        ones += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        ones += bits[whole:].sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``text_hash`` of every row."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), simhash(F.col(text_col).cast("binary")).alias("fingerprint"), F.xxhash64(text_col).alias("text_hash")
    )


def nearest_codeword(width: int) -> np.ndarray:
    """For every value of ``width`` = 2**m - 1 bits, the word of the perfect Hamming code within one bit."""
    values = np.arange(1 << width, dtype=np.int64)
    syndrome = np.zeros_like(values)
    for bit in range(width):
        syndrome ^= (values >> bit & 1) * (bit + 1)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def anchors(values: np.ndarray, width: int) -> np.ndarray:
    """The anchor of each ``width``-bit value: blocks of 15, 7 and 3 bits take their codeword, the rest stays."""
    out, at = np.zeros_like(values), 0
    for block in (15, 7, 3, 1):
        table = nearest_codeword(block) if block > 1 else np.arange(2)
        while width - at >= block:
            out |= table[values >> at & (1 << block) - 1] << at
            at += block
    return out


def _cuts(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the parts; at least two, so that an anchor and its part fit one number."""
    edges = np.linspace(0, 64, max(max_bits // 2 + 1, 2) + 1).astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]


def _at_anchors(prints: DataFrame, max_bits: int, reach: int) -> DataFrame:
    """One row per fingerprint, part and anchor; with ``reach`` 1 also the anchors one bit away."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 20_000):
                rows = batch.iloc[lo : lo + 20_000]
                value = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
                for part, (first, width) in enumerate(_cuts(max_bits)):
                    own = (value >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
                    flips = np.array([0, *(1 << i for i in range(width))][: 1 + width * reach], np.int64)
                    at = np.sort(anchors(own[:, None] ^ flips, width), axis=1)
                    new = np.ones(at.shape, bool)
                    new[:, 1:] = at[:, 1:] != at[:, :-1]
                    i, j = new.nonzero()
                    yield pd.DataFrame(
                        {
                            "anchor": at[i, j] << 6 | part,
                            "fingerprint": rows["fingerprint"].to_numpy()[i],
                            "doc_id": rows["doc_id"].to_numpy()[i],
                        }
                    )

    return prints.mapInPandas(spread, "anchor long, fingerprint long, doc_id long")


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints at most ``max_bits`` apart, by their documents' ids ``a`` and ``b``.

    ``prints`` has one row per fingerprint: ``doc_id``, ``fingerprint``.
    """
    stored = _at_anchors(prints, max_bits, 0).alias("x")
    sought = _at_anchors(prints, max_bits, min(max_bits, 1)).alias("y")
    near = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    return (
        stored.join(sought, (F.col("x.anchor") == F.col("y.anchor")) & (F.col("x.fingerprint") < F.col("y.fingerprint")) & near)
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id`` and ``text_hash`` of every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Null and empty texts and texts of white space have fingerprint 0
    and are linked with each other like any texts. Rows that repeat an id are
    returned as often as they occur; a row without an id gets no component of
    its own but that of its fingerprint. ``text_hash``, the text's ``xxhash64``,
    tells rows with the same id apart. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, words, id_col, text_col).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").checkpoint()
    linked = connected_components(linked_fingerprints(firsts, max_bits))
    classes = firsts.join(linked, F.col("doc_id") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id", "text_hash")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group every document with its near copies: three-word shingles, at most two differing bits."""
    groups = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
