"""Byte-level BPE encoding and decoding with a vocabulary of ranked tokens.

A text is split by a pattern, and in each piece the adjacent pair whose joined
token has the lowest rank is merged, the leftmost first, until none is left. A
segment tree over the piece's byte positions holds the pairs' ranks, so its
root names the next merge, and a merge updates the paths of the three leaves it
touches: the pair itself, its left neighbour and the position that ceases to
exist. Pieces of similar length are merged side by side in numpy, and every
distinct piece only once per worker while it stays in a bounded cache.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts are cut before merging, as the vocabulary's authors publish it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.iinfo(np.int64).max
_CACHED = 200_000  # pieces a worker remembers
_CHARS = 1 << 20  # of text that are cut and merged together


class BytePairs:
    """One vocabulary: token bytes in rank order."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens, self.pattern = tokens, pattern

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> BytePairs:
        """Reads lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks[i] for i in range(len(ranks))], pattern)

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "pattern": self.pattern, "pairs": self.pairs}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all token pairs that join to a token, and that token's rank."""
        found = [
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        keys, ranks = np.array(sorted(found), np.int64).reshape(-1, 2).T
        return np.append(keys, _NONE), np.append(ranks, 0)

    @cached_property
    def split(self):
        import regex

        return regex.compile(self.pattern).findall

    @cached_property
    def known(self) -> dict[str, bytes]:
        return {}

    def _rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the joined pair and its position in one number, so that the least is the leftmost lowest."""
        keys, ranks = self.pairs
        wanted = left << 32 | right
        i = np.searchsorted(keys, wanted)
        return np.where(keys[i] == wanted, ranks[i] << 32 | at, _NONE)

    @cached_property
    def single(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    def merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Token ids of each piece as packed 32-bit numbers; every piece merges one pair a round until none is left."""
        n, width = len(pieces), 1 << max(max(map(len, pieces)) - 1, 1).bit_length()
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        ends = np.cumsum(sizes)
        row, at = np.repeat(np.arange(n), sizes), np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
        # One more column than positions: an end that every last token points to.
        token = np.full((n, width + 1), -1, np.int64)
        token[row, at] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.tile(np.arange(1, width + 2), (n, 1)), np.tile(np.arange(-1, width), (n, 1))
        after[np.arange(n), sizes - 1] = width

        tree = np.full((n, 2 * width), _NONE)
        paired = at + 1 < sizes[row]
        i, j = row[paired], at[paired]
        tree[i, width + j] = self._rank(token[i, j], token[i, j + 1], j)
        for level in range(width.bit_length() - 2, -1, -1):
            lo = 1 << level
            tree[:, lo : 2 * lo] = np.minimum(tree[:, 2 * lo : 4 * lo : 2], tree[:, 2 * lo + 1 : 4 * lo : 2])

        live = (tree[:, 1] != _NONE).nonzero()[0]
        while len(live):
            best = tree[live, 1]
            here = best & 0xFFFFFFFF
            gone = after[live, here]
            then = after[live, gone]
            prior = before[live, here]
            token[live, here], token[live, gone] = best >> 32, -1
            after[live, here], before[live, then] = then, here
            joins, follows = then < width, prior >= 0
            tree[live, width + gone] = _NONE
            tree[live, width + here] = np.where(joins, self._rank(best >> 32, token[live, then], here), _NONE)
            tree[live[follows], width + prior[follows]] = self._rank(
                token[live[follows], prior[follows]], (best >> 32)[follows], prior[follows]
            )
            rows = np.concatenate([live, live, live[follows]])
            node = np.concatenate([here, gone, prior[follows]]) + width
            while node[0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            live = live[tree[live, 1] != _NONE]
        kept = token[:, :-1] >= 0
        packed, cuts = token[:, :-1][kept].astype(np.int32).tobytes(), [0, *(4 * np.cumsum(kept.sum(1))).tolist()]
        return (packed[a:b] for a, b in zip(cuts, cuts[1:]))

    def _learn(self, pieces: set[str]) -> None:
        """Encodes pieces that the cache lacks, those of similar length together."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.known[piece] = np.int32(rank).tobytes()
            else:
                by_width.setdefault((len(raw) - 1).bit_length(), []).append(piece)
        for width, same in by_width.items():
            step = max(1, 1 << 17 >> width)
            for lo in range(0, len(same), step):
                part = same[lo : lo + step]
                self.known.update(zip(part, self.merge([p.encode() for p in part])))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        out, lo = [], 0
        while lo < len(texts):
            cut, chars = [], 0
            while lo < len(texts) and (not cut or chars < _CHARS):
                cut.append(self.split(texts[lo] or ""))
                chars += len(texts[lo] or "")
                lo += 1
            new = set().union(*cut)
            if len(self.known) + len(new) > _CACHED:
                self.known.clear()
            self._learn(new.difference(self.known))
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in cut]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Reads a rank file on the driver and hands it to the executors; it is of fixed size, about 1 MB."""
    return spark.sparkContext.broadcast(BytePairs.from_file(path))


def _decoded(ids: pa.ListArray, pairs: BytePairs) -> pa.Array:
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array((pairs.decode(values[a:b]) for a, b in zip(ends, ends[1:])), pa.binary())


def encode(text_col: str, vocabulary: Broadcast) -> Column:
    """Column of (token_ids, decoded): a text's ids and the bytes that these ids give back."""

    @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = vocabulary.value.encode(texts.to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
            del ids
            yield pa.StructArray.from_arrays([listed, _decoded(listed, vocabulary.value)], ["token_ids", "decoded"])

    return encoded(F.col(text_col))


def decode(ids_col: str, vocabulary: Broadcast) -> Column:
    """Column of the bytes that stored token ids stand for; no bytes where the ids are null."""

    @F.arrow_udf("binary")
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield _decoded(ids, vocabulary.value)

    return text_bytes(F.col(ids_col))


def encode_documents(docs: DataFrame, vocabulary: Broadcast, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the bytes those ids give back.

    Texts are taken whole and special tokens are never produced. A null or empty
    text has no ids and decodes to no bytes. Rows are independent: repeated rows
    are encoded each, and columns already named so are replaced.
    """
    encoded = docs.withColumn("_encoded", encode(text_col, vocabulary))
    return encoded.withColumns({name: F.col("_encoded")[name] for name in ("token_ids", "decoded")}).drop("_encoded")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    vocabulary = load_vocabulary(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
