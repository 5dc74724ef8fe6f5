"""How the tokens of two tokenizers correspond, by how many documents hold each pair.

Two tokens of a text are linked when they share bytes. Tasks gather the pairs of
many documents and spill them as sorted, compressed runs, cut by the bits of the
first tokenizer's id. Runs are then counted by k-way heap merges, a bounded
number at a time, until one list per cut is left; as it is ordered by the first
id, each id's highest count is known when its last pair has passed. Each run
finally takes the counts of its own pairs back to its documents.

What a merge holds is bounded by the number of runs it reads at once and a block
of each. A pair that every document holds is one entry in a run, however many
documents there are, so frequent tokens cost no more than rare ones.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import PATTERN
from ledgerlens.sources.storage import materialise

CUTS = 16  # by the low bits of the first tokenizer's id
FAN_IN = 32  # runs merged at once
RUN = 1 << 21  # links or documents that a task gathers before it spills
_BLOCK = 1 << 15  # pairs of a run that a merge holds
_CHARS = 1 << 20  # of text that are encoded together
_CACHED = 1 << 22  # characters of pieces that a worker remembers
_ID, _DOC = 20, 22  # bits of a token id and of a document's number within a run

# Both tokenizers start a new token at a space that follows anything but white space.
_pieces = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*").findall


def _packed(*columns: np.ndarray) -> bytes:
    """Compressed blocks of equally long columns, each block led by its size."""
    import zstandard

    pack, out = zstandard.ZstdCompressor(level=1).compress, []
    for lo in range(0, len(columns[0]), _BLOCK):
        parts = [column[lo : lo + _BLOCK] for column in columns]
        parts[0] = np.diff(parts[0], prepend=0)
        raw = pack(b"".join(np.ascontiguousarray(part, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for part in parts))
        out += [len(raw).to_bytes(4, "little"), raw]
    return b"".join(out)


def _blocks(packed: bytes, columns: int) -> Iterator[list[np.ndarray]]:
    """The blocks of columns that ``_packed`` wrote, one at a time."""
    import zstandard

    unpack, at = zstandard.ZstdDecompressor().decompress, 0
    while at < len(packed):
        size = int.from_bytes(packed[at : at + 4], "little")
        raw = np.frombuffer(unpack(packed[at + 4 : at + 4 + size]), np.uint8).reshape(columns, 8, -1)
        parts = [np.ascontiguousarray(part.T).view(np.int64).reshape(-1) for part in raw]
        parts[0] = np.cumsum(parts[0])
        yield parts
        at += 4 + size


def _joined(packed: bytes, columns: int) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*_blocks(packed, columns))]


def merged(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted pairs of all runs and their summed counts, block by block.

    A heap names the run whose current block ends first; all pairs up to that
    end are complete in the blocks at hand.
    """
    streams = [_blocks(run, 2) for run in runs]
    heads: dict[int, list[np.ndarray]] = {}
    ends: list[tuple[int, int]] = []

    def advance(i: int) -> None:
        if block := next(streams[i], None):
            heads[i] = block
            heapq.heappush(ends, (int(block[0][-1]), i))
        else:
            heads.pop(i, None)

    for i in range(len(runs)):
        advance(i)
    while ends:
        end, i = heapq.heappop(ends)
        keys, counts = [], []
        for j, (pairs, held) in heads.items():
            cut = np.searchsorted(pairs, end, "right")
            keys.append(pairs[:cut])
            counts.append(held[:cut])
            heads[j] = [pairs[cut:], held[cut:]]
        pairs, places = np.unique(np.concatenate(keys), return_inverse=True)
        yield pairs, np.bincount(places, np.concatenate(counts), len(pairs)).astype(np.int64)
        advance(i)


class Tokenizers:
    """A byte-level BPE and a piece model, with the bytes of each one's tokens."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as source:
            self.byte_level = source.read()
        with open(pieces, "rb") as source:
            self.pieces = source.read()
        self.remembered = 0

    def __getstate__(self) -> dict:
        return {"byte_level": self.byte_level, "pieces": self.pieces, "remembered": 0}

    @cached_property
    def first(self):
        import tiktoken

        return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def second(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Bytes of the ordinary A tokens; ids follow the order of merges."""
        # Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        spec = json.loads(self.byte_level)
        special = {token["content"] for token in spec["added_tokens"]}
        return {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}

    @cached_property
    def first_bytes(self) -> list[bytes]:
        tokens = {i: token for token, i in self.ranks.items()}
        return [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    @cached_property
    def second_bytes(self) -> list[bytes]:
        model = self.second
        return [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every token."""
        return tuple(np.array(list(map(len, table)), np.int64) for table in (self.first_bytes, self.second_bytes))

    @cached_property
    def printed(self) -> list[str]:
        """Every id followed by ``,``, then by ``|``, then by ``;``."""
        size = max(len(self.first_bytes), len(self.second_bytes))
        return [f"{i}{mark}" for mark in ",|;" for i in range(size)]

    @cached_property
    def known(self) -> dict[str, tuple[bytes, str, int, int, int] | None]:
        """Links, printed groups and numbers of A tokens, B tokens and groups of pieces; None for those that aren't kept byte for byte."""
        return {}

    def learn(self, pieces: list[str]) -> None:
        """Encodes and aligns pieces of text, each led by a space."""
        # Pieces that end in white space would grow together with the next one's space.
        for group in [[p for p in pieces if not p[-1].isspace()], *([p] for p in pieces if p[-1].isspace())]:
            if group and not self._align(group):
                for piece in group:
                    if len(group) == 1 or not self._align([piece]):
                        self.known[piece] = None

    def _align(self, pieces: list[str]) -> bool:
        """Aligns pieces as one text; False, and nothing is learnt, if it isn't kept byte for byte."""
        text = "".join(pieces)
        ids_one = self.first.encode_ordinary(text)
        ids_two = self.second.encode(text[1:]) or [self.second.piece_to_id("▁")]
        if not b"".join(map(self.second_bytes.__getitem__, ids_two)) == text.encode() == b"".join(map(self.first_bytes.__getitem__, ids_one)):
            return False
        # Tokens are compared by where their bytes end.
        one, two = np.array(ids_one, np.int64), np.array(ids_two, np.int64)
        ends_one, ends_two = np.cumsum(self.sizes[0][one]), np.cumsum(self.sizes[1][two])
        ends = np.union1d(ends_one, ends_two)  # each lies at the end of one linked pair's common bytes
        links = (one[np.searchsorted(ends_one, ends)] << _ID | two[np.searchsorted(ends_two, ends)]).tobytes()
        shared = np.intersect1d(ends_one, ends_two, assume_unique=True)
        group_one, group_two = np.searchsorted(shared, ends_one), np.searchsorted(shared, ends_two)
        last_one, last_two = (np.append(group[1:] != group[:-1], True) for group in (group_one, group_two))
        size = len(self.printed) // 3
        order = np.empty(len(one) + len(two), np.int64)
        order[np.arange(len(one)) + np.searchsorted(group_two, group_one)] = one + size * last_one
        order[np.arange(len(two)) + np.searchsorted(group_one, group_two, "right")] = two + 2 * size * last_two
        printed = list(map(self.printed.__getitem__, order.tolist()))

        piece_ends = np.cumsum([len(piece.encode()) for piece in pieces])
        to_one, to_two, to_link, to_group = (np.searchsorted(x, piece_ends, "right") for x in (ends_one, ends_two, ends, shared))
        counts = (np.diff(x, prepend=0).tolist() for x in (to_one, to_two, to_group))
        link, token = 0, 0
        for piece, next_link, next_token, a, b, n in zip(pieces, (8 * to_link).tolist(), (to_one + to_two).tolist(), *counts):
            self.known[piece] = links[link:next_link], "".join(printed[token:next_token]), a, b, n
            link, token = next_link, next_token
        return True

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, int, int, int]]:
        """Links, printed groups and the three numbers of each text, from those of its pieces."""
        cut = [_pieces(" " + text) if text else [] for text in texts]
        new = set().union(*cut)
        if new := new.difference(self.known):
            chars = sum(map(len, new))
            if self.remembered + chars > _CACHED:
                self.known.clear()
                new, self.remembered = set().union(*cut), 0
            self.remembered += chars
            self.learn(list(new))
        for pieces in cut:
            found = list(map(self.known.__getitem__, pieces))
            if not found or None in found:
                yield np.empty(0, np.int64), "", 0, 0, 0
                continue
            links, groups, a, b, n = zip(*found)
            yield np.frombuffer(b"".join(links), np.int64), "".join(groups)[:-1], sum(a), sum(b), sum(n)


_SPILLED = (
    "run string, doc long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "cut int, pairs binary, held binary"
)
_SPILLED_ARROW = pa.schema(
    [("run", pa.string()), ("doc", pa.int64()), ("doc_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("cut", pa.int32()), ("pairs", pa.binary()), ("held", pa.binary())]
)


def _run_rows(run: str, links: list[np.ndarray]) -> Iterator[dict]:
    """A spilled run: for each cut its pairs with their number of documents, and each document's links per pair."""
    links = np.sort(np.concatenate(links))
    first = np.flatnonzero(np.append(True, links[1:] != links[:-1]))
    many = np.diff(np.append(first, len(links)))
    pairs, docs = links[first] >> _DOC, links[first] & (1 << _DOC) - 1
    cuts = (pairs >> _ID) % CUTS
    for cut in np.unique(cuts):
        own = cuts == cut
        each, counts = np.unique(pairs[own], return_counts=True)
        yield {"run": run, "cut": int(cut), "pairs": _packed(each, counts), "held": _packed(docs[own], many[own])}


def _spill(docs: DataFrame, tokenizers, digest: bool) -> DataFrame:
    """Rows of documents and rows of spilled runs."""
    from hashlib import sha256

    def told(groups: str) -> str:
        return sha256(groups.encode()).hexdigest() if digest and groups else groups

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, links, held, doc = uuid.uuid4().hex, [], 0, 0
        for batch in batches:
            lo, ids, column = 0, batch.column(0).to_pylist(), batch.column(1)
            while lo < len(ids):
                texts, chars = [], 0
                while lo + len(texts) < len(ids) and (not texts or chars < _CHARS):
                    texts.append(column[lo + len(texts)].as_py())
                    chars += len(texts[-1] or "")
                rows = []
                for doc_id, (pairs, groups, n_a, n_b, n) in zip(ids[lo:], tokenizers.value.align(texts)):
                    rows.append({"run": run, "doc": doc, "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n, "n_links": len(pairs), "groups": told(groups)})
                    links.append(pairs << _DOC | doc)
                    held, doc = held + len(pairs), doc + 1
                    if max(held, doc) >= RUN:
                        rows += _run_rows(run, links)
                        run, links, held, doc = uuid.uuid4().hex, [], 0, 0
                lo += len(texts)
                yield pa.RecordBatch.from_pylist(rows, _SPILLED_ARROW)
        if held:
            yield pa.RecordBatch.from_pylist(list(_run_rows(run, links)), _SPILLED_ARROW)

    return docs.mapInArrow(spill, _SPILLED)


def _merge_runs(runs: DataFrame, last: bool) -> DataFrame:
    """One list of pairs per ``cut`` and ``slice``; the ``last`` merge also marks each first id's most frequent pairs."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, group, lists = None, None, []
        for batch in batches:
            cut, group = batch.column("cut")[0].as_py(), batch.column("slice")[0].as_py()
            lists += batch.column("pairs").to_pylist()
        out = []
        if not last:
            out = [_packed(*block) for block in merged(lists)]
        else:
            rest = np.empty((2, 0), np.int64)
            for pairs, counts in merged(lists):
                pairs, counts = np.append(rest[0], pairs), np.append(rest[1], counts)
                done = np.searchsorted(pairs, pairs[-1] >> _ID << _ID)  # the last id may go on in the next block
                out.append(_with_best(pairs[:done], counts[:done]))
                rest = pairs[done:], counts[done:]
            out.append(_with_best(*rest))
        yield pa.RecordBatch.from_pydict({"cut": pa.array([cut], pa.int32()), "slice": pa.array([group], pa.int64()), "pairs": pa.array([b"".join(out)], pa.binary())})

    return runs.groupBy("cut", "slice").applyInArrow(merge, "cut int, slice long, pairs binary")


def _with_best(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    if not len(pairs):
        return b""
    first = np.flatnonzero(np.append(True, pairs[1:] >> _ID != pairs[:-1] >> _ID))
    most = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
    return _packed(pairs, counts, counts == most)


def pair_counts(runs: DataFrame) -> DataFrame:
    """``cut`` and ``pairs``: how many documents hold each pair, merged from spilled runs in as many rounds as needed."""
    left = runs.select("cut", "pairs", F.xxhash64("run").alias("run"))
    most = left.groupBy("cut").count().agg(F.max("count")).first()[0] or 0
    while most > FAN_IN:
        slices = -(-most // FAN_IN)
        # Runs are dealt evenly, so that a merge reads about FAN_IN of them.
        left = materialise(
            _merge_runs(left.withColumn("slice", F.pmod("run", F.lit(slices))), last=False).select("cut", "pairs", F.col("slice").alias("run")), "pair_counts"
        )
        most = slices
    return _merge_runs(left.withColumn("slice", F.lit(0).cast("long")), last=True).select("cut", "pairs")


def _contributions(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each document's summed counts and its links that are their first id's most frequent."""

    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, pairs, held, counted in zip(*(batch.column(name) for name in ("run", "pairs", "held", "counted"))):
                all_pairs, count, best = _joined(counted.as_py(), 3)
                docs, many = _joined(held.as_py(), 2)
                own, n = _joined(pairs.as_py(), 2)
                at = np.repeat(np.searchsorted(all_pairs, own), n)
                sums = [np.bincount(docs, many * part[at]).astype(np.int64) for part in (count, best)]
                first = np.flatnonzero(sums[0])
                yield pa.RecordBatch.from_pydict(
                    {"run": pa.array([run.as_py()] * len(first), pa.string()), "doc": pa.array(first), "count_sum": pa.array(sums[0][first]), "n_best": pa.array(sums[1][first])}
                )

    return (
        runs.select("run", "cut", "pairs", "held").join(counts.select("cut", F.col("pairs").alias("counted")), "cut")
        .mapInArrow(contribute, "run string, doc long, count_sum long, n_best long")
        .groupBy("run", "doc").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    )


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts, groups and pair frequencies of every row of ``docs``.

    ``byte_level`` is the JSON file of a byte-level BPE (A), ``pieces`` a piece
    model (B). Returns ``doc_id``, ``n_a`` and ``n_b`` tokens, ``groups`` between the
    places where tokens of both end, as ``a1,a2|b1;a3|b2,b3`` or as its SHA-256 with
    ``digest``, ``n_groups``, ``n_links``, ``n_best`` (links to the partner that an A
    token has in most documents, ties included) and ``count_sum``, the documents
    that hold each link's pair, summed up. Null and empty texts, and those that a
    tokenizer doesn't keep byte for byte, have no tokens: zeros and empty groups.
    Repeated rows count and are returned as often as they occur. Other columns
    are ignored.
    """
    tokenizers = docs.sparkSession.sparkContext.broadcast(Tokenizers(byte_level, pieces))
    spilled = materialise(_spill(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), tokenizers, digest), "token_pairs")
    runs = spilled.where("cut IS NOT NULL")
    sums = _contributions(runs, materialise(pair_counts(runs), "pair_counts"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return (
        spilled.where("cut IS NULL").drop("cut", "pairs", "held").join(sums, ["run", "doc"], "left")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups")
    )


def aligned_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokens of every document correspond, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
