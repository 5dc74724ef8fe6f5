"""Benchmark passages inside training documents.

Every benchmark item is compared with the windows of its own length in words. A
window and an item are summed up by the SimHash of their five-word shingles. The
items' fingerprints are indexed by ``RADIUS`` + 1 blocks of bits: two fingerprints
within the radius agree in at least one block, so the index finds all of them.
Each candidate is then verified by the exact similarity of the two multisets of
shingles, in which a repeated shingle has its count as weight.

A window that is similar enough shares most of its shingles with benchmark items.
Windows that don't are skipped before they are fingerprinted, which loses nothing
and leaves next to no work in clean documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 20  # bits; at the least similarity the distance exceeds it with a chance under 1 in 5,000, at a text's ends under 1 in 1,000
ITEMS = 50_000  # of the benchmark that are searched for at once
_BLOCK = 1 << 16  # words of a document that are fingerprinted at once
_words = re.compile(r"\w+").findall
_LEAK = "array<struct<item_id:long,similarity:double,start:int,end:int>>"


def _shingle_hashes(ids: np.ndarray) -> np.ndarray:
    """A 64-bit hash per run of ``SHINGLE`` word ids."""
    n = max(len(ids) - SHINGLE + 1, 0)
    mixed = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        mixed = (mixed ^ ids[j : j + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, count: np.ndarray) -> np.ndarray:
    """SimHash of ``count`` shingles from each start."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    ones = sums[starts + count] - sums[starts]
    return np.packbits(2 * ones > count[:, None], axis=1, bitorder="little").view(np.uint64).reshape(-1)


class Benchmark:
    """The items and their index."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.numbers: dict[str, int] = {}
        words = [(item_id, _words(text.lower())) for item_id, text in items]
        # An item shorter than a shingle is one shingle of its own length: similar only where all its words stand.
        self.short: dict[int, dict[tuple, list]] = {}
        for item_id, own in words:
            if 0 < len(own) < SHINGLE:
                self.short.setdefault(len(own), {}).setdefault(tuple(own), []).append(item_id)
        words = [(item_id, w) for item_id, w in words if len(w) >= SHINGLE]
        self.ids = [item_id for item_id, _ in words]
        coded = [np.array([self.numbers.setdefault(x, len(self.numbers) + 1) for x in w], np.int64) for _, w in words]
        self.sizes = np.array([len(c) for c in coded], np.int64)
        self.shingles = [Counter(zip(*(c[j:].tolist() for j in range(SHINGLE)))) for c in coded]
        hashes = [_shingle_hashes(c) for c in coded]
        self.known = np.unique(np.concatenate([*hashes, np.empty(0, np.uint64)]))
        prints = [_fingerprints(h, np.array([0]), np.array([len(h)]))[0] for h in hashes]
        self.prints = np.array(prints, np.uint64)
        cuts = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = []
        for first, end in zip(cuts, cuts[1:]):
            keys = self._keys(self.prints, self.sizes, first, end)
            order = np.argsort(keys, kind="stable")
            self.blocks.append((first, end, keys[order], order))

    @staticmethod
    def _keys(prints: np.ndarray, sizes: np.ndarray, first: int, end: int) -> np.ndarray:
        """The block's bits together with the length in words."""
        return sizes << 8 | (prints >> np.uint64(first) & np.uint64((1 << int(end - first)) - 1)).astype(np.int64)

    def near(self, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of windows and items of equal length whose fingerprints are within the radius."""
        pairs = [np.empty(0, np.int64)]
        for first, end, keys, order in self.blocks:
            wanted = self._keys(prints, sizes, first, end)
            lo, hi = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            count = hi - lo
            window = np.repeat(np.arange(len(prints)), count)
            item = order[np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(lo, count)]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.ids) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.ids), 1))

    def leaks(self, text: str | None) -> list[tuple]:
        """(item, similarity, first word, end word) of the most similar window for each item found in a text."""
        words = _words(text.lower()) if text else []
        found = self._short_leaks(words)
        if len(words) < SHINGLE or not self.ids:
            return found
        best: dict[int, tuple] = {}
        overlap = int(self.sizes.max())
        for lo in range(0, len(words), _BLOCK):
            self._search(words[max(lo - overlap, 0) : lo + _BLOCK], max(lo - overlap, 0), len(words), best)
        return found + [(self.ids[i], s, start, end) for i, (s, start, end) in sorted(best.items())]

    def _short_leaks(self, words: list[str]) -> list[tuple]:
        found = []
        for size, items in self.short.items():
            first: dict[tuple, int] = {}
            for start, own in enumerate(zip(*(words[j:] for j in range(size)))):
                if own in items:
                    first.setdefault(own, start)
            found += [(item_id, 1.0, start, start + size) for own, start in first.items() for item_id in items[own]]
        return found

    def _search(self, words: list[str], offset: int, total: int, best: dict[int, tuple]) -> None:
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        known = np.convolve(ids > 0, np.ones(SHINGLE, int), "valid") == SHINGLE if len(ids) >= SHINGLE else np.empty(0, bool)
        if not known.any():
            return
        hashes = _shingle_hashes(ids)
        at = known.nonzero()[0]
        place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        at = at[self.known[place] == hashes[at]]
        if not len(at):
            return
        # Unknown words get numbers of their own, and so does the room before and after a text that an item could overhang.
        fresh: dict[str, int] = {}
        unknown = (ids == 0).nonzero()[0]
        ids[unknown] = [len(self.numbers) + 1 + fresh.setdefault(words[i], len(fresh)) for i in unknown]
        room = int(self.sizes.max())
        outside = -1 - np.arange(2 * room)
        ids = np.concatenate([outside[:room], ids, outside[room:]])
        hits = np.zeros(len(ids) + 1, np.int64)
        hits[at + room + 1] = 1
        hits = np.cumsum(hits)
        starts, sizes = [], []
        for size in np.unique(self.sizes):
            count = size - SHINGLE + 1
            held = hits[count:] - hits[:-count]
            found = (held[: len(ids) - size + 1] >= np.ceil(SIMILARITY * count - 1e-9)).nonzero()[0]
            starts.append(found)
            sizes.append(np.full(len(found), size))
        starts, sizes = np.concatenate(starts), np.concatenate(sizes)
        if not len(starts):
            return
        # A window that overhangs the text is summed up by the shingles that lie inside.
        inside = np.clip([starts, starts + sizes - SHINGLE + 1], room, len(ids) - room - SHINGLE + 1)
        prints = _fingerprints(_shingle_hashes(ids), inside[0], inside[1] - inside[0])
        for window, item in zip(*self.near(prints, sizes)):
            first, end = max(starts[window], room), min(starts[window] + sizes[window], len(ids) - room)
            own = ids[first:end].tolist()
            shingles = Counter(zip(*(own[j:] for j in range(SHINGLE))))
            shared = (shingles & self.shingles[item]).total()
            similarity = shared / max(shingles.total() + self.shingles[item].total() - shared, 1)
            begin = int(first) - room + offset
            if similarity >= SIMILARITY and (similarity, -begin) > (best[item][0], -best[item][1]) if item in best else similarity >= SIMILARITY:
                best[item] = (float(similarity), begin, begin + len(own))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The benchmark in parts of about ``ITEMS`` items, so that what is sent to the executors stays bounded."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = -(-items.count() // ITEMS)
    for part in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield [tuple(row) for row in own.collect()]


def _held(text_col: str, index: Broadcast) -> Column:
    @F.arrow_udf(_LEAK)
    def held(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("item_id", "similarity", "start", "end")
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[dict(zip(names, leak)) for leak in index.value.leaks(text.as_py())] for text in texts], kind)

    return held(F.col(text_col))


def leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> Column:
    """Column with the benchmark items that each text holds.

    An array of (item_id, similarity, start, end), the window in words; empty where
    there is none. Null and empty texts hold nothing. Items under five words are
    found where all their words stand together; items without words never are.
    Repeated items are each found. Texts are searched whole.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    return F.concat(F.array().cast(_LEAK), *(_held(text_col, broadcast(Benchmark(items))) for items in _blocks(benchmark)))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item it holds, with the most similar window."""
    docs, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return docs.select("doc_id", F.inline(leaks(docs, benchmark)))
