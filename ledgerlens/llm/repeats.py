"""Runs of periodic repetition in texts, such as a phrase that a page repeats over and over.

A run is a stretch of words that repeats with a smallest period and can't be
extended on either side. Every run longer than four periods crosses at least
three neighbouring points of the grid 0, q, 2q, ... of its period q, so it shows
where the text equals itself shifted by q from one grid point to past the next.
How far two places agree is answered by a difference cover: only suffixes at
cover-sampled positions are sorted, any two places reach a pair of sampled ones
after comparing fewer than ``PERIOD`` words, and the rest is the least common
prefix between two sorted suffixes, read from a sparse table. The grids of all
periods have n log n points together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD, COVER = 7, (1, 2, 4)  # every difference modulo 7 is one between two numbers of the cover
TIMES, LEAST = 4, 6  # a run has at least so many periods and words
_WORDS = 1 << 17  # that are searched together

# For two residues, the steps to the first place where both positions are sampled.
_STEPS = np.array(
    [[next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER) for j in range(PERIOD)] for i in range(PERIOD)]
)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class CommonPrefixes:
    """How many words two places of a sequence have in common, for many pairs at once.

    The sequence must end in ``PERIOD`` numbers that occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words, n = words, len(words)
        at = np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER) & (np.arange(n) <= n - PERIOD))
        order = np.lexsort([words[at + k] for k in range(PERIOD - 1, -1, -1)])
        differs = np.zeros(len(at), bool)
        for k in range(PERIOD):
            column = words[at[order] + k]
            differs[1:] |= column[1:] != column[:-1]
        rank = np.full(n + 1, -1)
        rank[at[order]] = np.cumsum(differs)
        # ranks[k] orders the sampled suffixes by their first PERIOD * 2**k words.
        ranks, length = [rank], PERIOD
        while rank.max(initial=0) < len(at) - 1:
            second = rank[np.minimum(at + length, n)]
            order = np.lexsort([second, rank[at]])
            first, then = rank[at[order]], second[order]
            new = np.full(n + 1, -1)
            new[at[order]] = np.cumsum(np.append(False, (first[1:] != first[:-1]) | (then[1:] != then[:-1])))
            ranks.append(rank := new)
            length *= 2
        self.place = rank
        self.table = [self._neighbours(at[order], ranks)]
        while (half := 1 << len(self.table) - 1) * 2 <= len(self.table[0]):
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _neighbours(self, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sorted suffix and the one after it."""
        a, b = order[:-1].copy(), order[1:].copy()
        n = len(self.words)
        for k in range(len(ranks) - 1, -1, -1):
            same = ranks[k][np.minimum(a, n)] == ranks[k][np.minimum(b, n)]
            a, b = a + same * (PERIOD << k), b + same * (PERIOD << k)
        return a + self._few(a, b) - order[:-1]

    def _few(self, a: np.ndarray, b: np.ndarray, steps: np.ndarray | int = PERIOD) -> np.ndarray:
        """Common words from two places on, at most ``steps``."""
        same, alive = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        last = len(self.words) - 1
        for k in range(PERIOD):
            alive &= (self.words[np.minimum(a + k, last)] == self.words[np.minimum(b + k, last)]) & (k < steps)
            same += alive
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from the places ``a`` and ``b`` on; they must differ."""
        steps = _STEPS[a % PERIOD, b % PERIOD]
        found = self._few(a, b, steps)
        rest = np.flatnonzero(found == steps)
        one, two = self.place[a[rest] + steps[rest]], self.place[b[rest] + steps[rest]]
        inside = (one >= 0) & (two >= 0)
        rest, low, high = rest[inside], np.minimum(one, two)[inside], np.maximum(one, two)[inside]
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            own = level == k
            least = np.minimum(self.table[k][low[own]], self.table[k][high[own] - (1 << int(k))])
            found[rest[own]] += least
        return found


def find_runs(words: np.ndarray, longest: int, times: int = TIMES, least: int = LEAST) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period.

    ``words`` are numbers that stand for words; a sequence of texts is searched at
    once if each ends in a number of its own. ``longest`` is the longest text.
    ``times`` must be at least 2.
    """
    points, periods = [], []
    for q in range(1, longest // times + 1):
        grid = words[::q]
        same = grid[1:] == grid[:-1]
        for _ in range(times - 2):  # the grid points inside a run all equal the next one
            same = same[1:] & same[:-1]
        found = np.flatnonzero(same) * q
        points.append(found)
        periods.append(np.full(len(found), q))
    if not sum(map(len, points)):
        return np.empty((0, 3), np.int64)
    at, q = np.concatenate(points), np.concatenate(periods)
    padded = np.append(words, words.max() + 1 + np.arange(PERIOD))
    ahead = CommonPrefixes(padded)(at, at + q)
    long = ahead > (times - 2) * q
    at, q, ahead = at[long], q[long], ahead[long]
    first = np.ones(len(at), bool)  # grid point of its stretch
    first[1:] = (q[1:] != q[:-1]) | (at[1:] + ahead[1:] != at[:-1] + ahead[:-1])
    runs = {}
    for i, p, same in zip(at[first].tolist(), q[first].tolist(), ahead[first].tolist()):
        # The run begins less than a period before its first grid point.
        low = max(i - p, 0)
        differs = np.flatnonzero(words[low:i] != words[low + p : i + p])
        start = low + int(differs[-1]) + 1 if len(differs) else low
        length = i + same + p - start
        if length >= max(least, times * p):
            runs.setdefault((start, length), p)  # smaller periods come first
    found = [(start, length, p) for (start, length), p in runs.items()]
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts, each closed by a number of its own, and where each text starts."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    out = np.empty(ends[-1], np.int64)
    for words, end in zip(texts, ends):
        out[end - 1 - len(words) : end - 1] = [numbers.setdefault(word, len(numbers)) for word in words]
    out[ends - 1] = len(numbers) + np.arange(len(texts))
    return out, ends - sizes


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text and its words without the repetitions."""
    words, starts = _numbered(texts)
    runs = find_runs(words, max(map(len, texts)))
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    for own, start, low, high in zip(texts, starts, cuts, cuts[1:]):
        mine = runs[low:high] - (start, 0, 0)
        if len(mine):
            gone = np.zeros(len(own) + 1, np.int64)
            np.add.at(gone, mine[:, 0] + mine[:, 2], 1)
            np.add.at(gone, mine[:, 0] + mine[:, 1], -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
        yield mine, b" ".join(own)


def repetitions(text_col: str = "text") -> Column:
    """Column of (n_words, runs, collapsed) of a text.

    ``runs`` is an array of (start, length, period) in words, by start, then period.
    ``collapsed`` is the text's words joined by single spaces, without those that a
    run only repeats. Words are separated by ASCII white space. Null and empty
    texts have no words, no runs and an empty ``collapsed``. Rows are independent.
    """

    @F.arrow_udf("struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, runs, collapsed, texts, held = [], [], [], [], 0
            for i, text in enumerate(batch):
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= _WORDS or i == len(batch) - 1:
                    for own, (found, kept) in zip(texts, _searched(texts)):
                        sizes.append(len(own))
                        runs.append(found)
                        collapsed.append(kept)
                    texts, held = [], 0
            flat = np.concatenate([np.empty((0, 3), np.int64), *runs])
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(_RUN)))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"]
            )

    return searched(F.col(text_col).cast("binary"))


def find_repetitions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``; columns already named so are replaced."""
    found = docs.withColumn("_found", repetitions(text_col))
    return found.withColumns({name: F.col("_found")[name] for name in ("n_words", "runs", "collapsed")}).drop("_found")


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, by ``doc_id``."""
    found = find_repetitions(docs.select("doc_id", "text"))
    by_length = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short")))
    line = lambda r: F.concat(F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n"))
    top = F.col("_longest")
    return found.withColumn("_longest", F.array_max(by_length)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-top["before"]).alias("start"),
        top["length"].alias("length"),
        (-top["short"]).alias("period"),
        F.floor(1000 * top["length"] / -top["short"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
