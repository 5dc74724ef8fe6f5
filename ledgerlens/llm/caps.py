"""Near-duplicate vectors by spherical-cap filters from random product codes.

A filter is a direction; it holds the vectors whose cosine with it exceeds a
level. The directions of one code are all concatenations of a codeword from
each of several random codebooks, so a vector's filters are listed from a few
small tables of block products, without going through all directions. Codes
grow with the number of vectors, so that a filter holds about as many of them in
a large table as in a small one.

Every vector is stored at one filter, its nearest direction, in the first code
that has one near enough, and looked for at all filters where a partner could
be stored. Codes are drawn independently, so a vector that one code covers
badly is covered by the next. A pair at the linking cosine is missed with a
chance of about 3 in 100,000, closer pairs far less, whatever the data: the
chance comes from the random codes alone.

Each pair is counted where its earlier-covered vector is stored, so links are
summed without listing pairs. Equal vectors are reduced to one weighted row
first, filters that hold many vectors are split into blocks, and what leaves a
block is one count and one edge per vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.sources.storage import shared_dir

CODEWORDS = 32  # least number in a codebook; two codebooks of 32 give 1,024 directions a code
HELD = 100  # vectors for each direction of a code, beyond which codebooks grow; fewer would move more rows than they spare comparisons
CODES = 40  # a vector is left out by all of them with a chance of 2 ** -40
SPREADS = 4.0  # standard deviations of a partner's cosine with that direction that are searched
SLICES = 4  # the vectors looked for at one filter are dealt to so many tasks
BLOCK = 2000  # vectors stored at one filter beyond which it is split
_PAIRS = 50_000  # compared at once inside a task


def codewords(vectors: int, dims: int) -> int:
    """Size of a codebook for so many vectors, a power of two.

    In few dimensions more directions would lie close together, and each vector
    would be looked for at many of them; there the size stays bounded.
    """
    wanted = max(CODEWORDS, int(np.sqrt(vectors / HELD)))
    return min(1 << (wanted - 1).bit_length(), max(CODEWORDS, 1 << min(dims // 7, 12)))


@lru_cache(maxsize=64)
def _codebooks(code: int, dims: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two codebooks over randomly rotated halves of the space, and the rotation."""
    rng = np.random.default_rng(code)
    rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    books = rng.normal(size=(size, dims))
    half = dims // 2
    for part in (books[:, :half], books[:, half:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-12) * np.sqrt(2)
    return books, rotation


def _products(unit: np.ndarray, code: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Products of each vector with the codewords of both books; a direction's cosine is the sum of two."""
    books, rotation = _codebooks(code, unit.shape[1], size)
    turned, half = unit @ rotation, unit.shape[1] // 2
    return turned[:, :half] @ books[:, :half].T, turned[:, half:] @ books[:, half:].T


def _exceeding(first: np.ndarray, second: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and direction of every sum of two products that reaches ``least``.

    The second products of each row are sorted once. A binary search per first
    product then tells how many of them suffice, so the work follows the number
    of directions found and not that of all directions.
    """
    size = first.shape[1]
    order = np.argsort(-second, axis=1)
    falling = -np.take_along_axis(second, order, axis=1) + 4.0 * np.arange(len(second))[:, None]  # rows don't overlap
    row, i = (first >= least - second.max(1, keepdims=True)).nonzero()
    enough = np.searchsorted(falling.ravel(), first[row, i] - least + 4.0 * row, "right") - row * size
    enough = np.clip(enough, 0, size)
    at = np.arange(enough.sum()) - np.repeat(np.cumsum(enough) - enough, enough)
    row, i = np.repeat(row, enough), np.repeat(i, enough)
    return row, i * size + order[row, at]


def _level(dims: int, size: int) -> float:
    """Cosine with the nearest direction that half of all vectors reach: twice the median greatest product of a book."""
    greatest = NormalDist().inv_cdf(0.5 ** (1 / size))
    return min(2 * greatest / np.sqrt(2 * dims), 0.9)


def assign(unit: np.ndarray, cosine: float, size: int = CODEWORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code and filter where each unit vector is stored; row numbers and filters where it is looked for."""
    dims = unit.shape[1]
    level = _level(dims, size)
    slack = SPREADS * np.sqrt((1 - cosine**2) * (1 - level**2) / dims)
    code_of, home = np.full(len(unit), CODES), np.zeros(len(unit), np.int64)
    rows, filters, left = [], [], np.arange(len(unit))
    for code in range(CODES):
        first, second = _products(unit[left], code, size)
        i, direction = _exceeding(first, second, cosine * level - slack)
        rows.append(left[i])
        filters.append(code << 32 | direction)
        best = first.argmax(1) * size + second.argmax(1)
        stored = first.max(1) + second.max(1) >= level if code < CODES - 1 else np.ones(len(left), bool)
        code_of[left[stored]], home[left[stored]] = code, code << 32 | best[stored]
        left = left[~stored]
        if not len(left):
            break
    return code_of, home, np.concatenate(rows), np.concatenate(filters)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors and a digest that equal vectors share; both null where the vector can't be linked."""
    from xxhash import xxh3_128_digest

    for batch in batches:
        keys, units = [], []
        for vector in batch["vector"]:
            values = np.asarray([] if vector is None else vector, np.float64) + 0.0
            linkable = bool(np.isfinite(values).all() and values.any())
            if len(values) == 1:
                values = np.sign(values)  # all others of its sign point the same way
            keys.append(xxh3_128_digest(values) if linkable else None)
            scaled = values / np.abs(values).max() if linkable else values
            units.append((scaled / np.linalg.norm(scaled)).tobytes() if linkable else None)
        yield batch[["vec_id", "label"]].assign(key=keys, unit=units)


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _by_dimension(batch: pd.DataFrame, rows: int = 500) -> Iterator[pd.DataFrame]:
    for _, own in batch.groupby(batch["unit"].map(len)):
        yield from (own.iloc[lo : lo + rows] for lo in range(0, len(own), rows))


def _stored(cosine: float, vectors: int):
    """Adds the code and the filter where each vector is stored."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _by_dimension(batch):
                unit = _matrix(part["unit"])
                code, home, _, _ = assign(unit, cosine, codewords(vectors, unit.shape[1]))
                yield part.assign(code=code, filter=home)

    return place


def _sought(cosine: float, vectors: int):
    """One row per vector and filter where it is looked for."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _by_dimension(batch):
                unit = _matrix(part["unit"])
                _, _, row, at = assign(unit, cosine, codewords(vectors, unit.shape[1]))
                yield part.iloc[row].assign(filter=at)

    return place


_CELL = ["label", "filter", "block", "slice"]


def _compare(cosine: float):
    """Compares the vectors looked for in a cell with those stored there.

    Rows come sorted by cell, stored ones first. Returns for each linked vector
    the links counted here and the smallest vector it is connected to.
    """

    def links(stored: pd.DataFrame, sought: pd.DataFrame, first: np.ndarray, count: np.ndarray) -> pd.DataFrame:
        q = np.repeat(np.arange(len(sought)), count)
        s = np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        a, b = _matrix(stored["unit"]), _matrix(sought["unit"])
        ids = np.concatenate([stored["vec_id"], sought["vec_id"]])
        near = (np.einsum("ij,ij->i", a[s], b[q]) >= cosine) & (ids[s] != ids[q + len(stored)])
        s, q = s[near], q[near]
        total = np.zeros(len(ids), np.int64)
        np.add.at(total, s, sought["copies"].to_numpy()[q])
        late = sought["code"].to_numpy()[q] > stored["code"].to_numpy()[s]  # it is stored where the other isn't looked for
        np.add.at(total, q[late] + len(stored), stored["copies"].to_numpy()[s[late]])
        q, root, before = q + len(stored), ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            least = np.minimum(root[s], root[q])
            np.minimum.at(root, s, least)
            np.minimum.at(root, q, least)
        told = np.unique(np.concatenate([s, q]))
        return pd.DataFrame({"vec_id": ids[told], "root": root[told], "links": total[told]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_cell = None
        for batch in batches:
            if open_cell is not None:
                batch = pd.concat([open_cell, batch], ignore_index=True)
            dims = batch["unit"].map(len)
            cell = (batch[_CELL].ne(batch[_CELL].shift()).any(axis=1) | dims.ne(dims.shift())).cumsum().to_numpy()
            held = batch["stored"].to_numpy(bool)
            for width in dims.unique():
                own = (dims == width).to_numpy()
                stored, sought = batch[own & held], batch[own & ~held]
                first = np.searchsorted(cell[own & held], cell[own & ~held])
                count = np.searchsorted(cell[own & held], cell[own & ~held], "right") - first
                sought, first, count = sought[count > 0], first[count > 0], count[count > 0]
                lo, ends = 0, np.cumsum(count)
                while lo < len(sought):
                    hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _PAIRS, "right")))
                    base, top = int(first[lo]), int((first[lo:hi] + count[lo:hi]).max())
                    yield links(stored.iloc[base:top], sought.iloc[lo:hi], first[lo:hi] - base, count[lo:hi])
                    lo = hi
            open_cell = batch[held & (cell == cell[-1])] if len(batch) else None

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links of every vector to others of its label with at least this cosine.

    Returns ``vec_id``, ``n_links`` (rows linked directly), ``component_id``
    (smallest id that links lead to) and ``kept`` (it is its own smallest). A
    vector that is null, has under two dimensions, is zero or holds null or
    non-finite values, or whose label is null, links with nothing; so do
    vectors of different lengths. Repeated rows count as vectors of their own.
    Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).mapInPandas(_keyed, "vec_id long, label string, key binary, unit binary").checkpoint()
    linkable = rows.where("key IS NOT NULL AND label IS NOT NULL AND vec_id IS NOT NULL")
    vectors_in_all = linkable.count()
    distinct = linkable.groupBy("label", "key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    schema = "label string, key binary, vec_id long, copies long, unit binary, code int, filter long"
    stored = distinct.mapInPandas(_stored(cosine, vectors_in_all), schema).checkpoint()
    sought = stored.mapInPandas(_sought(cosine, vectors_in_all), schema)

    crowded = stored.groupBy("label", "filter").count().where(F.col("count") > BLOCK)
    blocks = crowded.select("label", "filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).checkpoint()
    if blocks.isEmpty():
        stored_in, sought_in = stored.withColumn("block", F.lit(0)), sought.withColumn("block", F.lit(0))
    else:
        n = F.coalesce("blocks", F.lit(1))
        stored_in = stored.join(blocks, ["label", "filter"], "left").withColumn("block", F.pmod(F.xxhash64("vec_id"), n).cast("int"))
        sought_in = sought.join(blocks, ["label", "filter"], "left").withColumn("block", F.explode(F.sequence(F.lit(0), n - 1)))
    columns = [*_CELL, "stored", "vec_id", "copies", "code", "unit"]
    cells = (
        stored_in.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))).withColumn("stored", F.lit(True)).select(columns)
        .union(sought_in.withColumn("slice", F.pmod(F.hash("vec_id"), F.lit(SLICES))).withColumn("stored", F.lit(False)).select(columns))
        .repartition(*_CELL)
        .sortWithinPartitions(*_CELL, F.octet_length("unit"), F.desc("stored"))
    )
    found = cells.mapInPandas(_compare(cosine), "vec_id long, root long, links long").checkpoint()
    per_vector = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select("vec_id", "root"))

    classes = (
        stored.select("label", "key", "vec_id", "copies").join(per_vector, "vec_id", "left").join(linked, F.col("vec_id") == F.col("id"), "left")
        .select(
            "label", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
        )
    )
    return (
        rows.drop("unit").join(classes, ["label", "key"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings of equal label, at a cosine of 0.98 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), cosine=0.98)
