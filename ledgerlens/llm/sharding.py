"""Sharding along a Hilbert curve, so that files can be skipped on several columns.

Each column is quantised into 2**bits steps of about equal row counts, the steps
are the coordinates of a point, and rows are ordered by where a Hilbert curve
meets their point. Runs of that order become shards of equal row counts. Near
points lie near each other on the curve, so every file spans a small range of
each column and a filter on any of them skips most files.

Positions come from one sort of short keys. Full rows then find their run by a
binary search among the runs' first keys and are moved once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources.storage import new_location, shared_dir

BITS = 5
RUNS, RUN_ROWS = 8, 50_000  # a shard is written as so many runs at least, and none has more rows
SAMPLE_ERROR = 1000  # quantile steps are right to one in so many rows


def _is_text(docs: DataFrame, column: str) -> bool:
    return dict(docs.dtypes)[column] == "string"


def _ordinal(docs: DataFrame, column: str) -> Column:
    """What a column is ordered by: strings by their whole value, other types as doubles."""
    return F.col(column) if _is_text(docs, column) else F.col(column).cast("double")


def _text_steps(docs: DataFrame, column: str, bits: int) -> list[str]:
    """Upper ends of all but the last step of a string column, by the running row count over its distinct values."""
    shared_dir(docs.sparkSession)
    values = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ordered = values.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ordered.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # one row per partition
    total, offsets = 0, []
    for p in parts:
        offsets.append((p["part"], total))
        total += p["n"]
    if not total:
        return []
    before = F.broadcast(docs.sparkSession.createDataFrame(offsets, "part int, before long"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    step = lambda rows: F.floor(rows * (1 << bits) / total)
    reached = ordered.join(before, "part").withColumn("upto", upto).select("value", step(F.col("upto") - F.col("n")).alias("first"), step(F.col("upto")).alias("end"))
    ends = reached.where("end > first").orderBy("first").collect()  # at most a row per step
    return [row["value"] for row in ends for _ in range(row["first"], row["end"])][:-1]


def _steps(docs: DataFrame, columns: list[str], bits: int) -> list[list]:
    """Upper ends of all but the last step of each column; repeated where one value fills several steps."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [c for c in columns if not _is_text(docs, c)]
    found = docs.agg(F.lit(0), *(F.percentile_approx(_ordinal(docs, c), shares, SAMPLE_ERROR) for c in numbers)).first() if numbers else [0]
    ends = dict(zip(numbers, found[1:]))
    return [_text_steps(docs, c, bits) if _is_text(docs, c) else list(ends[c] or []) for c in columns]


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Distance along the Hilbert curve of a point with coordinates below 2**bits."""
    n = len(coordinates)
    start = F.array(*(c.cast("long") for c in coordinates))
    # Undo the curve's rotations from the coarsest bit to the second finest, one coordinate at a time.
    turns = F.array(*(F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)))

    def turn(x: Column, t: Column) -> Column:
        first, own, low = x[0], x[t["i"]], t["q"] - 1
        flip = own.bitwiseAND(t["q"]) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, j: F.when(j == 0, F.when(flip, v.bitwiseXOR(low)).otherwise(v.bitwiseXOR(swap))).when((j == t["i"]) & ~flip, v.bitwiseXOR(swap)).otherwise(v),
        )

    def gray(x: Column) -> Column:
        """Each coordinate's parity with all before it, then the last one's bits carried down into all."""
        sums = F.transform(x, lambda _, j: F.aggregate(F.slice(x, 1, j + 1), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)))
        masks = F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)))
        carry = F.aggregate(masks, F.lit(0).cast("long"), lambda a, q: F.when(sums[n - 1].bitwiseAND(q) != 0, a.bitwiseXOR(q - 1)).otherwise(a))
        return F.transform(sums, lambda v: v.bitwiseXOR(carry))

    places = F.array(*(F.struct(F.lit(b).alias("b"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)))

    def interleave(x: Column) -> Column:
        return F.aggregate(places, F.lit(0).cast("long"), lambda a, p: a * 2 + x[p["i"]].bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), p["b"])).cast("boolean").cast("long"))

    turned = F.aggregate(turns, start, turn)
    # Bound to names through one-element arrays, so that each step is computed once a row.
    return F.transform(F.transform(F.array(turned), gray), interleave)[0]


def _key(docs: DataFrame, columns: list[str], bits: int, id_col: str, text_col: str) -> Column:
    """Sort key: curve index, then equal texts together, then the id."""
    steps = _steps(docs, columns, bits)

    def step(column: str, ends: list) -> Column:
        below = lambda end: F.coalesce(end < _ordinal(docs, column), F.lit(False))
        return F.size(F.filter(F.array(*map(F.lit, ends)), below)) if ends else F.lit(0)

    index = hilbert_index([step(c, ends) for c, ends in zip(columns, steps)], bits)
    return F.struct(index.alias("h"), F.xxhash64(text_col).alias("t"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"))


def _run_starts(keys: DataFrame, shards: int) -> tuple[int, list]:
    """Number of equal runs a shard is cut into, and the first key of every run after the very first."""
    shared_dir(keys.sparkSession)
    ordered = (
        keys.repartitionByRange("key").sortWithinPartitions("key")
        .select("key", F.monotonically_increasing_id().alias("at"))
        .select("key", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("at"))
        .checkpoint()
    )
    parts = ordered.groupBy("part").count().orderBy("part").collect()  # one row per partition
    total, before, offsets = sum(p["count"] for p in parts), 0, []
    each = max(RUNS, -(-total // (shards * RUN_ROWS)))
    runs = shards * each
    for p in parts:
        # Positions here that begin a run: run r begins at ceil(r * total / runs).
        first, last = -(-before * runs // total), -(-(before + p["count"]) * runs // total)
        offsets += [(p["part"], -(-r * total // runs) - before, r) for r in range(max(first, 1), min(last, runs)) if before <= -(-r * total // runs) < before + p["count"]]
        before += p["count"]
    if not offsets:
        return each, []
    wanted = keys.sparkSession.createDataFrame(offsets, "part long, at long, run int")  # at most ``runs`` rows
    return each, [row["key"] for row in ordered.join(F.broadcast(wanted), ["part", "at"]).select("key").orderBy("key").collect()]


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, columns: tuple[str, ...] = ("lang", "source", "n_chars"), id_col: str = "doc_id", text_col: str = "text", bits: int = BITS
) -> StructType:
    """Writes ``docs`` as ``shards`` folders of Parquet files whose row counts differ by one at most.

    Adds ``shard`` (0 to ``shards`` - 1, the folder) and ``slot``, the row's gapless
    position in its shard along the curve. Nulls come first in their column. Rows
    that repeat an id and text share a run, so counts may then differ by their
    number. An empty table writes no shard. Columns of ``docs`` that are already
    named ``shard`` or ``slot`` are replaced. Returns the stored columns.
    """
    keyed = docs.withColumn("_key", _key(docs, list(columns), bits, id_col, text_col))
    each, starts = _run_starts(keyed.select(F.col("_key").alias("key")), shards)
    run = F.lit(0)
    if starts:
        literal = F.from_json(F.lit(json.dumps([s.asDict() for s in starts])), "array<struct<h:long,t:long,id:long>>")
        halvings = F.array(*(F.lit(1 << b) for b in range(len(starts).bit_length() - 1, -1, -1)))
        # Number of starts at or below the key: each halving takes its step if the start there is not above the key.
        run = F.aggregate(halvings, F.lit(0), lambda at, step: F.when(F.get(literal, at + step - 1) <= F.col("_key"), at + step).otherwise(at))
    placed = keyed.withColumn("_run", run)
    in_run = placed.repartition("_run").withColumn("slot", F.row_number().over(Window.partitionBy("_run").orderBy("_key")) - 1)
    stored = in_run.withColumn("shard", F.floor(F.col("_run") / each).cast("int")).drop("_key")
    stored.write.partitionBy("shard").parquet(path)
    return stored.schema


def read_shards(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The rows of written shards, with ``slot`` counted through each shard.

    The ``schema`` that ``write_shards`` returned is needed where no shard may
    have been written.
    """
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    sizes = rows.groupBy("shard", "_run").count()  # a row per run
    before = sizes.withColumn("_before", F.coalesce(F.sum("count").over(Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return rows.join(F.broadcast(before.drop("count")), ["shard", "_run"]).withColumn("slot", F.col("slot") + F.col("_before")).drop("_run", "_before")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as 16 shards of equal row counts and reads their layout back."""
    path = new_location(spark, "shards")
    schema = write_shards(spark.read.parquet(f"{root}/documents.parquet"), path)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return read_shards(spark, path, schema).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
