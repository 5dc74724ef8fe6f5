"""Token totals by source, language and tokenizer, kept current by signed changes.

A change adds what is new and subtracts what is gone: an insert is one positive
row, a delete one negative, a revised count both. Each batch is summed by group
and stored as its own small table; totals are the sum over batches, so no earlier
count is ever rewritten.

A batch counts once its line is in the commit table, which is written last. A
batch that was stopped earlier leaves sums that nothing refers to and is simply
run again; one that was committed is skipped when it is sent again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "tokenizer")
_COMMIT = "batch_id string, attempt string, committed_at timestamp"


def token_count(text_col: str, vocabulary: Broadcast) -> Column:
    """Number of tokens of a whole text; a null text has none."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        pairs = vocabulary.value
        encoding = tiktoken.Encoding("own", pat_str=pairs.pattern, mergeable_ranks=pairs.ranks, special_tokens={})
        for texts in batches:
            yield pa.array([len(encoding.encode_ordinary(text.as_py() or "")) for text in texts], pa.int64())

    return count(F.col(text_col))


def counted(docs: DataFrame, vocabularies: dict[str, Broadcast]) -> DataFrame:
    """One row per document and tokenizer: ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``tokens``."""
    counts = F.array(*(F.struct(F.lit(name).alias("tokenizer"), token_count("text", v).alias("tokens")) for name, v in vocabularies.items()))
    return docs.select("doc_id", "source", "lang", F.inline(counts))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that turn the counts ``before`` into those ``after``; None stands for no documents."""
    signed = [
        rows.select(*GROUP, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).cast("long").alias("tokens"))
        for rows, sign in ((before, -1), (after, 1))
        if rows is not None
    ]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def _commits(spark: SparkSession, path: str) -> DataFrame:
    spark.createDataFrame([], _COMMIT).write.mode("ignore").parquet(f"{path}/commits")
    return spark.read.schema(_COMMIT).parquet(f"{path}/commits")


def commit(path: str, batch_id: str, signed: DataFrame) -> bool:
    """Adds a batch of signed rows to the totals at ``path``; False if it was committed before.

    Null sources and languages are groups of their own; null counts add nothing.
    """
    spark = signed.sparkSession
    if not _commits(spark, path).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    sums = signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    sums.coalesce(1).write.parquet(f"{path}/sums/attempt={attempt}")  # a row per group
    line = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
    line.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens per group over all committed batches; groups that came to nothing are left out.

    Should two runs have committed one batch at the same time, the first counts.
    """
    first = _commits(spark, path).groupBy("batch_id").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
    sums = spark.read.schema("source string, lang string, tokenizer string, documents long, tokens long, attempt string").parquet(f"{path}/sums")
    return (
        sums.join(first, "attempt", "left_semi").groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 OR tokens <> 0")
    )
