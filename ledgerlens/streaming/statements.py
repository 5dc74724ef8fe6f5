"""Account facts maintained as statement members land.

Landing files hold statement lines with their member's name and landing time.
Each micro-batch is typed, ranked within the batch and merged into a facts
table partitioned by fiscal year; a late restatement only rewrites its year.
The stored rows keep their ranking columns so a later line can displace an
earlier winner, and a lower-ranked late line changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.functions import rules
from ledgerlens.operators import filings
from ledgerlens.sources import schemas
from ledgerlens.streaming.tables import bucket_of, merge_partitions, read_current

# A landed line together with its member's name and landing time.
LANDED_LINE = schemas.STATEMENT_LINES + ", member string, landed_at timestamp"
# The winning lines with what ranked them, so that a later line can displace them.
RANKED_ROWS = (
    "CNPJ_CIA string, ANO int, DOC_TYPE string, CD_CONTA string, DS_CONTA string, VL_CONTA double, "
    "SCOPE string, METHOD_RANK int, VERSION int, line_id long, BUCKET int"
)
RANKED_COLUMNS = tuple(field.split()[0] for field in RANKED_ROWS.split(","))
PARTITIONS = ("ANO", "BUCKET")
# Company buckets per fiscal year of the stored facts.
BUCKETS = 16


def _typed(batch: DataFrame, requested) -> DataFrame:
    files = batch.select("file_id", "member").dropDuplicates(["file_id"])
    lines = batch.drop("member", "landed_at")
    return filings.typed_lines(lines, files, requested)


def merge_statement_batch(batch: DataFrame, facts_path: str, requested=rules.REQUESTED_DOCS) -> None:
    """Merge one batch of landed lines into the ranked facts table."""
    winners = (
        filings.filing_winners(_typed(batch, requested))
        .withColumn("BUCKET", bucket_of("CNPJ_CIA", BUCKETS))
        .select(*RANKED_COLUMNS)
    )
    merge_partitions(
        winners, facts_path, PARTITIONS, lambda df: filings.filing_winners(df).select(*RANKED_COLUMNS)
    )


def start_statement_stream(
    spark: SparkSession,
    landing_path: str,
    facts_path: str,
    checkpoint_path: str,
    files_per_batch: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing_path`` into the facts table at ``facts_path``."""
    source = (
        spark.readStream.schema(LANDED_LINE).option("maxFilesPerTrigger", files_per_batch).parquet(landing_path)
    )
    writer = (
        source.writeStream.foreachBatch(lambda df, _batch_id: merge_statement_batch(df, facts_path))
        .option("checkpointLocation", checkpoint_path)
        .queryName("statement_facts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The facts maintained by the stream, in the ingest's columns."""
    cols = [f.strip().split(" ")[0] for f in schemas.FACTS.split(",")]
    return read_current(spark, facts_path, StructType.fromDDL(RANKED_ROWS), PARTITIONS).select(*cols)
