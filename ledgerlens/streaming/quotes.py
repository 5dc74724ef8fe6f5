"""Clean quotes, yearly prices and the latest close maintained as fetches land.

Every micro-batch of fetched rows is merged into a quote store partitioned by
calendar year that keeps the latest fetch per ticker and day; a correction
of an old day rewrites only that year. The touched years' yearly prices are
then recomputed from the merged store, together with the last clean day of
each ticker-year, from which the latest close per ticker follows. A fetch with
a NaN close removes its day, so an earlier day can become the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.operators import prices
from ledgerlens.sources import schemas
from ledgerlens.streaming.tables import bucket_of, merge_partitions, read_current, replace_partitions

_FIELDS = ("ABERTURA", "MAXIMA", "MINIMA", "FECHAMENTO", "FECHAMENTO_AJUSTADO", "VOLUME")
STORE_COLUMNS = ("TICKER", "DATA", "ANO", "BUCKET", "fetched_at") + _FIELDS
# Ticker buckets per calendar year of the quote store.
BUCKETS = 16
PARTITIONS = ("ANO", "BUCKET")
# Yearly prices with the last clean day of each ticker-year, from which the latest close follows.
YEAR_ROWS = (
    "TICKER string, ANO int, BUCKET int, PRECO_FIM_ANO double, PRECO_MEDIO_ANO double, VOLUME_MEDIO double, "
    "LAST_DATA date, LAST_CLOSE double"
)


def _names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def latest_fetch(rows: DataFrame) -> DataFrame:
    """The latest fetch per (ticker, day), NaN closes kept."""
    w = Window.partitionBy("TICKER", "DATA").orderBy(F.col("fetched_at").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*STORE_COLUMNS)


def _raw_to_store(batch: DataFrame) -> DataFrame:
    """Fetched rows in the store's columns; the merge picks the latest fetch among them and the stored ones at once."""
    keyed = batch.select(
        F.regexp_replace("SYMBOL", r"\.SA$", "").alias("TICKER"),
        F.to_date("DATA").alias("DATA"),
        "fetched_at",
        *_FIELDS,
    ).withColumns({"ANO": F.year("DATA"), "BUCKET": bucket_of("TICKER", BUCKETS)})
    return keyed.select(*STORE_COLUMNS)


def _as_raw(store_rows: DataFrame) -> DataFrame:
    """Store rows in the shape the batch cleaner reads."""
    return store_rows.select(
        F.concat(F.col("TICKER"), F.lit(".SA")).alias("SYMBOL"),
        F.date_format("DATA", "yyyy-MM-dd").alias("DATA"),
        *_FIELDS,
        "fetched_at",
    )


def merge_quote_batch(batch: DataFrame, store_path: str, years_path: str) -> None:
    """Merge one batch of fetched rows and rebuild the touched partitions of the yearly table.

    Both tables share their partitions, so a batch that stops between the two
    is made good when it is replayed.
    """
    merged = merge_partitions(_raw_to_store(batch), store_path, PARTITIONS, latest_fetch)
    clean = prices.quote_ingest(_as_raw(merged))
    per_year = prices.yearly_prices(clean, last_quote=True).withColumn("BUCKET", bucket_of("TICKER", BUCKETS))
    replace_partitions(per_year.select(*_names(YEAR_ROWS)), merged, years_path, PARTITIONS)


def start_quote_stream(
    spark: SparkSession,
    landing_path: str,
    tables_path: str,
    checkpoint_path: str,
    files_per_batch: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing_path``; tables go under ``tables_path``."""
    source = (
        spark.readStream.schema(schemas.QUOTE_ROWS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_path)
    )
    store, years = f"{tables_path}/store", f"{tables_path}/yearly"
    writer = (
        source.writeStream.foreachBatch(lambda df, _batch_id: merge_quote_batch(df, store, years))
        .option("checkpointLocation", checkpoint_path)
        .queryName("quote_tables")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _yearly(spark: SparkSession, tables_path: str) -> DataFrame:
    return read_current(spark, f"{tables_path}/yearly", StructType.fromDDL(YEAR_ROWS), PARTITIONS)


def read_latest_close(spark: SparkSession, tables_path: str) -> DataFrame:
    """Latest close per ticker as maintained by the stream."""
    return _yearly(spark, tables_path).groupBy("TICKER").agg(
        F.max("LAST_DATA").alias("DATA_COTACAO"), F.max_by("LAST_CLOSE", "LAST_DATA").alias("PRECO_ATUAL")
    )


def read_yearly_prices(spark: SparkSession, tables_path: str) -> DataFrame:
    """Yearly prices per ticker as maintained by the stream."""
    return _yearly(spark, tables_path).select("TICKER", "ANO", "PRECO_FIM_ANO", "PRECO_MEDIO_ANO", "VOLUME_MEDIO")
