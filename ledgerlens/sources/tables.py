"""Access to the landed tables of one data folder.

Each table is one Parquet data set ``{root}/{name}.parquet`` read with its
declared schema; the readers are lazy, so filters and projections written later
reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landed:
    """The landed input tables of one data folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def statement_lines(self) -> DataFrame:
        return self.table("statement_lines")

    @property
    def statement_files(self) -> DataFrame:
        return self.table("statement_files")

    @property
    def dated_files(self) -> DataFrame:
        """Statement members with ``landed_at`` as stored: a clock time that no session time zone shifts."""
        schema = schemas.STATEMENT_FILES.replace("landed_at timestamp", "landed_at timestamp_ntz")
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/statement_files.parquet")

    @property
    def landed_archives(self) -> DataFrame:
        return self.table("landed_archives")

    @property
    def wide_quotes(self) -> DataFrame:
        """The files' columns together: each file may hold tickers of its own."""
        return self.spark.read.option("mergeSchema", True).parquet(f"{self.root.rstrip('/')}/wide_quotes.parquet")

    @property
    def capital_filings(self) -> DataFrame:
        return self.table("capital_filings")

    @property
    def company_registry(self) -> DataFrame:
        return self.table("company_registry")

    @property
    def ticker_map(self) -> DataFrame:
        return self.table("ticker_map")

    @property
    def quote_rows(self) -> DataFrame:
        return self.table("quote_rows")

    @property
    def account_chart(self) -> DataFrame:
        return self.table("account_chart")
