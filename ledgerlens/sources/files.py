"""Readers for the registry and ticker-map CSV files and for wide quote frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources import schemas


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The company registry as published: Latin-1, ';'-separated, with header.

    Only the id and sector are kept downstream, so only they are read by name.
    """
    df = (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("inferSchema", False)
        .csv(path)
    )
    return _named(df, schemas.COMPANY_REGISTRY)


def _named(df: DataFrame, schema: str) -> DataFrame:
    """The text columns of ``schema`` by name; absent ones are null."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in cols])


def read_ticker_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ticker map: UTF-8, ';'-separated, bound by its header in any order; blank lines are skipped."""
    df = _named(spark.read.option("sep", ";").option("header", True).csv(path), schemas.TICKER_MAP)
    return df.filter(F.coalesce(F.col("CNPJ_CIA"), F.col("TICKER"), F.col("RAZAO_CVM")).isNotNull())


# Fields of a ticker's group in a wide quote frame, and their names in quote rows.
QUOTE_FIELDS = {
    "Open": "ABERTURA",
    "High": "MAXIMA",
    "Low": "MINIMA",
    "Close": "FECHAMENTO",
    "Adj_Close": "FECHAMENTO_AJUSTADO",
    "Volume": "VOLUME",
}


def wide_quotes_to_rows(wide: DataFrame, suffix: str = ".SA") -> DataFrame:
    """Turn a vendor's wide quote frame into quote rows.

    Besides ``DATA`` and ``fetched_at`` the frame has one struct column per
    ticker, named by it, with the fields of ``QUOTE_FIELDS``; other columns are
    ignored. Each ticker and row with any field present gives one row; NaN
    counts as missing and becomes null. A frame without tickers gives no rows.
    """
    groups = [
        f.name for f in wide.schema if isinstance(f.dataType, StructType) and set(QUOTE_FIELDS) <= set(f.dataType.names)
    ]
    quoted = [F.struct(F.lit(name + suffix).alias("SYMBOL"), F.col(f"`{name}`").alias("_q")) for name in groups]
    if not groups:
        quoted = [F.lit(None).cast(f"struct<SYMBOL:string,_q:struct<{','.join(f'{field}:double' for field in QUOTE_FIELDS)}>>")]
    rows = wide.select("DATA", "fetched_at", F.inline(F.array(*quoted)))
    values = {new: F.when(~F.isnan(F.col("_q")[old]), F.col("_q")[old]) for old, new in QUOTE_FIELDS.items()}
    return (
        rows.select("SYMBOL", "DATA", *[v.alias(n) for n, v in values.items()], "fetched_at")
        .filter(F.coalesce(*values.keys()).isNotNull())
    )
