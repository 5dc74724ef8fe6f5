"""The whole run and the CSV exports.

A run lands every derived table under one output folder: facts and share
counts partitioned by fiscal year, the registry, the ticker map, the clean
quote store, the valued history, the snapshot and the quality report, plus
';'-separated CSV exports. Passing ``years`` re-ingests only those fiscal
years (their partitions are replaced) and rebuilds everything downstream from
the stored tables, so a stopped run is restarted by year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import prices, quality, shares, valuation
from ledgerlens.plans import quality as quality_jobs
from ledgerlens.plans.statements import ingest_statements
from ledgerlens.plans.workspace import Workspace
from ledgerlens.sources.storage import new_location, write_parquet


def csv_ready(df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Doubles as plain decimal text (no exponent), arrays joined by ','.

    With ``decimals`` every double is printed with that many places; by default
    values are printed as stored, trailing zeros dropped.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            if decimals is not None:
                text = F.format_string(f"%.{decimals}f", c)
            else:
                text = F.rtrim(F.rtrim(c.cast("decimal(38,18)").cast("string"), F.lit("0")), F.lit("."))
            c = F.when(c.isNotNull(), text)
        elif isinstance(field.dataType, T.ArrayType):
            c = F.array_join(c.cast("array<string>"), ",")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, decimals: int | None = None) -> None:
    """Write ``df`` as ';'-separated CSV with a header (empty tables write nothing but the folder)."""
    quality_jobs.write_csv(csv_ready(df, decimals), path)


def _read_back(spark: SparkSession, tables: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Row count of each written table, read back from storage."""
    parts = []
    for name, fmt, path in tables:
        reader = spark.read.option("sep", ";").option("header", True) if fmt == "csv" else spark.read
        df = reader.format(fmt).load(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("ROWS")).select(F.lit(name).alias("TABLE"), F.lit(fmt).alias("FORMAT"), F.lit(path).alias("PATH"), "ROWS"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_reports(w: Workspace, out: str) -> list[tuple[str, str, str]]:
    """Write the valued history, the snapshot and the quality report as CSV."""
    history = w.valued_history
    snapshot = valuation.current_snapshot(history, prices.latest_close(w.clean_quotes), w.as_of)
    report = quality_jobs.build_report(w)
    written = []
    for name, df in (
        ("history", history.orderBy("CATEGORIA", "TICKER", "ANO")),
        ("snapshot", snapshot.orderBy("TICKER")),
        ("quality_report", quality.report_order(report)),
    ):
        path = f"{out}/{name}_csv"
        export_csv(df, path)
        written.append((name, "csv", path))
    return written


def report_export(spark: SparkSession, root: str) -> DataFrame:
    """Export history, snapshot and quality report; returns what was written."""
    w = Workspace(spark, root, persist=("clean_quotes", "priced_history", "valued_history"))
    return _read_back(spark, export_reports(w, new_location(spark, "report_export")))


def run_all(spark: SparkSession, root: str, out: str, years: list[int] | None = None) -> DataFrame:
    """Run every stage into ``out``; with ``years`` only those fiscal years are re-ingested."""
    w = Workspace(spark, root)
    landed = w.landed
    year_rows = None
    if years is not None:
        year_rows = spark.createDataFrame([(int(y),) for y in years], "ANO int")
    facts = ingest_statements(
        landed.statement_lines,
        landed.statement_files,
        f"{out}/facts",
        report_path=f"{out}/header_check",
        years=year_rows,
    )
    counts = shares.share_counts(landed.capital_filings)
    if year_rows is not None:
        counts = counts.join(F.broadcast(year_rows), "ANO", "left_semi")
    write_parquet(counts, f"{out}/shares", partition_by=("ANO",), dynamic=True)
    stored_shares = spark.read.parquet(f"{out}/shares").select("CNPJ_CIA", "ANO", "QTDE_ACOES", "QTDE_ON", "QTDE_PN")
    write_parquet(w.sectors, f"{out}/registry")
    write_parquet(w.tickers, f"{out}/tickers")
    write_parquet(prices.quote_ingest(landed.quote_rows), f"{out}/quotes")
    stored = Workspace(
        spark,
        root,
        given={
            "facts": facts,
            "shares": stored_shares,
            "sectors": spark.read.parquet(f"{out}/registry"),
            "tickers": spark.read.parquet(f"{out}/tickers"),
            "clean_quotes": spark.read.parquet(f"{out}/quotes"),
        },
    )
    write_parquet(stored.valued_history, f"{out}/history", partition_by=("ANO",))
    written = spark.read.parquet(f"{out}/history").select(*stored.valued_history.columns)
    final = Workspace(
        spark,
        root,
        given={
            "clean_quotes": stored.clean_quotes,
            "priced_history": written,
            "valued_history": written,
        },
    )
    snapshot = valuation.current_snapshot(
        final.valued_history, prices.latest_close(final.clean_quotes), final.as_of
    )
    write_parquet(snapshot, f"{out}/snapshot")
    write_parquet(quality_jobs.build_report(final), f"{out}/quality_report")
    exported = export_reports(final, f"{out}/exports")
    tables = [
        ("facts", "parquet", f"{out}/facts"),
        ("shares", "parquet", f"{out}/shares"),
        ("registry", "parquet", f"{out}/registry"),
        ("tickers", "parquet", f"{out}/tickers"),
        ("quotes", "parquet", f"{out}/quotes"),
        ("history", "parquet", f"{out}/history"),
        ("snapshot", "parquet", f"{out}/snapshot"),
        ("quality_report", "parquet", f"{out}/quality_report"),
    ] + exported
    return _read_back(spark, tables)


def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run into a fresh output folder; returns each table written and its rows."""
    return run_all(spark, root, new_location(spark, "run"))
