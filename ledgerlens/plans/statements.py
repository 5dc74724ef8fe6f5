"""Jobs over landed statement members and share-capital filings.

Every function takes a Spark session and the folder of the landed tables and
returns a DataFrame; jobs that must leave a table behind write it under the
shared folder and return what they wrote.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip
from ledgerlens.operators import filings, shares
from ledgerlens.plans.workspace import Workspace
from ledgerlens.sources import schemas
from ledgerlens.sources.storage import materialise, new_location, write_parquet
from ledgerlens.sources.tables import Landed


def file_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal year, document type, scope and method ranks of every member."""
    return filings.file_provenance(Landed(spark, root).statement_files)


def header_check(spark: SparkSession, root: str) -> DataFrame:
    """Members whose header lacks a required column."""
    return filings.header_check(Landed(spark, root).statement_files)


def typed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed current-period lines of the requested documents."""
    return Workspace(spark, root).typed_lines


def filing_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The winning line per company, fiscal year and account code."""
    return filings.filing_dedup(Workspace(spark, root).typed_lines)


def restatement_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts restated across versions."""
    return filings.restatement_changes(Workspace(spark, root).typed_lines)


def fact_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every account value with the time span in which it was the known one."""
    return filings.fact_timeline(Workspace(spark, root).dated_lines)


def scope_mix(spark: SparkSession, root: str) -> DataFrame:
    """Company-years whose winners mix consolidated and parent-only lines."""
    return filings.scope_mix(Workspace(spark, root).winners)


def ingest_statements(
    lines: DataFrame,
    files: DataFrame,
    facts_path: str,
    report_path: str | None = None,
    years: DataFrame | None = None,
) -> DataFrame:
    """Write account facts partitioned by ANO and return them read back.

    Only the year partitions present in the new facts are replaced (dynamic
    partition overwrite); with ``years`` only those fiscal years are computed.
    A rerun after a stop rewrites the same partitions with the same rows. The
    members lacking required columns are written to ``report_path``.
    """
    spark = lines.sparkSession
    if report_path is not None:
        write_parquet(filings.header_check(files), report_path)
    if years is not None:
        # Members of other years are left out before any line is typed or compared.
        wanted = filings.file_provenance(files).join(F.broadcast(years.select("ANO").distinct()), "ANO", "left_semi")
        files = files.join(wanted.select("file_id"), "file_id", "left_semi")
    facts = filings.account_facts(lines, files)
    write_parquet(facts, facts_path, partition_by=("ANO",), dynamic=True)
    return read_facts(spark, facts_path)


def read_facts(
    spark: SparkSession,
    facts_path: str,
    first_year: int | None = None,
    end_year: int | None = None,
    companies: DataFrame | None = None,
) -> DataFrame:
    """The written facts table, in its column order.

    ``first_year`` and ``end_year`` (exclusive) prune year partitions; a
    ``companies`` table (column CNPJ_CIA) keeps only those companies with a
    semi join, which Spark broadcasts when the list is small.
    """
    cols = [f.strip().split(" ")[0] for f in schemas.FACTS.split(",")]
    df = spark.read.schema(schemas.FACTS).parquet(facts_path)
    if first_year is not None:
        df = df.filter(F.col("ANO") >= first_year)
    if end_year is not None:
        df = df.filter(F.col("ANO") < end_year)
    if companies is not None:
        df = df.join(companies.select("CNPJ_CIA").distinct(), "CNPJ_CIA", "left_semi")
    return df.select(*cols)


def statement_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Full ingest of the landed statements into a fresh facts table."""
    landed = Landed(spark, root)
    base = new_location(spark, "statement_ingest")
    return ingest_statements(
        landed.statement_lines, landed.statement_files, f"{base}/facts", report_path=f"{base}/header_check"
    )


def requested_facts(spark: SparkSession, root: str, first_year: int = 2010, end_year: int = 2026) -> DataFrame:
    """Facts of the ticker map's companies for the fiscal years from ``first_year`` up to, not including, ``end_year``.

    Members of other years and lines of other companies are left out before
    competing lines are compared.
    """
    landed = Landed(spark, root)
    company = strip("CNPJ_CIA")
    wanted = landed.ticker_map.select(company.alias("CNPJ_CIA")).filter(F.col("CNPJ_CIA") != "").distinct()
    years = filings.file_provenance(landed.statement_files).filter((F.col("ANO") >= first_year) & (F.col("ANO") < end_year))
    files = landed.statement_files.join(years.select("file_id"), "file_id", "left_semi")
    lines = landed.statement_lines.join(wanted.withColumnRenamed("CNPJ_CIA", "_wanted"), company == F.col("_wanted"), "left_semi")
    return filings.account_facts(lines, files)


def refresh_facts(
    lines: DataFrame,
    files: DataFrame,
    facts_path: str,
    after,
    upto,
    state_path: str,
) -> DataFrame:
    """Recompute only the fiscal years touched by members landed in ``(after, upto]``.

    The touched years are rebuilt from every member landed up to ``upto`` and
    their partitions replaced; other years keep their files. The cutoff reached
    is recorded in ``state_path``. Running it again gives the same table.
    """
    spark = lines.sparkSession
    visible = filings.landed_until(files, upto)
    touched = filings.touched_years(files, after, upto)
    ingest_statements(lines, visible, facts_path, years=touched)
    spark.createDataFrame([(str(after), str(upto))], "previous_cutoff string, cutoff string").write.mode(
        "overwrite"
    ).json(state_path)
    return read_facts(spark, facts_path)


def facts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the facts in two steps and return the refreshed table.

    The first step loads every member landed up to the median landing time;
    the refresh then adds the later members, which touches only their years.
    The result equals a full ingest.
    """
    landed = Landed(spark, root)
    files = landed.statement_files
    base = new_location(spark, "facts_refresh")
    stamps = files.agg(
        F.min("landed_at").alias("first"),
        F.percentile_approx("landed_at", 0.5).alias("middle"),
        F.max("landed_at").alias("last"),
    ).first()
    earliest = stamps["first"] - timedelta(days=1)
    refresh_facts(landed.statement_lines, files, f"{base}/facts", earliest, stamps["middle"], f"{base}/state")
    return refresh_facts(
        landed.statement_lines, files, f"{base}/facts", stamps["middle"], stamps["last"], f"{base}/state"
    )


def share_count_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Share counts per company and year, written partitioned by ANO."""
    counts = shares.share_counts(Landed(spark, root).capital_filings)
    return materialise(counts, "share_counts", partition_by=("ANO",))


def share_dilution(spark: SparkSession, root: str) -> DataFrame:
    """Change in shares outstanding between consecutive filed years."""
    return shares.share_dilution(shares.share_counts(Landed(spark, root).capital_filings))
