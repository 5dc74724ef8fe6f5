"""A stored company history that follows its filings.

Each refresh rebuilds the facts of the fiscal years in which members landed,
compares a digest of every company-year with the stored one, and recomputes
only companies that differ, from their first changed year on. The new rows are
written beside the old ones; the last written row of a company-year counts. A
small record, written last, names the folders and the cutoff reached, so a
stopped refresh leaves the table as it was and the next one starts over.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import filings
from ledgerlens.plans.statements import ingest_statements
from ledgerlens.plans.workspace import Workspace
from ledgerlens.sources.storage import materialise, new_location, write_parquet

KEY = ("CNPJ_CIA", "ANO")
FIGURES = ("ROE", "F_SCORE", "BENEISH_M", "CRESC_RECEITA_YOY", "CAGR_LUCRO_5A", "EARNINGS_STABILITY")
FOLDERS = 8  # of rows before they are merged into one
_RECORD = "step int, cutoff string, folders array<string>"
_ROWS = (
    "CNPJ_CIA string, ANO int, ROE double, F_SCORE int, BENEISH_M double, CRESC_RECEITA_YOY double, CAGR_LUCRO_5A double, "
    "EARNINGS_STABILITY double, digest decimal(38,0), present boolean, cutoff string"
)


def _moment(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def fact_digests(facts: DataFrame) -> DataFrame:
    """One number per company-year that changes with any of its facts, whatever their order."""
    values = ("DOC_TYPE", "DS_CONTA", "VL_CONTA")
    fact = F.xxhash64("CD_CONTA", *values, *(F.col(name).isNull() for name in values))
    return facts.groupBy(*KEY).agg(F.sum(fact.cast("decimal(38,0)")).alias("digest"))


def _last(spark: SparkSession, path: str):
    """The last finished refresh: its number, the cutoff reached and the folders that count; None before the first."""
    spark.createDataFrame([], _RECORD).write.mode("ignore").json(f"{path}/refreshes")
    return spark.read.schema(_RECORD).json(f"{path}/refreshes").orderBy(F.desc("step")).first()


def _stored(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """The last written row of every company-year."""
    if not folders:
        return spark.createDataFrame([], _ROWS)
    rows = spark.read.schema(_ROWS).parquet(*(f"{path}/rows/{folder}" for folder in folders))
    return rows.groupBy(*KEY).agg(F.max_by(F.struct(*rows.columns[2:]), "cutoff").alias("_row")).select(*KEY, "_row.*")


def read_history(spark: SparkSession, path: str, since: str) -> DataFrame:
    """The stored history; RECALCULADO tells which rows were computed after the cutoff ``since``."""
    last = _last(spark, path)
    rows = _stored(spark, path, last["folders"] if last else []).filter("present")
    return rows.select(*KEY, *FIGURES, (F.col("cutoff") > _text(since)).alias("RECALCULADO"))


def _text(moment: str | datetime) -> str:
    """A cutoff in a form that sorts by time."""
    return datetime.fromisoformat(str(moment)).isoformat(" ", "microseconds")


def refresh_history(spark: SparkSession, root: str, path: str, upto: str | datetime) -> None:
    """Bring the history under ``path`` up to the members landed by ``upto``; does nothing if it already is."""
    upto, last = _text(upto), _last(spark, path)
    if last and last["cutoff"] >= upto:
        return
    after, folders = (last["cutoff"], last["folders"]) if last else ("0001-01-01", [])
    w = Workspace(spark, root)
    files = filings.landed_until(w.landed.dated_files, _moment(upto))
    touched = filings.touched_years(files, _moment(after), _moment(upto))
    years = [row["ANO"] for row in touched.collect()]  # fiscal years, a few dozen
    facts = ingest_statements(w.landed.statement_lines, files, f"{path}/facts", years=touched)

    stored = _stored(spark, path, folders)
    known = stored.select(*KEY, F.col("digest").alias("_known"))
    now = fact_digests(facts.filter(F.col("ANO").isin(years)))
    changed = now.join(known, list(KEY), "left").filter(~F.col("digest").eqNullSafe(F.col("_known")))
    since = materialise(changed.groupBy("CNPJ_CIA").agg(F.min("ANO").alias("_since")), "changed_companies")

    theirs = facts.join(since, "CNPJ_CIA", "left_semi")
    figures = Workspace(spark, root, given={"facts": theirs}).company_trends.select(*KEY, *FIGURES, F.lit(True).alias("_present"))
    rows = (
        fact_digests(theirs).join(since, "CNPJ_CIA").filter(F.col("ANO") >= F.col("_since")).join(figures, list(KEY), "left")
        .select(*KEY, *FIGURES, "digest", F.coalesce("_present", F.lit(False)).alias("present"), F.lit(upto).alias("cutoff"))
    )
    folders = [*folders, _write(rows, path)]
    if len(folders) > FOLDERS:
        folders = [_write(_stored(spark, path, folders), path)]
    record = [((last["step"] if last else 0) + 1, upto, folders)]
    spark.createDataFrame(record, _RECORD).coalesce(1).write.mode("append").json(f"{path}/refreshes")


def _write(rows: DataFrame, path: str) -> str:
    folder = uuid.uuid4().hex
    write_parquet(rows, f"{path}/rows/{folder}")
    return folder


def history_refresh(spark: SparkSession, root: str, since: str = "2025-12-31 00:00", upto: str | None = None) -> DataFrame:
    """The company history as filed by ``since``, brought up to ``upto`` (the latest landing), and what that recomputed."""
    if upto is None:
        upto = Workspace(spark, root).landed.dated_files.agg(F.max("landed_at").cast("string")).first()[0]
    path = new_location(spark, "history_refresh")
    for cutoff in (since, upto):
        refresh_history(spark, root, path, cutoff)
    return read_history(spark, path, since)
