"""Jobs over landed ZIP archives: scans, and a load by year that resumes by itself."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.arith import exact_sum
from ledgerlens.operators import filings, shares
from ledgerlens.sources import archives
from ledgerlens.sources.members import member_blocks
from ledgerlens.sources.storage import materialise, new_location, write_parquet
from ledgerlens.sources.tables import Landed
from ledgerlens.streaming.tables import replace_partitions

log = logging.getLogger(__name__)

# Kinds of filings: the member names, and the column whose total is recorded.
KINDS = {"dfp": (archives.STATEMENT_MEMBERS, "VL_CONTA"), "fre": (archives.CAPITAL_MEMBERS, "QTDE_ACOES")}
RECORD = (
    "TIPO string, ANO int, N_LINHAS bigint, N_EMPRESAS bigint, VALOR_TOTAL double, archives array<bigint>, step bigint"
)
LISTING = "archive_id bigint, members array<string>, problem string"
_MEMBER_YEAR = r"_([0-9]{4})\.csv$"


def _report(blocks: DataFrame, path: str) -> None:
    """Add unreadable archives and members to the list at ``path`` and log how many there are."""
    found = archives.unreadable(blocks)
    n = found.count()
    if n:
        found.write.mode("append").parquet(path)
        log.warning("%d archives or members could not be read; see %s", n, path)


def _typed_statements(blocks: DataFrame) -> DataFrame:
    """Typed current-period lines; provenance is taken once per block, before it is split."""
    tags = ("ANO", "DOC_TYPE", "SCOPE_RANK", "METHOD_RANK")
    tagged = filings.file_provenance(blocks, keep=tuple(blocks.columns))
    return filings.typed(archives.statement_lines(tagged, keep=tags), ("archive_id", "member", "LINE"))


def statement_zip_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed current-period lines of all landed annual-statement archives."""
    blocks = archives.text_blocks(Landed(spark, root).landed_archives, archives.STATEMENT_MEMBERS)
    _report(blocks, new_location(spark, "unreadable_archives"))
    return _typed_statements(blocks)


def statement_files_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed current-period lines of annual-statement archives kept as files, one task per member.

    ``paths`` are archives or folders of them. Like :func:`statement_zip_scan`
    otherwise; ``archive_id`` is a hash of the archive's address.
    """
    blocks = materialise(member_blocks(spark, paths, archives.STATEMENT_MEMBERS), "member_blocks")
    _report(blocks, new_location(spark, "unreadable_archives"))
    return _typed_statements(blocks)


def capital_zip_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed share counts of all landed share-capital archives, one row per filed capital type."""
    blocks = archives.text_blocks(Landed(spark, root).landed_archives, archives.CAPITAL_MEMBERS)
    _report(blocks, new_location(spark, "unreadable_archives"))
    return shares.typed_capital(archives.capital_lines(blocks), ("archive_id", "member", "LINE"), "member")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _finished(spark: SparkSession, out: str) -> DataFrame:
    """The latest record of each kind and year."""
    record = _stored(spark, f"{out}/finished", RECORD)
    row = F.max_by(F.struct(*record.columns), "step").alias("r")
    return record.groupBy("TIPO", "ANO").agg(row).select("r.*")


def _wanted(listing: DataFrame) -> DataFrame:
    """Each kind and year on file with the archives that hold members of it."""
    name = F.col("member")
    kind = F.coalesce(*[F.when(name.rlike(f"^{members}$"), F.lit(kind)) for kind, (members, _) in KINDS.items()])
    year = F.regexp_extract(name, _MEMBER_YEAR, 1)
    members = listing.select("archive_id", F.explode("members").alias("member"))
    return (
        members.select("archive_id", kind.alias("TIPO"), year.alias("_year"))
        .filter(F.col("TIPO").isNotNull())
        .groupBy("TIPO", F.col("_year").cast("int").alias("ANO"))
        .agg(F.array_sort(F.collect_set("archive_id")).alias("archives"))
    )


def load_archives(landed: DataFrame, out: str, years_per_step: int = 8) -> DataFrame:
    """Load archives by year into facts and share counts under ``out``; returns the record of finished years.

    A few years at a time are written and then recorded together with the
    archives they came from. A year counts as open when it has no record or
    other archives than its record, so a stopped load goes on where it was and
    a new archive reloads its own years only. A year with a damaged member gets
    the lines of its other members but stays open, so it is tried again by the
    next load. Unreadable archives are listed in ``unreadable``, damaged members
    in ``damaged`` each time they are tried.
    """
    spark = landed.sparkSession
    listing = _stored(spark, f"{out}/listing", LISTING)
    # One row per archive keeps an interrupted listing whole; a repeated row changes nothing.
    new = landed.join(listing.select("archive_id"), "archive_id", "left_anti")
    archives.member_names(new).write.mode("append").parquet(f"{out}/listing")
    listing = spark.read.schema(LISTING).parquet(f"{out}/listing")
    unread = listing.filter(F.col("problem").isNotNull()).select("archive_id", "problem").distinct()
    write_parquet(unread, f"{out}/unreadable")
    wanted = _wanted(listing)
    open_years = wanted.join(_finished(spark, out), ["TIPO", "ANO", "archives"], "left_anti")
    # Bounded by kinds times fiscal years.
    todo = sorted((r["ANO"], r["TIPO"]) for r in open_years.select("TIPO", "ANO").collect())
    for kind in KINDS:
        years = [year for year, k in todo if k == kind]
        for at in range(0, len(years), years_per_step):
            _load_years(landed, wanted.filter((F.col("TIPO") == kind) & F.col("ANO").isin(years[at : at + years_per_step])), kind, out)
    finished = _finished(spark, out).join(wanted, ["TIPO", "ANO", "archives"], "left_semi")
    return finished.filter(F.col("N_LINHAS") > 0).select("TIPO", "ANO", "N_LINHAS", "N_EMPRESAS", "VALOR_TOTAL")


def _complete(years: DataFrame, blocks: DataFrame) -> DataFrame:
    """The ``years`` whose members could all be read; an archive without a readable member list leaves all its years out."""
    year = F.regexp_extract("member", _MEMBER_YEAR, 1).cast("int").alias("_year")
    unread = archives.unreadable(blocks).select("archive_id", year).distinct()
    own = F.array_contains("archives", F.col("archive_id")) & (F.col("_year").isNull() | (F.col("_year") == F.col("ANO")))
    return years.join(F.broadcast(unread), own, "left_anti")


def _load_years(landed: DataFrame, wanted: DataFrame, kind: str, out: str) -> None:
    """Write one kind's facts or share counts of the ``wanted`` years, then record the complete ones as finished."""
    spark = landed.sparkSession
    members, amount = KINDS[kind]
    sources = wanted.select(F.explode("archives").alias("archive_id")).distinct()
    blocks = archives.text_blocks(landed.join(sources, "archive_id", "left_semi"), members)
    _report(blocks, f"{out}/damaged")
    if kind == "dfp":
        line_id = F.xxhash64("archive_id", "member", "LINE").alias("line_id")
        winners = filings.filing_winners(_typed_statements(blocks).select("*", line_id))
        rows = winners.select("CNPJ_CIA", "ANO", "DOC_TYPE", "CD_CONTA", "DS_CONTA", "VL_CONTA")
    else:
        rows = shares.share_counts(archives.landed_capital(blocks))
    years = wanted.select("ANO", "archives")
    rows = rows.join(F.broadcast(years.select("ANO")), "ANO", "left_semi")
    stored = replace_partitions(rows, years, f"{out}/{'facts' if kind == 'dfp' else 'shares'}", ("ANO",))
    figures = stored.groupBy("ANO").agg(
        F.count(F.lit(1)).alias("N_LINHAS"),
        F.count_distinct("CNPJ_CIA").alias("N_EMPRESAS"),
        F.coalesce(exact_sum(F.col(amount)), F.lit(0.0)).alias("VALOR_TOTAL"),
    )
    step = (_finished(spark, out).agg(F.max("step")).first()[0] or 0) + 1
    record = _complete(years, blocks).join(figures, "ANO", "left").select(
        F.lit(kind).alias("TIPO"),
        "ANO",
        F.coalesce("N_LINHAS", F.lit(0)).alias("N_LINHAS"),
        F.coalesce("N_EMPRESAS", F.lit(0)).alias("N_EMPRESAS"),
        F.coalesce("VALOR_TOTAL", F.lit(0.0)).alias("VALOR_TOTAL"),
        "archives",
        F.lit(step).cast("long").alias("step"),
    )
    record.coalesce(1).write.mode("append").parquet(f"{out}/finished")


def filing_archive_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed archives into a fresh folder; returns the record of finished years."""
    return load_archives(Landed(spark, root).landed_archives, new_location(spark, "filing_archive_load"))
