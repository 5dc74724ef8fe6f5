"""Statement members and lines: provenance, typing, deduplication, facts.

Statement lines are landed one row per CSV line together with the member they
came from. A member name ``dfp_cia_aberta_{DOC}_{con|ind}_{YEAR}.csv`` gives
the document, the scope (consolidated or parent-only) and the fiscal year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.text import parse_decimal, parse_integer, strip
from ledgerlens.functions.memo import per_application

_MEMBER = r"^dfp_cia_aberta_(.+)_(con|ind)_([0-9]{4})\.csv$"


def _member_part(i: int) -> Column:
    return F.regexp_extract(F.col("member"), _MEMBER, i)


def file_provenance(files: DataFrame, requested=rules.REQUESTED_DOCS, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per member: fiscal year, document type, scope and method ranks.

    Both cash-flow documents are reported as ``DFC``; method rank is 1 for the
    indirect method, 2 for the direct one and 0 for other documents. The
    columns in ``keep`` stay as they are.
    """
    doc = _member_part(1)
    scope = _member_part(2)
    year = _member_part(3)
    return files.select(
        *keep,
        F.when(year != "", year.cast("int")).alias("ANO"),
        F.when(doc.isin(*rules.CASH_FLOW_DOCS), F.lit("DFC")).when(doc != "", doc).alias("DOC_TYPE"),
        F.when(scope == "con", 1).when(scope == "ind", 2).cast("int").alias("SCOPE_RANK"),
        F.when(doc == rules.CASH_FLOW_DOCS[0], 1)
        .when(doc == rules.CASH_FLOW_DOCS[1], 2)
        .otherwise(0)
        .cast("int")
        .alias("METHOD_RANK"),
        doc.isin(*requested).alias("REQUESTED"),
    )


def header_check(files: DataFrame, required=rules.REQUIRED_COLUMNS) -> DataFrame:
    """Members whose header lacks a required column, with the missing names in order."""
    missing = F.filter(
        F.array(*[F.lit(c) for c in required]),
        lambda name: ~F.array_contains(F.col("header"), name),
    )
    return (
        files.select("file_id", "member", F.coalesce(missing, F.array(*[F.lit(c) for c in required])).alias("MISSING"))
        .filter(F.size("MISSING") > 0)
    )


def typed_lines(
    lines: DataFrame, files: DataFrame, requested=rules.REQUESTED_DOCS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Current-period lines of requested documents, typed and tagged.

    Ids and codes are stripped, the version is numeric, and the value is read as
    a plain decimal and put in currency units (times 1000 when the scale says
    thousands). The member table is small and is joined by file id; Spark's
    size threshold decides whether it is broadcast. ``keep`` names member
    columns to carry along, such as the landing time.
    """
    members = file_provenance(files, requested, ("file_id", *keep)).filter(F.col("REQUESTED"))
    return typed(lines.join(members, "file_id"), ("line_id",), keep)


def typed(tagged: DataFrame, ids: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Current-period lines that carry their member's provenance, typed; see :func:`typed_lines`."""
    value = parse_decimal("VL_CONTA")
    scaled = F.when(F.upper(F.col("ESCALA_MOEDA")).contains("MIL"), value * F.lit(1000.0)).otherwise(value)
    return tagged.filter(F.col("ORDEM_EXERC") == rules.CURRENT_PERIOD).select(
        *ids,
        strip("CNPJ_CIA").alias("CNPJ_CIA"),
        "ANO",
        "DOC_TYPE",
        F.when(F.col("SCOPE_RANK") == 1, F.lit("con")).otherwise(F.lit("ind")).alias("SCOPE"),
        "METHOD_RANK",
        parse_integer("VERSAO").alias("VERSION"),
        strip("CD_CONTA").alias("CD_CONTA"),
        "DS_CONTA",
        scaled.alias("VL_CONTA"),
        *keep,
    )


FACT_KEY = ("CNPJ_CIA", "ANO", "CD_CONTA")


@per_application
def winner_order() -> list[Column]:
    """Ranking of competing lines of one account: best first."""
    return [
        F.col("SCOPE").asc(),
        F.col("METHOD_RANK").asc(),
        F.col("VERSION").desc_nulls_last(),
        F.col("VL_CONTA").desc_nulls_last(),
        F.col("DS_CONTA").asc_nulls_last(),
        F.col("line_id").asc(),
    ]


def filing_winners(typed: DataFrame) -> DataFrame:
    """The best line per (company, year, account code), all typed columns kept.

    Consolidated beats parent-only, the indirect cash-flow method beats the
    direct one, then the highest numeric version; value, description and line
    id break the remaining ties so the winner never depends on input order.
    Shuffles once on the account key, which spreads even a company with very
    many restated versions over all tasks.
    """
    w = Window.partitionBy(*FACT_KEY).orderBy(*winner_order())
    return typed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def filing_dedup(typed: DataFrame) -> DataFrame:
    """Winning line id, scope and version per account key."""
    return filing_winners(typed).select(*FACT_KEY, "line_id", "SCOPE", "VERSION")


def account_facts(lines: DataFrame, files: DataFrame, requested=rules.REQUESTED_DOCS) -> DataFrame:
    """Deduplicated account facts in currency units, one per company, year and code."""
    return filing_winners(typed_lines(lines, files, requested)).select(
        "CNPJ_CIA", "ANO", "DOC_TYPE", "CD_CONTA", "DS_CONTA", "VL_CONTA"
    )


def fact_timeline(typed: DataFrame) -> DataFrame:
    """Every value an account has had, with the time span in which it was the known one.

    ``typed`` carries its member's ``landed_at``. A line becomes the known one
    when it beats all lines landed until then; spans in which the value stays
    the same are one. All windows share the account key, so rows cross the
    network once.
    """
    key = Window.partitionBy(*FACT_KEY)
    in_time = key.orderBy("landed_at")
    so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = typed.select(*FACT_KEY, "landed_at", "VL_CONTA", F.row_number().over(key.orderBy(*winner_order())).alias("_rank"))
    known = ranked.withColumn("_best", F.min("_rank").over(so_far)).filter(F.col("_rank") == F.col("_best"))
    changed = known.withColumns(
        {"_nth": F.row_number().over(in_time), "_before": F.lag("VL_CONTA").over(in_time)}
    ).filter((F.col("_nth") == 1) | ~F.col("VL_CONTA").eqNullSafe(F.col("_before")))
    return changed.select(
        *FACT_KEY, F.col("landed_at").alias("VALID_FROM"), F.lead("landed_at").over(in_time).alias("VALID_TO"), "VL_CONTA"
    )


def publication_times(typed: DataFrame) -> DataFrame:
    """When each company's fiscal year was first filed; ``typed`` carries ``landed_at``."""
    return typed.groupBy("CNPJ_CIA", "ANO").agg(F.min("landed_at").alias("PUBLICADO_EM"))


def restatement_changes(typed: DataFrame) -> DataFrame:
    """Accounts filed under two or more versions, with version range and distinct values.

    Distinct sets are per account key and bounded by its versions, so one hash
    shuffle does it without expanding rows per distinct column.
    """
    return (
        typed.groupBy("CNPJ_CIA", "ANO", "SCOPE", "CD_CONTA")
        .agg(
            F.size(F.collect_set("VERSION")).cast("bigint").alias("N_VERSOES"),
            F.min("VERSION").alias("FIRST_VERSION"),
            F.max("VERSION").alias("LAST_VERSION"),
            F.size(F.collect_set("VL_CONTA")).cast("bigint").alias("N_VALORES"),
        )
        .filter(F.col("N_VERSOES") >= 2)
    )


def scope_mix(winners: DataFrame) -> DataFrame:
    """Company-years whose winning lines come from both scopes."""
    return (
        winners.groupBy("CNPJ_CIA", "ANO")
        .agg(
            F.count_if(F.col("SCOPE") == "con").alias("N_CON"),
            F.count_if(F.col("SCOPE") == "ind").alias("N_IND"),
        )
        .filter((F.col("N_CON") > 0) & (F.col("N_IND") > 0))
    )


def touched_years(files: DataFrame, after, upto) -> DataFrame:
    """Fiscal years of members landed in ``(after, upto]``."""
    return (
        file_provenance(files)
        .join(files.select("file_id", "landed_at"), "file_id")
        .filter((F.col("landed_at") > F.lit(after)) & (F.col("landed_at") <= F.lit(upto)))
        .filter(F.col("ANO").isNotNull())
        .select("ANO")
        .distinct()
    )


def landed_until(files: DataFrame, upto) -> DataFrame:
    """Members landed at or before ``upto``."""
    return files.filter(F.col("landed_at") <= F.lit(upto))
