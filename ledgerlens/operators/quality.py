"""Data-quality rules over the ticker history and the quote store.

Each rule is a column expression over one row of per-ticker statistics, so the
whole report is one aggregation of the history, a few small joins and a
projection; no per-ticker Python runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.arith import round_half_even
from ledgerlens.functions.memo import per_application

c = F.col


def history_stats(history: DataFrame, key: tuple[str, ...] = ("TICKER",)) -> DataFrame:
    """First and last filing year, years on file, last priced year, priced rows."""
    priced = c("PRECO_FIM_ANO").isNotNull()
    return history.groupBy(*key).agg(
        F.min("ANO").alias("PRIMEIRO_ANO"),
        F.max("ANO").alias("ULTIMO_ANO_CVM"),
        F.count_distinct("ANO").cast("int").alias("ANOS_CVM_TOTAL"),
        F.max(F.when(priced, c("ANO"))).alias("ULTIMO_ANO_YAHOO"),
        F.count_if(priced).cast("int").alias("ANOS_COM_PRECO_YAHOO"),
    )


def missing_years(history: DataFrame, key: tuple[str, ...] = ("TICKER",)) -> DataFrame:
    """Years strictly between a ticker's first and last year with no row.

    The set of years per ticker is bounded by the fiscal years on file.
    """
    return history.groupBy(*key).agg(
        F.min("ANO").alias("_first"), F.max("ANO").alias("_last"), F.collect_set("ANO").alias("_years")
    ).select(
        *key,
        F.array_sort(F.array_except(F.sequence(c("_first"), c("_last")), c("_years"))).alias("ANOS_FALTANTES"),
    )


def year_stats(history: DataFrame, key: tuple[str, ...] = ("TICKER",)) -> DataFrame:
    """:func:`history_stats` and :func:`missing_years` from one aggregation."""
    priced = c("PRECO_FIM_ANO").isNotNull()
    found = history.groupBy(*key).agg(
        F.array_sort(F.collect_set("ANO")).alias("_years"),
        F.max(F.when(priced, c("ANO"))).alias("ULTIMO_ANO_YAHOO"),
        F.count_if(priced).cast("int").alias("ANOS_COM_PRECO_YAHOO"),
    )
    first, last = F.array_min("_years"), F.array_max("_years")
    return found.select(
        *key,
        first.alias("PRIMEIRO_ANO"),
        last.alias("ULTIMO_ANO_CVM"),
        F.size("_years").alias("ANOS_CVM_TOTAL"),
        "ULTIMO_ANO_YAHOO",
        "ANOS_COM_PRECO_YAHOO",
        F.array_except(F.sequence(first, last), c("_years")).alias("ANOS_FALTANTES"),
    )


@dataclass(frozen=True)
class Limits:
    """From how many years on a ticker's prices are stale, its filings end, and its history is no longer new."""

    stale: int = 2
    delisted: int = 2
    established: int = 3


# Quality flags with their severities, in reporting order.
FLAGS = (
    ("NO_YAHOO_HISTORY", "HIGH"),
    ("YAHOO_STALE", "MEDIUM"),
    ("LIKELY_DELISTED", "HIGH"),
    ("TICKER_MAY_BE_WRONG", "MEDIUM"),
    ("TEMPORAL_GAP", "LOW"),
    ("RECENT_LISTING", "LOW"),
)


def _flag_terms(limits: Limits) -> list[tuple[str, str, Column, Column]]:
    """(flag, severity, condition, detail) per rule over stats + missing years."""
    current_year = c("_current_year")
    never_priced = c("ANOS_COM_PRECO_YAHOO") == 0
    gap = c("ULTIMO_ANO_CVM") - c("ULTIMO_ANO_YAHOO")
    lag = current_year - c("ULTIMO_ANO_CVM")
    suspicious = c("TICKER").rlike("([4-8]|11)$")
    return [
        (
            "NO_YAHOO_HISTORY",
            "HIGH",
            never_priced,
            F.format_string("%s has no year-end price in any year", c("TICKER")),
        ),
        (
            "YAHOO_STALE",
            "MEDIUM",
            F.coalesce(gap >= limits.stale, F.lit(False)),
            F.format_string(
                "last filing year %d but last priced year %d (%d years apart)",
                c("ULTIMO_ANO_CVM"),
                c("ULTIMO_ANO_YAHOO"),
                gap,
            ),
        ),
        (
            "LIKELY_DELISTED",
            "HIGH",
            lag >= limits.delisted,
            F.format_string("last filing year %d is %d years before %d", c("ULTIMO_ANO_CVM"), lag, current_year),
        ),
        (
            "TICKER_MAY_BE_WRONG",
            "MEDIUM",
            never_priced & suspicious,
            F.format_string(
                "%s is a %s ticker and was never priced",
                c("TICKER"),
                F.when(c("TICKER").endswith("11"), F.lit("unit")).otherwise(F.lit("preferred")),
            ),
        ),
        (
            "TEMPORAL_GAP",
            "LOW",
            F.size("ANOS_FALTANTES") > 0,
            F.concat(F.lit("missing years: "), F.array_join(c("ANOS_FALTANTES").cast("array<string>"), ", ")),
        ),
        (
            "RECENT_LISTING",
            "LOW",
            c("ANOS_CVM_TOTAL") < limits.established,
            F.format_string("only %d filing years", c("ANOS_CVM_TOTAL")),
        ),
    ]


@per_application
def _flag_array(limits: Limits) -> Column:
    """Raised flags as an ordered array of (flag, severity, rank, detail) structs."""
    rank = {s: i for i, s in enumerate(rules.SEVERITIES)}
    items = [
        F.when(
            cond,
            F.struct(
                F.lit(flag).alias("FLAG"),
                F.lit(sev).alias("SEVERIDADE"),
                F.lit(rank[sev]).alias("RANK"),
                detail.alias("DETAIL"),
            ),
        )
        for flag, sev, cond, detail in _flag_terms(limits)
    ]
    return F.array_compact(F.array(*items))


def ticker_checks(
    stats: DataFrame, missing: DataFrame, current_year: Column, key: tuple[str, ...] = ("TICKER",)
) -> DataFrame:
    """Per ticker: statistics, missing years and the array of raised flags."""
    return with_flags(stats.join(missing, list(key)), current_year)


def with_flags(stats: DataFrame, current_year: Column, limits: Limits = Limits()) -> DataFrame:
    """Adds the array of raised flags to :func:`year_stats`."""
    return stats.withColumn("_current_year", current_year).withColumn("_flags", _flag_array(limits)).drop("_current_year")


def quality_flags(checks: DataFrame) -> DataFrame:
    """One row per (ticker, raised flag) with its severity."""
    return checks.select("TICKER", F.inline("_flags")).select("TICKER", "FLAG", "SEVERIDADE")


REPORT_COLUMNS = (
    "TICKER",
    "CATEGORIA",
    "RAZAO_CVM",
    "SEVERIDADE",
    "FLAGS",
    "TEM_PRECO_ATUAL",
    "ULTIMO_ANO_CVM",
    "ULTIMO_ANO_YAHOO",
    "GAP_ANOS_PRECO",
    "ANOS_CVM_TOTAL",
    "ANOS_COM_PRECO_YAHOO",
    "DETALHES",
)


@per_application
def severity() -> Column:
    """Name of the highest severity among a ticker's raised flags; OK without flags."""
    highest = F.array_max(F.transform(c("_flags"), lambda f: f["RANK"]))
    return F.element_at(F.array(*[F.lit(s) for s in rules.SEVERITIES]), F.coalesce(highest, F.lit(0)) + 1)


def severity_by_year(history: DataFrame) -> DataFrame:
    """The severity mix the quality report would have had after each fiscal year.

    A row counts from its own year on, so each ticker has at most one row per
    pair of fiscal years. One row per year and severity, zeros included.
    """
    last = history.agg(F.max("ANO")).scalar()
    known = history.select("TICKER", "ANO", "PRECO_FIM_ANO", F.explode(F.sequence(c("ANO"), last)).alias("ANO_BASE"))
    key = ("TICKER", "ANO_BASE")
    checks = with_flags(year_stats(known, key), c("ANO_BASE") + 1)
    total = F.count(F.lit(1))
    levels = []
    for name in rules.SEVERITIES:
        n = F.count_if(c("SEVERIDADE") == name)
        levels.append(F.struct(F.lit(name).alias("SEVERIDADE"), n.alias("N_TICKERS"), (F.lit(100.0) * n / total).alias("PCT")))
    mix = checks.select("ANO_BASE", severity().alias("SEVERIDADE")).groupBy("ANO_BASE").agg(F.array(*levels).alias("_levels"))
    return mix.select("ANO_BASE", F.inline("_levels"))


def quality_report(checks: DataFrame, identity: DataFrame, quoted: DataFrame, last_price: DataFrame) -> DataFrame:
    """Overall severity, flags, price and filing coverage per ticker.

    ``identity`` gives CATEGORIA and RAZAO_CVM per ticker, ``quoted`` the
    tickers with a clean quote, ``last_price`` the year-end price of each
    ticker's latest year.
    """
    has_price = c("_quoted").isNotNull() | c("_last_price").isNotNull()
    return (
        checks.join(identity, "TICKER", "left")
        .join(quoted.select("TICKER", F.lit(True).alias("_quoted")), "TICKER", "left")
        .join(last_price.select("TICKER", c("PRECO_FIM_ANO").alias("_last_price")), "TICKER", "left")
        .select(
            "TICKER",
            "CATEGORIA",
            "RAZAO_CVM",
            severity().alias("SEVERIDADE"),
            F.array_join(F.transform(c("_flags"), lambda f: f["FLAG"]), ",").alias("FLAGS"),
            has_price.alias("TEM_PRECO_ATUAL"),
            "ULTIMO_ANO_CVM",
            "ULTIMO_ANO_YAHOO",
            (c("ULTIMO_ANO_CVM") - c("ULTIMO_ANO_YAHOO")).alias("GAP_ANOS_PRECO"),
            "ANOS_CVM_TOTAL",
            "ANOS_COM_PRECO_YAHOO",
            F.array_join(F.transform(c("_flags"), lambda f: f["DETAIL"]), " | ").alias("DETALHES"),
        )
    )


def report_order(report: DataFrame) -> DataFrame:
    """Severity descending, then ticker: the order of the exported report."""
    rank = F.array_position(F.array(*[F.lit(s) for s in rules.SEVERITIES]), c("SEVERIDADE"))
    return report.orderBy(rank.desc(), c("TICKER").asc())


def severity_summary(report: DataFrame) -> DataFrame:
    """One row: total and count and percent per severity level."""
    total = F.count(F.lit(1))
    counts = {s: F.count_if(c("SEVERIDADE") == F.lit(s)) for s in rules.SEVERITIES}
    pct = {
        s: F.when(total > 0, F.lit(100.0) * counts[s] / total).otherwise(F.lit(0.0)) for s in rules.SEVERITIES
    }
    return report.agg(
        total.alias("TOTAL"),
        *[counts[s].alias(f"N_{s}") for s in rules.SEVERITIES],
        *[pct[s].alias(f"PCT_{s}") for s in rules.SEVERITIES],
    )


def flag_counts(flags: DataFrame) -> DataFrame:
    """Tickers raising each flag, most frequent first (flags are unique per ticker)."""
    return flags.groupBy("FLAG").agg(F.count(F.lit(1)).alias("N")).orderBy(c("N").desc(), c("FLAG"))


def high_severity_tickers(report: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` HIGH tickers in ticker order: a top-k review list."""
    return report.filter(c("SEVERIDADE") == "HIGH").select("TICKER", "FLAGS").orderBy("TICKER").limit(limit)


def panel_audit(panel: DataFrame) -> DataFrame:
    """One row: year jumps, tickers with jumps, ROE outliers, zero-revenue percent."""
    w = Window.partitionBy("TICKER").orderBy("ANO")
    jumps = panel.select(
        "TICKER",
        "ROE",
        "RECEITA_LIQUIDA",
        ((c("ANO") - F.lag("ANO").over(w)) > 1).alias("_jump"),
    )
    rows = F.count(F.lit(1))
    zero = F.count_if(F.coalesce(c("RECEITA_LIQUIDA") == 0, F.lit(True)))
    return jumps.agg(
        F.count_if(c("_jump")).alias("GAPS_COUNT"),
        F.count_distinct(F.when(c("_jump"), c("TICKER"))).alias("TICKERS_WITH_GAPS"),
        F.count_if(F.abs(c("ROE")) > 5).alias("ROE_OUTLIERS"),
        F.when(rows > 0, round_half_even(F.lit(100.0) * zero / rows, 1)).otherwise(F.lit(0.0)).alias(
            "ZERO_REVENUE_PCT"
        ),
    )


def coverage_figures(history: DataFrame, clean: DataFrame) -> DataFrame:
    """One row of history and quote-store coverage.

    The quote figures come in as scalar subqueries, so no join is needed.
    """
    rows = F.count(F.lit(1))
    quote_rows = clean.agg(F.count(F.lit(1))).scalar()
    quote_tickers = clean.agg(F.count_distinct("TICKER")).scalar()
    with_price = F.count("PRECO_FIM_ANO")
    with_cap = F.count("MARKET_CAP")

    def pct(n: Column) -> Column:
        return F.when(rows > 0, F.lit(100.0) * n / rows).otherwise(F.lit(0.0))

    return history.agg(
        rows.alias("HIST_ROWS"),
        F.count_distinct("TICKER").alias("HIST_TICKERS"),
        with_price.alias("WITH_YEAR_PRICE"),
        with_cap.alias("WITH_MARKET_CAP"),
        pct(with_price).alias("PCT_YEAR_PRICE"),
        pct(with_cap).alias("PCT_MARKET_CAP"),
    ).select("*", quote_rows.alias("QUOTE_ROWS"), quote_tickers.alias("QUOTE_TICKERS"))


def run_metrics(valued: DataFrame, snapshot: DataFrame, quotes: DataFrame, audit: DataFrame, severities: DataFrame) -> DataFrame:
    """The business figures of a run, one row each.

    ``valued`` is the valued history, ``snapshot`` has one row per ticker with
    its latest close and year-end price, ``quotes`` the requested quotes;
    ``audit`` and ``severities`` are the one-row results of
    :func:`panel_audit` and :func:`severity_summary`.
    """
    rows = F.count(F.lit(1))

    def percent(n: Column, of: Column) -> Column:
        return F.when(of > 0, round_half_even(F.lit(100.0) * n / of, 1)).otherwise(F.lit(0.0))

    priced, current = F.count("PRECO_FIM_ANO"), F.count(F.coalesce("PRECO_ATUAL", "PRECO_FIM_ANO"))
    tickers = F.count_distinct("TICKER")
    figures = (
        (valued, {"rows_generated": rows, "unique_tickers": tickers, "market_coverage_rows": priced, "market_coverage_pct": percent(priced, rows)}),
        (snapshot, {"snapshot_tickers": rows, "snapshot_coverage_rows": current, "snapshot_coverage_pct": percent(current, rows)}),
        (quotes, {"quote_rows": rows, "quote_tickers": tickers, "sessions_per_ticker": F.when(tickers > 0, F.floor(rows / tickers)).otherwise(0)}),
        (audit, {"temporal_gaps": F.max("GAPS_COUNT"), "roe_outliers": F.max("ROE_OUTLIERS"), "zero_revenue_pct": F.max("ZERO_REVENUE_PCT")}),
        (severities, {f"dq_{name.lower()}": F.max(f"N_{name}") for name in rules.SEVERITIES}),
    )
    out = None
    for table, terms in figures:
        one = table.agg(*[term.cast("double").alias(name) for name, term in terms.items()])
        part = one.select(F.inline(F.array(*[F.struct(F.lit(name).alias("METRICA"), c(name).alias("VALOR")) for name in terms])))
        out = part if out is None else out.union(part)
    return out
