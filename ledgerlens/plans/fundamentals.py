"""Jobs from account facts to company indicators and the indicator history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.operators import accounts, peers, ratios
from ledgerlens.plans.workspace import Workspace
from ledgerlens.sources.storage import materialise

KEY = ("CNPJ_CIA", "ANO")


def sector_registry_load(spark: SparkSession, root: str) -> DataFrame:
    """One sector and category per company, written as Parquet."""
    return materialise(Workspace(spark, root).sectors, "sector_registry")


def ticker_map_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company and ticker pairs with a normalised name."""
    return Workspace(spark, root).tickers


def account_text_rules(spark: SparkSession, root: str) -> DataFrame:
    """Facts named by a description rule."""
    return accounts.account_text_rules(Workspace(spark, root).facts_with_category)


def account_labels(spark: SparkSession, root: str) -> DataFrame:
    """Facts labelled with their common-chart account."""
    w = Workspace(spark, root)
    return accounts.account_labels(w.facts_with_category, w.chart).select(
        "CNPJ_CIA", "ANO", "CD_CONTA", "CATEGORIA", "CONTA", "VL_CONTA"
    )


def account_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The 26 account columns per company and year."""
    return Workspace(spark, root).pivot


# A proposal to judge: short-term investments of industrials as such, a further word that
# marks banks, and one more spelling of interest on capital.
PROPOSED_ACCOUNTS = {("INDUSTRIAL", "1.01.02"): "APLICACOES_CP"}
PROPOSED_KEYWORDS = tuple(
    (category, (*words, "INTERMEDIACAO") if category == rules.FINANCEIRO else words) for category, words in rules.SECTOR_KEYWORDS
)
PROPOSED_TEXT_RULES = tuple(
    (name, prefix, insurer, ((*required[0], "JUROS S/ CAPITAL"),) if name == "DIVIDENDOS_PAGOS" else required, forbidden)
    for name, prefix, insurer, required, forbidden in rules.TEXT_RULES
)


def rule_change_impact(
    spark: SparkSession,
    root: str,
    chart: DataFrame | None = None,
    keywords=PROPOSED_KEYWORDS,
    text_rules=PROPOSED_TEXT_RULES,
) -> DataFrame:
    """Account values that a proposed chart, sector keywords and text rules would change.

    The facts are written once and pivoted under both sets of rules. Without a
    ``chart`` the landed one is taken with the changes of ``PROPOSED_ACCOUNTS``.
    """
    w = Workspace(spark, root, persist=("facts",))
    if chart is None:
        account = F.col("CONTA")
        for (category, code), name in PROPOSED_ACCOUNTS.items():
            account = F.when((F.col("CATEGORIA") == category) & (F.col("CD_CONTA") == code), F.lit(name)).otherwise(account)
        chart = w.chart.select("CATEGORIA", "CD_CONTA", account.alias("CONTA"))
    sectors = accounts.sector_registry(w.landed.company_registry, keywords)
    return accounts.pivot_changes(w.pivot, accounts.company_account_sums(w.facts, sectors, chart, text_rules))


def insurer_cash(spark: SparkSession, root: str) -> DataFrame:
    """Cash consolidated with investments for insurers."""
    return Workspace(spark, root).pivot.select(*KEY, accounts.insurer_cash().alias("CAIXA_EQUIVALENTES"))


def net_income(spark: SparkSession, root: str) -> DataFrame:
    """Net income resolved from the profit lines."""
    return Workspace(spark, root).pivot.select(*KEY, accounts.net_income().alias("LUCRO_FINAL"))


def unmapped_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Codes that neither the chart nor a rule labels, per category."""
    w = Workspace(spark, root)
    return accounts.unmapped_accounts(accounts.label_candidates(w.facts_with_category, w.chart))


def account_tree_check(spark: SparkSession, root: str) -> DataFrame:
    """Parent accounts against the sum of their direct children."""
    return accounts.account_tree_check(Workspace(spark, root).facts)


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Registry and ticker-map coverage of each filing company."""
    w = Workspace(spark, root)
    return accounts.registry_coverage(w.facts, w.landed.company_registry, w.tickers)


def _company(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return Workspace(spark, root).company.select(*KEY, *cols)


def single_year_ratios(spark: SparkSession, root: str) -> DataFrame:
    """All single-year indicators per company and year, before sector masks."""
    return Workspace(spark, root).company


def core_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Profitability, per-share, turnover and margins."""
    return _company(spark, root, *ratios.core_ratio_columns().keys())


def cash_flow_items(spark: SparkSession, root: str) -> DataFrame:
    """Capex, depreciation, dividends, free cash flow, payout and accruals."""
    return _company(
        spark, root, "CAPEX", "DEPREC_AMORT", "PROVENTOS", "FCL", "PAYOUT", "ACCRUALS", "ACCRUAL_RATIO", "GP_A"
    )


def debt_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Gross and net debt, leverage, liquidity and debt coverage."""
    return _company(
        spark, root, "DIVIDA_TOTAL", "DIVIDA_LIQUIDA", "DIVIDA_PL", "LIQUIDEZ_CORRENTE", "ALAVANCAGEM_LP", "DL_EBITDA"
    )


def ebitda_roic(spark: SparkSession, root: str) -> DataFrame:
    """EBITDA, EBITDA margin and ROIC."""
    return _company(spark, root, "EBITDA", "MARGEM_EBITDA", "ROIC")


def altman_z(spark: SparkSession, root: str) -> DataFrame:
    """Altman Z variant for industrials."""
    return _company(spark, root, "ALTMAN_Z")


def efficiency_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Cash margins, receivable days, ROCE, NOPAT, reinvestment and more."""
    w = Workspace(spark, root)
    return w.company.select(*KEY, *ratios.efficiency_columns().values()).toDF(
        *KEY, *ratios.efficiency_columns().keys()
    )


def sector_ratio_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median ROE and net margin per category and year."""
    company = Workspace(spark, root).company.select("CATEGORIA", "ANO", "ROE", "MARGEM_LIQUIDA")
    group = ("CATEGORIA", "ANO")
    counts = company.groupBy(*group).agg(F.count(F.lit(1)).alias("N"))
    return (
        counts.join(peers.exact_median(company, group, "ROE", "MEDIANA_ROE"), list(group), "left")
        .join(peers.exact_median(company, group, "MARGEM_LIQUIDA", "MEDIANA_MARGEM_LIQUIDA"), list(group), "left")
        .select("CATEGORIA", "ANO", "N", "MEDIANA_ROE", "MEDIANA_MARGEM_LIQUIDA")
    )


def peer_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank of ROE among category peers of the same year."""
    company = Workspace(spark, root).company.select("CNPJ_CIA", "ANO", "CATEGORIA", "ROE")
    ranked = peers.percent_rank_in_groups(company, ("CATEGORIA", "ANO"), "ROE", "RANK_ROE")
    return ranked.select("CNPJ_CIA", "ANO", "CATEGORIA", "RANK_ROE")


def approx_ratio_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate ROE quartiles per category and year (mergeable sketches)."""
    company = Workspace(spark, root).company.filter(F.col("ROE").isNotNull())
    q = F.percentile_approx("ROE", [0.25, 0.5, 0.75], accuracy)
    return company.groupBy("CATEGORIA", "ANO").agg(F.count(F.lit(1)).alias("N"), q.alias("_q")).select(
        "CATEGORIA",
        "ANO",
        "N",
        F.col("_q")[0].alias("Q1_ROE"),
        F.col("_q")[1].alias("Q2_ROE"),
        F.col("_q")[2].alias("Q3_ROE"),
    )


def _trend(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return Workspace(spark, root).company_trends.select(*KEY, *cols)


def piotroski_fscore(spark: SparkSession, root: str) -> DataFrame:
    """Piotroski F-score per industrial company and year."""
    return _trend(spark, root, "F_SCORE")


def beneish_mscore(spark: SparkSession, root: str) -> DataFrame:
    """Beneish M-score per industrial company and year."""
    return _trend(spark, root, "BENEISH_M")


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth, ROE and margin changes, cash conversion."""
    return _trend(spark, root, "CRESC_RECEITA_YOY", "CRESC_LUCRO_YOY", "DELTA_ROE", "DELTA_MARGEM", "CASH_CONVERSION")


def cagr_growth(spark: SparkSession, root: str) -> DataFrame:
    """Three- and five-period compound growth of revenue and net income."""
    return _trend(spark, root, "CAGR_RECEITA_3A", "CAGR_RECEITA_5A", "CAGR_LUCRO_3A", "CAGR_LUCRO_5A")


def rolling_factors(spark: SparkSession, root: str) -> DataFrame:
    """Five-period earnings stability and profit volatility."""
    return _trend(spark, root, "EARNINGS_STABILITY", "VOL_LUCRO")


def indicator_history(spark: SparkSession, root: str) -> DataFrame:
    """The 73-column ticker-by-year history, written once as Parquet."""
    return materialise(Workspace(spark, root).history, "indicator_history", partition_by=("ANO",))


def rule_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often each sector keyword, description rule and chart entry matches and decides."""
    w = Workspace(spark, root)
    sectors = accounts.sector_keyword_usage(w.sectors).select(F.lit("SETOR").alias("TIPO"), "*")
    return sectors.union(accounts.account_rule_usage(w.facts_with_category, w.chart).select(F.lit("CONTA").alias("TIPO"), "*"))
