"""Jobs for factor research: point-in-time factors, their returns, peer values and loss forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import research
from ledgerlens.plans.workspace import Workspace
from ledgerlens.sources.storage import materialise


def _panel(w: Workspace, months: DataFrame) -> DataFrame:
    changes = materialise(research.fact_changes(w.dated_lines), "fact_changes")
    years = materialise(research.known_years(changes), "known_years")
    factors = research.known_factors(years, research.known_accounts(changes, w.sectors, w.chart), w.shares)
    return research.point_in_time_factors(months, w.tickers, factors)


def point_in_time_factors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly factors per ticker from the filings known at the time."""
    w = Workspace(spark, root)
    return _panel(w, research.monthly_closes(w.clean_quotes))


def factor_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns that followed each fifth of every factor."""
    w = Workspace(spark, root)
    months = materialise(research.monthly_closes(w.clean_quotes), "monthly_closes")
    return research.factor_returns(materialise(_panel(w, months), "point_in_time_factors"), months)


def peer_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Prices implied by the multiples of each company's sector peers."""
    return research.peer_valuation(Workspace(spark, root, persist=("valued_history",)).valued_history)


def loss_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a loss in the next fiscal year per company and year."""
    base = Workspace(spark, root).base.select("CNPJ_CIA", "ANO", "LUCRO_FINAL", "FCO", "PATRIMONIO_LIQUIDO")
    return research.loss_forecast(materialise(base, "loss_traits"))
