"""Every query with a DuckDB restatement returns the same rows as Spark.

Runs on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import fundamentals, market, quality, refresh, research, statements
from ledgerlens.plans.duckdb_sql import SQL
from tests.compare import diff_rows, duckdb_over

JOBS = {
    "file_provenance": statements.file_provenance,
    "header_check": statements.header_check,
    "typed_lines": statements.typed_lines,
    "filing_dedup": statements.filing_dedup,
    "statement_ingest": statements.statement_ingest,
    "facts_refresh": statements.facts_refresh,
    "restatement_changes": statements.restatement_changes,
    "scope_mix": statements.scope_mix,
    "share_count_ingest": statements.share_count_ingest,
    "share_dilution": statements.share_dilution,
    "sector_registry_load": fundamentals.sector_registry_load,
    "ticker_map_load": fundamentals.ticker_map_load,
    "account_text_rules": fundamentals.account_text_rules,
    "account_labels": fundamentals.account_labels,
    "account_pivot": fundamentals.account_pivot,
    "insurer_cash": fundamentals.insurer_cash,
    "net_income": fundamentals.net_income,
    "unmapped_accounts": fundamentals.unmapped_accounts,
    "account_tree_check": fundamentals.account_tree_check,
    "registry_coverage": fundamentals.registry_coverage,
    "core_ratios": fundamentals.core_ratios,
    "cash_flow_items": fundamentals.cash_flow_items,
    "debt_ratios": fundamentals.debt_ratios,
    "ebitda_roic": fundamentals.ebitda_roic,
    "altman_z": fundamentals.altman_z,
    "efficiency_ratios": fundamentals.efficiency_ratios,
    "sector_ratio_medians": fundamentals.sector_ratio_medians,
    "peer_ranks": fundamentals.peer_ranks,
    "piotroski_fscore": fundamentals.piotroski_fscore,
    "beneish_mscore": fundamentals.beneish_mscore,
    "yoy_growth": fundamentals.yoy_growth,
    "cagr_growth": fundamentals.cagr_growth,
    "rolling_factors": fundamentals.rolling_factors,
    "indicator_history": fundamentals.indicator_history,
    "quote_ingest": market.quote_ingest,
    "quote_coverage": market.quote_coverage,
    "yearly_prices": market.yearly_prices,
    "latest_close": market.latest_close,
    "quote_anomalies": market.quote_anomalies,
    "annual_returns": market.annual_returns,
    "ticker_fundamentals": market.ticker_fundamentals,
    "share_class_prices": market.share_class_prices,
    "market_cap": market.market_cap,
    "per_share_multiples": market.per_share_multiples,
    "ev_multiples": market.ev_multiples,
    "historical_valuation": market.historical_valuation,
    "valued_indicator_history": market.valued_indicator_history,
    "latest_fiscal_year": market.latest_fiscal_year,
    "dividend_yield": market.dividend_yield,
    "value_screen": market.value_screen,
    "history_stats": quality.history_stats,
    "missing_years": quality.missing_years,
    "quality_flags": quality.quality_flags,
    "quality_report": quality.quality_report,
    "severity_summary": quality.severity_summary,
    "flag_counts": quality.flag_counts,
    "high_severity_tickers": quality.high_severity_tickers,
    "panel_audit": quality.panel_audit,
    "coverage_figures": quality.coverage_figures,
    "requested_quotes": market.requested_quotes,
    "fact_timeline": statements.fact_timeline,
    "daily_multiples": market.daily_multiples,
    "screen_backtest": market.screen_backtest,
    "quality_by_year": quality.quality_by_year,
    "rule_change_impact": fundamentals.rule_change_impact,
    "rule_usage": fundamentals.rule_usage,
    "history_refresh": refresh.history_refresh,
    "requested_facts": statements.requested_facts,
    "missed_sessions": market.missed_sessions,
    "price_risk": market.price_risk,
    "market_cap_check": market.market_cap_check,
    "sector_overview": market.sector_overview,
    "run_metrics": quality.run_metrics,
    "peer_valuation": research.peer_valuation,
}


def test_every_restatement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = JOBS[name](spark, root)
    got = [tuple(r) for r in df.collect()]
    duck = duckdb_over(root).sql(SQL[name])
    assert list(df.columns) == list(duck.columns)
    assert diff_rows(got, duck.fetchall()) == []
