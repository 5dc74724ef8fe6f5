"""Jobs over quotes, yearly prices, valuation and the current snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import filings, prices, valuation
from ledgerlens.plans.workspace import Workspace
from ledgerlens.sources.files import wide_quotes_to_rows
from ledgerlens.sources.storage import materialise

FUNDAMENTALS_COLUMNS = (
    "TICKER",
    "ANO",
    "CNPJ_CIA",
    "RAZAO_CVM",
    "CATEGORIA",
    "QTDE_ACOES",
    "QTDE_ON",
    "QTDE_PN",
    "PATRIMONIO_LIQUIDO",
    "PROVENTOS",
    "RECEITA_LIQUIDA",
    "LUCRO_LIQUIDO",
    "EBITDA",
    "DIVIDA_LIQUIDA",
    "ROE",
    "PRECO_FIM_ANO",
)
VALUATION_OUTPUT = (
    "TICKER",
    "ANO",
    "CNPJ_CIA",
    "CATEGORIA",
    "PROVENTOS",
    "PRECO_FIM_ANO",
    "PRECO_MEDIO_ANO",
    "VOLUME_MEDIO",
    "MARKET_CAP",
    "P_L",
    "EARNINGS_YIELD",
    "P_VP",
    "P_RECEITA",
    "EV_EBITDA",
    "EV_RECEITA",
)


def quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The clean quote store, written as Parquet and read back."""
    return materialise(prices.quote_ingest(Workspace(spark, root).landed.quote_rows), "quote_store")


def quote_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Mapped tickers without any clean quote."""
    w = Workspace(spark, root)
    return prices.quote_coverage(w.tickers, w.clean_quotes)


def requested_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Clean quotes of the tickers in the ticker map."""
    w = Workspace(spark, root)
    return prices.requested_quotes(w.tickers, w.clean_quotes)


def wide_quote_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows from a vendor's wide frame."""
    return wide_quotes_to_rows(Workspace(spark, root).landed.wide_quotes)


def yearly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Year-end close, mean close and mean volume per ticker and year."""
    return Workspace(spark, root).yearly_prices


def latest_close(spark: SparkSession, root: str) -> DataFrame:
    """Latest clean close per ticker."""
    return prices.latest_close(Workspace(spark, root).clean_quotes)


def quote_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Clean quotes with inconsistent high, low and close."""
    return prices.quote_anomalies(Workspace(spark, root).clean_quotes)


def annual_returns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-year total return from adjusted closes."""
    return prices.annual_returns(Workspace(spark, root).clean_quotes)


def approx_distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct quoted tickers per year."""
    return prices.approx_distinct_tickers(Workspace(spark, root).clean_quotes)


def ticker_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-by-year fundamentals with the year-end price."""
    return Workspace(spark, root).priced_history.select(*FUNDAMENTALS_COLUMNS)


def share_class_prices(spark: SparkSession, root: str) -> DataFrame:
    """Year-end price of each share class of the ticker's company."""
    fundamentals = Workspace(spark, root).priced_history.select(*FUNDAMENTALS_COLUMNS)
    return valuation.class_prices(fundamentals, "PRECO_FIM_ANO").select(
        "TICKER", "ANO", "CLASSE", "PRECO_ON", "PRECO_PN", "PRECO_UNIT"
    )


def _valued(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return Workspace(spark, root).valued_history.select("TICKER", "ANO", *cols)


def market_cap(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated year-end market value per ticker and year."""
    return _valued(spark, root, "MARKET_CAP")


def per_share_multiples(spark: SparkSession, root: str) -> DataFrame:
    """P/E, earnings yield and P/BV at the year-end price."""
    return _valued(spark, root, "P_L", "EARNINGS_YIELD", "P_VP")


def ev_multiples(spark: SparkSession, root: str) -> DataFrame:
    """Price-to-sales and EV multiples at the year-end price."""
    return _valued(spark, root, "P_RECEITA", "EV_EBITDA", "EV_RECEITA")


def historical_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Yearly prices and multiples for every ticker-year, written once as Parquet."""
    return Workspace(spark, root, persist=("valued_history",)).valued_history.select(*VALUATION_OUTPUT)


def valued_indicator_history(spark: SparkSession, root: str) -> DataFrame:
    """The 83-column history: indicators, yearly prices and year-end multiples."""
    return Workspace(spark, root, persist=("valued_history",)).valued_history


def latest_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    """Latest fiscal year per ticker and its year-end price."""
    return valuation.latest_fiscal_year(Workspace(spark, root).priced_history)


def current_snapshot(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Valuation snapshot per ticker at the latest close; the quotes are cleaned once."""
    w = Workspace(spark, root, persist=("clean_quotes",), as_of=as_of)
    return valuation.current_snapshot(w.valued_history, prices.latest_close(w.clean_quotes), w.as_of)


def dividend_yield(spark: SparkSession, root: str) -> DataFrame:
    """Dividends paid over consolidated year-end market value."""
    v = Workspace(spark, root).valued_history
    return v.filter((F.col("MARKET_CAP") > 0) & F.col("PROVENTOS").isNotNull()).select(
        "TICKER", "ANO", (F.col("PROVENTOS") / F.col("MARKET_CAP")).alias("DIVIDEND_YIELD")
    )


def value_screen(
    spark: SparkSession, root: str, min_f: int = 7, max_pl: float = 15.0, min_roe: float = 0.10
) -> DataFrame:
    """Tickers whose latest year has a high F-score, a low P/E and a high ROE."""
    v = Workspace(spark, root).valued_history
    w = Window.partitionBy("TICKER").orderBy(F.col("ANO").desc(), F.col("CNPJ_CIA").asc())
    latest = v.select("TICKER", "ANO", "CNPJ_CIA", "F_SCORE", "P_L", "ROE", F.row_number().over(w).alias("_r")).filter(
        F.col("_r") == 1
    )
    return latest.filter(valuation.meets_screen(min_f, max_pl, min_roe)).select("TICKER", "ANO", "F_SCORE", "P_L", "ROE")


def screen_backtest(
    spark: SparkSession, root: str, min_f: int = 7, max_pl: float = 15.0, min_roe: float = 0.10
) -> DataFrame:
    """What the value screen's picks of each past year returned over the following twelve months."""
    w = Workspace(spark, root, persist=("clean_quotes",))
    return valuation.screen_backtest(w.valued_history, w.clean_quotes, valuation.meets_screen(min_f, max_pl, min_roe))


def daily_multiples(spark: SparkSession, root: str) -> DataFrame:
    """Multiples of every ticker and trading day from the latest fiscal year published by then."""
    w = Workspace(spark, root)
    known = valuation.known_fundamentals(w.history, filings.publication_times(w.dated_lines))
    return valuation.daily_multiples(w.clean_quotes, known)


def missed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading sessions that each ticker missed."""
    return prices.missed_sessions(Workspace(spark, root, persist=("clean_quotes",)).clean_quotes)


def price_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, market beta and deepest fall per ticker and year."""
    return prices.price_risk(Workspace(spark, root, persist=("clean_quotes",)).clean_quotes)


def market_cap_check(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated market value against price times total shares."""
    return valuation.market_cap_check(Workspace(spark, root).priced_history.select(*FUNDAMENTALS_COLUMNS))


def sector_overview(spark: SparkSession, root: str) -> DataFrame:
    """Yearly totals, price-to-earnings and revenue concentration of the market, each category and each sector."""
    w = Workspace(spark, root, persist=("facts",))
    return valuation.sector_overview(w.company, w.valued_history)
