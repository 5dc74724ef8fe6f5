"""Quote cleaning, yearly prices, valuation and quality rules on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import prices, quality, valuation
from ledgerlens.sources import schemas

NAN = float("nan")
F1 = dt.datetime(2026, 1, 10)
F2 = dt.datetime(2026, 1, 20)


def _q(symbol, day, close, fetched=F1, adj=1.0, volume=10.0, open_=1.0, high=2.0, low=0.5):
    return (symbol, day, open_, high, low, close, adj, volume, fetched)


def test_quote_ingest_latest_fetch_and_repairs(spark):
    rows = [
        _q("AAAA3.SA", "2024-01-02", 10.0),
        _q("AAAA3.SA", "2024-01-02", 10.0),
        _q("AAAA3.SA", "2024-01-03", 11.0),
        _q("AAAA3.SA", "2024-01-03", NAN, fetched=F2),
        _q("AAAA3.SA", "2024-01-04", NAN),
        _q("AAAA3.SA", "2024-01-05", 12.0, adj=None, volume=None, open_=NAN),
        _q("AAAA3.SA", "2024-01-08", 13.0, adj=NAN, volume=NAN),
        _q("AAAA3.SA", "2024-01-09", 14.0),
        _q("AAAA3.SA", "2024-01-09", 15.0, fetched=F2),
    ]
    clean = prices.quote_ingest(spark.createDataFrame(rows, schemas.QUOTE_ROWS))
    got = {str(r["DATA"]): r for r in clean.collect()}
    assert sorted(got) == ["2024-01-02", "2024-01-05", "2024-01-08", "2024-01-09"]
    assert got["2024-01-05"]["FECHAMENTO_AJUSTADO"] == 12.0 and got["2024-01-05"]["VOLUME"] == 0.0
    assert got["2024-01-05"]["ABERTURA"] is None
    assert got["2024-01-08"]["FECHAMENTO_AJUSTADO"] == 13.0 and got["2024-01-08"]["VOLUME"] == 0.0
    assert got["2024-01-09"]["FECHAMENTO"] == 15.0
    assert got["2024-01-02"]["TICKER"] == "AAAA3"
    latest = prices.latest_close(clean).first()
    assert (str(latest["DATA_COTACAO"]), latest["PRECO_ATUAL"]) == ("2024-01-09", 15.0)


def _clean(spark, rows):
    return spark.createDataFrame(
        [(t, dt.date.fromisoformat(d), 1.0, h, lo, c, a, v) for t, d, c, v, a, h, lo in rows],
        "TICKER string, DATA date, ABERTURA double, MAXIMA double, MINIMA double, FECHAMENTO double, "
        "FECHAMENTO_AJUSTADO double, VOLUME double",
    )


def test_yearly_prices(spark):
    clean = _clean(
        spark,
        [
            ("X", "2022-12-20", 42.0, 1e6, 40.0, 50.0, 1.0),
            ("X", "2022-01-10", 30.0, 2e6, 30.0, 50.0, 1.0),
            ("X", "2022-06-10", 35.0, 0.0, 35.0, 50.0, 1.0),
            ("X", "2023-01-10", 10.015, 1.0, 10.0, 50.0, 1.0),
        ],
    )
    got = {r["ANO"]: r for r in prices.yearly_prices(clean).collect()}
    assert got[2022]["PRECO_FIM_ANO"] == 42.0
    assert got[2022]["PRECO_MEDIO_ANO"] == pytest.approx(35.67)
    assert got[2022]["VOLUME_MEDIO"] == 1e6
    returns = {r["ANO"]: r["RETORNO"] for r in prices.annual_returns(clean).collect()}
    assert returns == {2023: pytest.approx(10.0 / 40.0 - 1)}


def test_quote_anomalies(spark):
    clean = _clean(
        spark,
        [
            ("X", "2022-01-03", 5.0, 1.0, 5.0, 4.0, 6.0),
            ("X", "2022-01-04", 0.0, 1.0, 0.0, 1.0, 0.0),
            ("X", "2022-01-05", 2.0, 1.0, 2.0, None, 1.0),
            ("X", "2022-01-06", 2.0, 1.0, 2.0, 3.0, 1.0),
        ],
    )
    got = {str(r["DATA"]): r["PROBLEMAS"] for r in prices.quote_anomalies(clean).collect()}
    assert got == {
        "2022-01-03": ["HIGH_BELOW_LOW", "CLOSE_ABOVE_HIGH", "CLOSE_BELOW_LOW"],
        "2022-01-04": ["NON_POSITIVE_CLOSE"],
    }


def test_share_classes(spark):
    df = spark.createDataFrame([(t,) for t in ["PETR3", "PETR4", "CRPG6", "SAPR11", "MRSA3B"]], "TICKER string")
    got = [r[0] for r in df.select(valuation.share_class(F.col("TICKER"))).collect()]
    assert got == ["ON", "PN", "PN", "UNIT", "PN"]


HIST = (
    "TICKER string, CNPJ_CIA string, ANO int, CATEGORIA string, QTDE_ACOES double, QTDE_ON double, QTDE_PN double, "
    "LUCRO_LIQUIDO double, PATRIMONIO_LIQUIDO double, RECEITA_LIQUIDA double, EBITDA double, DIVIDA_LIQUIDA double, "
    "PRECO_FIM_ANO double"
)


def test_consolidated_market_cap(spark):
    rows = [
        ("PETR3", "P", 2024, "INDUSTRIAL", 1.2888732761e10, 7442231382.0, 5446501379.0, 1.0, 1.0, 1.0, 1.0, 0.0, 39.41),
        ("PETR4", "P", 2024, "INDUSTRIAL", 1.2888732761e10, 7442231382.0, 5446501379.0, 1.0, 1.0, 1.0, 1.0, 0.0, 36.19),
    ]
    got = [r["MARKET_CAP"] for r in valuation.value_at(spark.createDataFrame(rows, HIST), "PRECO_FIM_ANO").collect()]
    expected = round(7442231382 * 39.41 + 5446501379 * 36.19)
    assert got == [pytest.approx(expected), pytest.approx(expected)]


def test_multiples(spark):
    rows = [
        ("A3", "A", 2024, "INDUSTRIAL", 1e6, None, None, 5e6, 2e7, 1e8, 1.5e7, 1e7, 50.0),
        ("B3", "B", 2024, "FINANCEIRO", 1e6, None, None, 5e6, 2e7, 1e8, 1.5e7, 1e7, 50.0),
        ("C3", "C", 2024, "INDUSTRIAL", 1e6, None, None, 0.0, -1.0, 1e8, 1.5e7, 1e7, 50.0),
    ]
    got = {r["TICKER"]: r for r in valuation.value_at(spark.createDataFrame(rows, HIST), "PRECO_FIM_ANO").collect()}
    a = got["A3"]
    assert (a["MARKET_CAP"], a["P_L"], a["P_VP"], a["P_RECEITA"], a["EV_EBITDA"], a["EARNINGS_YIELD"]) == (
        5e7,
        10.0,
        2.5,
        0.5,
        4.0,
        0.1,
    )
    assert got["B3"]["EV_EBITDA"] is None and got["B3"]["P_RECEITA"] == 0.5
    assert got["C3"]["P_L"] is None and got["C3"]["EARNINGS_YIELD"] is None and got["C3"]["P_VP"] is None


def test_snapshot_without_quotes_uses_year_end_price(spark):
    rows = [
        ("A3", "A", y, "INDUSTRIAL", 1e6, None, None, 5e6, 2e7, 1e8, 1.5e7, 1e7, p)
        for y, p in [(2022, 20.0), (2023, 25.0), (2024, 30.0)]
    ]
    hist = spark.createDataFrame(rows, HIST)
    for c in ("RAZAO_CVM", "LPA", "VPA", "ROE", "ROA", "ROIC", "MARGEM_LIQUIDA", "MARGEM_EBITDA"):
        hist = hist.withColumn(c, F.lit(None).cast("string" if c == "RAZAO_CVM" else "double"))
    no_quotes = spark.createDataFrame([], "TICKER string, DATA_COTACAO date, PRECO_ATUAL double")
    snap = valuation.current_snapshot(hist, no_quotes, F.lit("2026-01-10")).collect()
    assert len(snap) == 1
    assert (snap[0]["ANO_REFERENCIA"], snap[0]["PRECO_ATUAL"], str(snap[0]["DATA_COTACAO"])) == (2024, 30.0, "2026-01-10")
    assert snap[0]["MARKET_CAP_ATUAL"] == 3e7


QHIST = "TICKER string, ANO int, PRECO_FIM_ANO double"


def _flagged(spark, rows, year=2026):
    hist = spark.createDataFrame(rows, QHIST)
    return {
        r["TICKER"]: r
        for r in quality.ticker_checks(quality.history_stats(hist), quality.missing_years(hist), F.lit(year)).collect()
    }


def _flags(row):
    return [f["FLAG"] for f in row["_flags"]]


def test_missing_years_and_flags(spark):
    rows = [("GAP3", y, 1.0) for y in (2020, 2023, 2025)]
    rows += [("ONE3", 2025, 1.0)]
    rows += [("STL3", y, 1.0 if y <= 2023 else None) for y in (2022, 2023, 2024)]
    rows += [("OK3", y, 1.0 if y <= 2024 else None) for y in (2022, 2023, 2024, 2025)]
    rows += [("CYRE4", 2025, None), ("SAPR11", 2025, None), ("ARND3", 2025, None), ("MRSA3B", 2025, None)]
    rows += [("OLD3", y, 1.0) for y in (2020, 2021, 2022, 2023)]
    got = _flagged(spark, rows)
    assert got["GAP3"]["ANOS_FALTANTES"] == [2021, 2022, 2024]
    assert got["ONE3"]["ANOS_FALTANTES"] == []
    assert "YAHOO_STALE" not in _flags(got["OK3"])
    assert _flags(got["STL3"]) == ["LIKELY_DELISTED"]
    assert "TICKER_MAY_BE_WRONG" in _flags(got["CYRE4"])
    assert "TICKER_MAY_BE_WRONG" in _flags(got["SAPR11"])
    assert "TICKER_MAY_BE_WRONG" not in _flags(got["ARND3"])
    assert "TICKER_MAY_BE_WRONG" not in _flags(got["MRSA3B"])
    assert _flags(got["OLD3"]) == ["LIKELY_DELISTED"]
    stale = _flagged(spark, [("S3", y, 1.0 if y <= 2022 else None) for y in (2021, 2022, 2023, 2024)], year=2025)
    assert _flags(stale["S3"]) == ["YAHOO_STALE"]


def test_report_severity(spark):
    hist_rows = [("GOOD3", y, 1.0) for y in range(2010, 2026)] + [("BAD3", 2025, None)]
    hist = spark.createDataFrame(hist_rows, QHIST)
    checks = quality.ticker_checks(quality.history_stats(hist), quality.missing_years(hist), F.lit(2026))
    ident = spark.createDataFrame([("GOOD3", "INDUSTRIAL", "G"), ("BAD3", "INDUSTRIAL", "B")], "TICKER string, CATEGORIA string, RAZAO_CVM string")
    quoted = spark.createDataFrame([("GOOD3",)], "TICKER string")
    last = spark.createDataFrame([("GOOD3", 1.0), ("BAD3", None)], "TICKER string, PRECO_FIM_ANO double")
    report = quality.quality_report(checks, ident, quoted, last)
    got = {r["TICKER"]: r for r in report.collect()}
    assert (got["GOOD3"]["SEVERIDADE"], got["GOOD3"]["FLAGS"], got["GOOD3"]["DETALHES"]) == ("OK", "", "")
    assert got["BAD3"]["SEVERIDADE"] == "HIGH"
    assert got["BAD3"]["FLAGS"] == "NO_YAHOO_HISTORY,RECENT_LISTING"
    assert got["BAD3"]["TEM_PRECO_ATUAL"] is False and got["GOOD3"]["TEM_PRECO_ATUAL"] is True
    summary = quality.severity_summary(report).first()
    assert (summary["TOTAL"], summary["N_OK"], summary["N_HIGH"], summary["PCT_HIGH"]) == (2, 1, 1, 50.0)
    order = [r["TICKER"] for r in quality.report_order(report).collect()]
    assert order == ["BAD3", "GOOD3"]


def test_panel_audit(spark):
    panel = spark.createDataFrame(
        [("A", 2010, 6.0, 0.0), ("A", 2012, 0.1, 1.0), ("A", 2015, 0.1, None), ("B", 2010, -7.0, 5.0)],
        "TICKER string, ANO int, ROE double, RECEITA_LIQUIDA double",
    )
    r = quality.panel_audit(panel).first()
    assert (r["GAPS_COUNT"], r["TICKERS_WITH_GAPS"], r["ROE_OUTLIERS"], r["ZERO_REVENUE_PCT"]) == (2, 1, 2, 50.0)
    empty = quality.panel_audit(panel.limit(0)).first()
    assert (empty["GAPS_COUNT"], empty["ZERO_REVENUE_PCT"]) == (0, 0.0)
