"""Multi-year scores and growth over small company panels, with results worked out by hand."""

from __future__ import annotations

import pytest

from ledgerlens.operators import trends

COLUMNS = sorted({*trends.FSCORE_LAGS, *trends.BENEISH_LAGS, *trends.GROWTH_LAGS, "FCO", "ACCRUALS"})
SCHEMA = "CNPJ_CIA string, ANO int, CATEGORIA string, " + ", ".join(f"{c} double" for c in COLUMNS)


def scored(spark, years: dict[int, dict], category: str = "INDUSTRIAL") -> dict:
    """Scores and growth per year of one made-up company."""
    rows = [("A", year, category, *[values.get(c) for c in COLUMNS]) for year, values in years.items()]
    lagged = trends.with_lags(spark.createDataFrame(rows, SCHEMA))
    scores = {"F_SCORE": trends.piotroski_column(), "BENEISH_M": trends.beneish_column("DIVIDA_TOTAL")}
    return {r["ANO"]: r for r in lagged.withColumns(scores).withColumns(trends.growth_columns()).collect()}


# One unit of everything: a later year that equals it meets ROA > 0, FCO > 0 and "no new shares" only.
FLAT = dict(ROA=1.0, FCO=1.0, LUCRO_FINAL=1.0, ALAVANCAGEM_LP=1.0, LIQUIDEZ_CORRENTE=1.0, QTDE_ACOES=1.0, MARGEM_BRUTA=1.0, GIRO_ATIVO=1.0)


@pytest.mark.parametrize(
    ("change", "points"),
    [
        ({}, 3),
        ({"QTDE_ACOES": 2.0}, 2),
        ({"QTDE_ACOES": None}, 2),
        ({"ROA": 2.0}, 4),
        ({"ROA": None}, 2),
        ({"FCO": 2.0}, 4),
        ({"ALAVANCAGEM_LP": 0.5, "LIQUIDEZ_CORRENTE": 2.0, "MARGEM_BRUTA": 2.0, "GIRO_ATIVO": 2.0}, 7),
        ({"ROA": -1.0, "FCO": -2.0, "QTDE_ACOES": 3.0}, 0),
    ],
)
def test_piotroski_counts_each_criterion(spark, change, points):
    # The year before is missing: the previous row counts, not the previous calendar year.
    got = scored(spark, {2015: FLAT, 2017: FLAT | change})
    assert got[2015]["F_SCORE"] is None
    assert got[2017]["F_SCORE"] == points


def test_piotroski_only_for_industrials(spark):
    assert scored(spark, {2015: FLAT, 2016: FLAT}, "FINANCEIRO")[2016]["F_SCORE"] is None


def test_beneish_of_an_unchanged_company(spark):
    # All seven indices are 1, so the score is -4.84 + 2.36 plus 4.679 times accruals over assets.
    same = dict(CONTAS_A_RECEBER=2.0, RECEITA_LIQUIDA=8.0, MARGEM_BRUTA=0.5, ATIVO_CIRCULANTE=3.0, IMOBILIZADO=3.0)
    same |= dict(ATIVO_TOTAL=10.0, DEPREC_AMORT=-1.0, DESPESAS_OPERACIONAIS=-2.0, DIVIDA_TOTAL=4.0, ACCRUALS=1.0)
    doubled = {name: value if name == "MARGEM_BRUTA" else 2 * value for name, value in same.items()}
    got = scored(spark, {2015: same, 2016: same, 2017: doubled, 2018: doubled | {"DIVIDA_TOTAL": None}})
    assert got[2015]["BENEISH_M"] is None
    assert got[2016]["BENEISH_M"] == pytest.approx(-2.48 + 0.4679)
    # Twice the size with equal ratios only doubles the sales index (weight 0.892).
    assert got[2017]["BENEISH_M"] == pytest.approx(-2.48 + 0.4679 + 0.892)
    assert got[2018]["BENEISH_M"] is None


def test_compound_growth_counts_rows(spark):
    # 8 to 27 over three rows is 50% each, whatever years lie between; 1 to 32 over five is 100%.
    three = scored(spark, {year: {"RECEITA_LIQUIDA": v} for year, v in {2010: 8.0, 2011: 0.0, 2014: -3.0, 2019: 27.0}.items()})
    assert three[2019]["CAGR_RECEITA_3A"] == pytest.approx(0.5)
    assert three[2019]["CAGR_RECEITA_5A"] is None and three[2014]["CAGR_RECEITA_3A"] is None
    five = scored(spark, {2010 + i: {"LUCRO_FINAL": 2.0**i} for i in range(6)})
    assert five[2015]["CAGR_LUCRO_5A"] == pytest.approx(1.0)
    sunk = scored(spark, {2010 + i: {"LUCRO_FINAL": v} for i, v in enumerate([0.0, 1.0, 1.0, 1.0])})
    assert sunk[2013]["CAGR_LUCRO_3A"] is None


def test_rolling_factors(spark):
    # Five equal steps of d have a sample deviation of d times the root of 2.5.
    steady = {2010 + i: {"ROE": i / 10, "LUCRO_FINAL": 10.0 * (i + 1)} for i in range(5)}
    got = scored(spark, steady)
    assert got[2014]["EARNINGS_STABILITY"] == pytest.approx(0.1 * 2.5**0.5)
    assert got[2014]["VOL_LUCRO"] == pytest.approx(10 * 2.5**0.5 / 30)
    assert got[2013]["EARNINGS_STABILITY"] is None
    holed = scored(spark, steady | {2012: {"ROE": None, "LUCRO_FINAL": -500.0}})
    assert holed[2014]["EARNINGS_STABILITY"] is None and holed[2014]["VOL_LUCRO"] is None


def test_yearly_changes(spark):
    first = {"RECEITA_LIQUIDA": 4.0, "LUCRO_FINAL": 2.0, "ROE": 0.25, "MARGEM_LIQUIDA": 0.5, "FCO": 3.0}
    second = {"RECEITA_LIQUIDA": 5.0, "LUCRO_FINAL": -1.0, "ROE": 0.5, "MARGEM_LIQUIDA": None, "FCO": 3.0}
    got = scored(spark, {2015: first, 2016: second, 2017: first})
    assert got[2015]["DELTA_ROE"] is None and got[2015]["CASH_CONVERSION"] == 1.5
    assert (got[2016]["CRESC_RECEITA_YOY"], got[2016]["CRESC_LUCRO_YOY"], got[2016]["DELTA_ROE"]) == (0.25, -1.5, 0.25)
    assert got[2016]["CASH_CONVERSION"] is None and got[2016]["DELTA_MARGEM"] is None
    assert got[2017]["CRESC_LUCRO_YOY"] is None
