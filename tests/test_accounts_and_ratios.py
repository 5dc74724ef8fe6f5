"""Sector rules, account labels, net income and single-year ratios on small inputs."""

from __future__ import annotations

import pytest

from ledgerlens.functions import rules
from ledgerlens.operators import accounts, ratios
from ledgerlens.sources import schemas

ZERO_ACCOUNTS = {a: 0.0 for a in rules.ACCOUNT_COLUMNS}


def test_sector_classification(spark):
    rows = [
        ("1", "banco comercial"),
        ("2", "SEGURO DE VIDA"),
        ("3", "PREVIDENCIA PRIVADA"),
        ("4", "ALIMENTOS"),
        ("5", "Crédito Imobiliário"),
        ("6", "Securitizadora"),
        ("7", None),
        ("8", "  Seguradoras e Corretoras "),
        ("8", "Bancos"),
        (" 9 ", ""),
    ]
    reg = spark.createDataFrame([(c, "N", "2000-01-01", "ATIVO", s) for c, s in rows], schemas.COMPANY_REGISTRY)
    got = {r["CNPJ_CIA"]: (r["SETOR_ATIV"], r["CATEGORIA"]) for r in accounts.sector_registry(reg).collect()}
    assert got["1"] == ("BANCO COMERCIAL", "FINANCEIRO")
    assert got["2"][1] == "SEGURADORA"
    assert got["3"][1] == "SEGURADORA"
    assert got["4"][1] == "INDUSTRIAL"
    assert got["5"] == ("CREDITO IMOBILIARIO", "FINANCEIRO")
    assert got["6"][1] == "INDUSTRIAL"
    assert got["7"] == ("", "INDUSTRIAL")
    assert got["8"] == ("BANCOS", "FINANCEIRO")
    assert got["9"] == ("", "INDUSTRIAL")


def test_ticker_map_normalises_and_dedups(spark):
    rows = [
        ("1", "ABCD3", "Cia Ação "),
        ("1", "ABCD3", "Cia Ação "),
        ("1", " ABCD4", "CIA ACAO"),
        (None, None, None),
        ("2", "", "X"),
    ]
    got = sorted(tuple(r) for r in accounts.ticker_map(spark.createDataFrame(rows, schemas.TICKER_MAP)).collect())
    assert got == [("1", "ABCD3", "CIA ACAO"), ("1", "ABCD4", "CIA ACAO")]


FACTS = "CNPJ_CIA string, ANO int, CD_CONTA string, DS_CONTA string, VL_CONTA double, CATEGORIA string, SETOR_ATIV string"


def test_labels_rules_before_chart(spark, data_dir):
    chart = spark.read.parquet(f"{data_dir}/sf0.001/account_chart.parquet")
    facts = spark.createDataFrame(
        [
            ("B", 2020, "2.08", "x", 5.0, "FINANCEIRO", "BANCOS"),
            ("I", 2020, "2.08", "x", 5.0, "INDUSTRIAL", "X"),
            ("I", 2020, "6.01.01", "Depreciação e amortização", -3.0, "INDUSTRIAL", "X"),
            ("I", 2020, "6.01.02", "Ajuste de depreciação", 1.0, "INDUSTRIAL", "X"),
            ("I", 2020, "6.02.01", "Aquisição de Imobilizado", -7.0, "INDUSTRIAL", "X"),
            ("I", 2020, "6.03.01", "JUROS S/ CAPITAL PROPRIO", -1.0, "INDUSTRIAL", "X"),
            ("I", 2020, "6.03.02", "  dividendos pagos ", -2.0, "INDUSTRIAL", "X"),
            ("S", 2020, "3.05", "Resultado Antes do Resultado Financeiro", 9.0, "SEGURADORA", "SEGUROS"),
            ("I", 2020, "3.05", "Resultado Antes do Resultado Financeiro", 9.0, "INDUSTRIAL", "X"),
        ],
        FACTS,
    )
    got = {(r["CNPJ_CIA"], r["CD_CONTA"]): r["CONTA"] for r in accounts.account_labels(facts, chart).collect()}
    assert got[("B", "2.08")] == "PATRIMONIO_LIQUIDO"
    assert ("I", "2.08") not in got
    assert got[("I", "6.01.01")] == "DEPREC_AMORT"
    assert ("I", "6.01.02") not in got
    assert got[("I", "6.02.01")] == "CAPEX_VAL"
    assert ("I", "6.03.01") not in got
    assert got[("I", "6.03.02")] == "DIVIDENDOS_PAGOS"
    assert got[("S", "3.05")] == "EBIT"
    assert got[("I", "3.05")] == "EBIT"


def _pivot(spark, category, **values):
    row = {"CNPJ_CIA": "C", "ANO": 2020, "CATEGORIA": category, "SETOR_ATIV": "S", **ZERO_ACCOUNTS, **values}
    cols = ["CNPJ_CIA", "ANO", "CATEGORIA", "SETOR_ATIV", *rules.ACCOUNT_COLUMNS]
    schema = "CNPJ_CIA string, ANO int, CATEGORIA string, SETOR_ATIV string, " + ", ".join(
        f"{a} double" for a in rules.ACCOUNT_COLUMNS
    )
    return spark.createDataFrame([tuple(row[c] for c in cols)], schema)


@pytest.mark.parametrize(
    "lines, expected",
    [
        ({"LUCRO_LIQUIDO": 1e9, "LUCRO_CONTROLADORA": -5e8}, -5e8),
        ({"LUCRO_LIQUIDO": 2e9}, 2e9),
        ({"LUCRO_LIQUIDO": 1.5e9, "LUCRO_CONTROLADORA": 0.0}, 1.5e9),
        ({"LUCRO_LIQUIDO_BCO": 42e9, "LUCRO_CONTROLADORA_BCO": 41e9}, 41e9),
        ({}, 0.0),
    ],
)
def test_net_income(spark, lines, expected):
    got = _pivot(spark, "INDUSTRIAL", **lines).select(accounts.net_income().alias("NI")).first()["NI"]
    assert got == expected


def test_insurer_cash(spark):
    df = _pivot(spark, "SEGURADORA", CAIXA_EQUIVALENTES=1.0, APLICACOES_CP=2.0, APLICACOES_LP=4.0)
    assert df.select(accounts.insurer_cash().alias("c")).first()["c"] == 7.0
    df = _pivot(spark, "INDUSTRIAL", CAIXA_EQUIVALENTES=1.0, APLICACOES_CP=2.0, APLICACOES_LP=4.0)
    assert df.select(accounts.insurer_cash().alias("c")).first()["c"] == 1.0


SAMPLE = dict(
    LUCRO_CONTROLADORA=100.0,
    PATRIMONIO_LIQUIDO=600.0,
    ATIVO_TOTAL=1000.0,
    RECEITA_LIQUIDA=800.0,
    DIVIDA_LP=200.0,
    DIVIDA_CP=100.0,
    FCO=110.0,
    FCI=-30.0,
    RESULTADO_BRUTO=300.0,
    EBIT=150.0,
    CAPEX_VAL=-40.0,
    DEPREC_AMORT=-20.0,
    DIVIDENDOS_PAGOS=-30.0,
    ATIVO_CIRCULANTE=500.0,
    PASSIVO_CIRCULANTE=100.0,
    CAIXA_EQUIVALENTES=80.0,
)


def _ratios(spark, category, **over):
    pivot = _pivot(spark, category, **{**SAMPLE, **over})
    shares = spark.createDataFrame([("C", 2020, 100.0, 60.0, 40.0)], "CNPJ_CIA string, ANO int, QTDE_ACOES double, QTDE_ON double, QTDE_PN double")
    base = ratios.ratio_base(pivot, shares)
    return ratios.single_year_ratios(base).withColumns(ratios.efficiency_columns()).first()


def test_industrial_ratios(spark):
    r = _ratios(spark, "INDUSTRIAL")
    assert r["ROE"] == pytest.approx(1 / 6)
    assert r["ROA"] == pytest.approx(0.1)
    assert (r["LPA"], r["VPA"]) == (1.0, 6.0)
    assert (r["MARGEM_BRUTA"], r["MARGEM_EBIT"], r["MARGEM_LIQUIDA"]) == (0.375, 0.1875, 0.125)
    assert r["FCL"] == 70.0 and r["PAYOUT"] == pytest.approx(0.3)
    assert r["EBITDA"] == 170.0
    assert r["ROIC"] == pytest.approx(0.11)
    assert r["ALTMAN_Z"] == pytest.approx(7.163, abs=1e-3)
    assert r["LIQUIDEZ_CORRENTE"] == 5.0
    assert r["DIVIDA_TOTAL"] == 300.0 and r["DIVIDA_LIQUIDA"] == 220.0


def test_bank_ratios(spark):
    r = _ratios(spark, "FINANCEIRO")
    assert r["FCL"] == 80.0
    assert r["CAPEX"] is None and r["DIVIDA_TOTAL"] is None and r["ROIC"] is None
    assert r["MARGEM_FCO"] is None and r["SUSTAINABLE_GROWTH"] is not None


def test_insurer_ratios(spark):
    r = _ratios(spark, "SEGURADORA")
    assert r["DIVIDA_TOTAL"] == 0.0 and r["DIVIDA_PL"] == 0.0
    assert r["ALTMAN_Z"] is None and r["LIQUIDEZ_CORRENTE"] is None


def test_altman_and_efficiency_cases(spark):
    r = _ratios(
        spark,
        "INDUSTRIAL",
        ATIVO_CIRCULANTE=1e5,
        PASSIVO_CIRCULANTE=5e5,
        ATIVO_TOTAL=1e6,
        PATRIMONIO_LIQUIDO=-2e5,
        EBIT=-5e4,
    )
    assert r["ALTMAN_Z"] == pytest.approx(-3.787, abs=1e-3)
    r = _ratios(spark, "INDUSTRIAL", CONTAS_A_RECEBER=200.0, RECEITA_LIQUIDA=1000.0, PASSIVO_CIRCULANTE=200.0)
    assert r["PMR"] == pytest.approx(73.0)
    assert r["ROCE"] == pytest.approx(0.1875)
    r = _ratios(spark, "INDUSTRIAL", CAPEX_VAL=-150.0, DEPREC_AMORT=-100.0)
    assert r["REINVESTMENT_RATE"] == pytest.approx(1.5)
    r = _ratios(spark, "INDUSTRIAL", DEPREC_AMORT=0.0)
    assert r["REINVESTMENT_RATE"] is None
    r = _ratios(spark, "INDUSTRIAL", ATIVO_TOTAL=100.0, PASSIVO_CIRCULANTE=200.0)
    assert r["ROCE"] is None


@pytest.mark.parametrize(
    "roe, payout, expected",
    [(0.2, 0.4, 0.12), (0.15, 1.5, 0.0), (0.15, -0.1, 0.15), (None, 0.4, None), (0.2, None, None)],
)
def test_sustainable_growth(spark, roe, payout, expected):
    df = spark.createDataFrame([("INDUSTRIAL", roe, payout)], "CATEGORIA string, ROE double, PAYOUT double")
    col = ratios.efficiency_columns()["SUSTAINABLE_GROWTH"]
    got = df.select(col.alias("g")).first()["g"]
    assert got == (pytest.approx(expected) if expected is not None else None)


def test_tree_check(spark):
    facts = spark.createDataFrame(
        [
            ("A", 2020, "1", 10.0),
            ("A", 2020, "1.01", 4.0),
            ("A", 2020, "1.02", 5.0),
            ("A", 2020, "1.01.01", None),
            ("A", 2020, "1.01.01.01", 3.0),
            ("A", 2020, "2.01", 1.0),
            ("A", 2021, "1.01", 1.0),
        ],
        "CNPJ_CIA string, ANO int, CD_CONTA string, VL_CONTA double",
    )
    got = {(r["ANO"], r["CD_CONTA"]): tuple(r)[3:] for r in accounts.account_tree_check(facts).collect()}
    assert got == {
        (2020, "1"): (10.0, 2, 9.0, 1.0),
        (2020, "1.01"): (4.0, 1, None, None),
        (2020, "1.01.01"): (None, 1, 3.0, None),
    }


def test_pivot_without_fact_level_registry_join_equals_labelled_pivot(spark, data_dir):
    from ledgerlens.plans.workspace import Workspace
    from tests.compare import diff_rows

    w = Workspace(spark, f"{data_dir}/odd")
    direct = accounts.account_pivot(accounts.account_labels(w.facts_with_category, w.chart))
    late = accounts.company_account_sums(w.facts, w.sectors, w.chart)
    assert direct.columns == late.columns
    assert diff_rows([tuple(r) for r in late.collect()], [tuple(r) for r in direct.collect()]) == []
