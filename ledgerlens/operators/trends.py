"""Multi-year scores, growth and factors over a company's panel.

The panel is one row per company and fiscal year. ``x'`` is ``x`` in the
company's previous panel row ordered by year: the previous row, not the
previous calendar year. Every lag and rolling frame shares one window
specification, so Spark sorts each company's rows once; the panel is keyed by
company, whose rows are bounded by the years on file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.arith import sdiv
from ledgerlens.functions.memo import per_application

c = F.col


def _is(category: str) -> Column:
    """True on rows of ``category``."""
    return F.col("CATEGORIA") == F.lit(category)

FSCORE_LAGS = (
    "ROA",
    "ALAVANCAGEM_LP",
    "LIQUIDEZ_CORRENTE",
    "QTDE_ACOES",
    "MARGEM_BRUTA",
    "GIRO_ATIVO",
)
BENEISH_LAGS = (
    "CONTAS_A_RECEBER",
    "RECEITA_LIQUIDA",
    "MARGEM_BRUTA",
    "ATIVO_CIRCULANTE",
    "IMOBILIZADO",
    "ATIVO_TOTAL",
    "DEPREC_AMORT",
    "DESPESAS_OPERACIONAIS",
    "DIVIDA_TOTAL",
)
GROWTH_LAGS = ("RECEITA_LIQUIDA", "LUCRO_FINAL", "ROE", "MARGEM_LIQUIDA")


def panel_window(key: str = "CNPJ_CIA") -> Window:
    return Window.partitionBy(key).orderBy("ANO")


def prev(name: str) -> str:
    return f"{name}__prev"


def with_lags(panel: DataFrame, debt_column: str = "DIVIDA_TOTAL", key: str = "CNPJ_CIA") -> DataFrame:
    """Add previous-row values, 3- and 5-row lags and 5-row rolling statistics."""
    return panel.withColumns(lag_columns(debt_column, key))


@per_application
def lag_columns(debt_column: str = "DIVIDA_TOTAL", key: str = "CNPJ_CIA") -> dict[str, Column]:
    """The lag and rolling helper columns, all over one window per ``key``."""
    w = panel_window(key)
    frame = w.rowsBetween(-4, 0)
    lagged = dict.fromkeys(FSCORE_LAGS + tuple(debt_column if n == "DIVIDA_TOTAL" else n for n in BENEISH_LAGS) + GROWTH_LAGS)
    cols: dict[str, Column] = {prev(n): F.lag(n, 1).over(w) for n in lagged}
    for n in ("RECEITA_LIQUIDA", "LUCRO_FINAL"):
        cols[f"{n}__lag3"] = F.lag(n, 3).over(w)
        cols[f"{n}__lag5"] = F.lag(n, 5).over(w)

    def full(n: str) -> Column:
        return F.count(n).over(frame) == 5

    cols["ROE__std5"] = F.when(full("ROE"), F.stddev_samp("ROE").over(frame))
    cols["LUCRO_FINAL__std5"] = F.when(full("LUCRO_FINAL"), F.stddev_samp("LUCRO_FINAL").over(frame))
    cols["LUCRO_FINAL__mean5"] = F.when(full("LUCRO_FINAL"), F.avg("LUCRO_FINAL").over(frame))
    return cols


@per_application
def piotroski_column() -> Column:
    """Piotroski F-score for industrials with a previous row; null criteria score 0."""
    criteria = [
        c("ROA") > 0,
        c("FCO") > 0,
        c("ROA") > c(prev("ROA")),
        c("FCO") > c("LUCRO_FINAL"),
        c("ALAVANCAGEM_LP") < c(prev("ALAVANCAGEM_LP")),
        c("LIQUIDEZ_CORRENTE") > c(prev("LIQUIDEZ_CORRENTE")),
        c("QTDE_ACOES") <= c(prev("QTDE_ACOES")),
        c("MARGEM_BRUTA") > c(prev("MARGEM_BRUTA")),
        c("GIRO_ATIVO") > c(prev("GIRO_ATIVO")),
    ]
    points = None
    for crit in criteria:
        p = F.when(crit, F.lit(1)).otherwise(F.lit(0))
        points = p if points is None else points + p
    return F.when(_is(rules.INDUSTRIAL) & c(prev("ROA")).isNotNull(), points).cast("int")


@per_application
def beneish_column(debt_column: str = "DIVIDA_TOTAL") -> Column:
    """Beneish M-score for industrials; null when any term is null."""
    def cur(n: str) -> Column:
        return c(n)

    def old(n: str) -> Column:
        return c(prev(n))

    def receivables(get) -> Column:
        return sdiv(get("CONTAS_A_RECEBER"), get("RECEITA_LIQUIDA"))

    def asset_quality(get) -> Column:
        fixed = F.coalesce(get("IMOBILIZADO"), F.lit(0.0))
        return F.lit(1.0) - sdiv(get("ATIVO_CIRCULANTE") + fixed, get("ATIVO_TOTAL"))

    def depreciation(get) -> Column:
        dep = F.abs(get("DEPREC_AMORT"))
        return sdiv(dep, dep + F.coalesce(get("IMOBILIZADO"), F.lit(0.0)))

    def expenses(get) -> Column:
        return sdiv(F.abs(F.coalesce(get("DESPESAS_OPERACIONAIS"), F.lit(0.0))), get("RECEITA_LIQUIDA"))

    def leverage(get) -> Column:
        return sdiv(get(debt_column), get("ATIVO_TOTAL"))

    terms = [
        sdiv(receivables(cur), receivables(old)),
        sdiv(old("MARGEM_BRUTA"), cur("MARGEM_BRUTA")),
        sdiv(asset_quality(cur), asset_quality(old)),
        sdiv(cur("RECEITA_LIQUIDA"), old("RECEITA_LIQUIDA")),
        sdiv(depreciation(old), depreciation(cur)),
        sdiv(expenses(cur), expenses(old)),
        sdiv(c("ACCRUALS"), c("ATIVO_TOTAL")),
        sdiv(leverage(cur), leverage(old)),
    ]
    score = F.lit(rules.BENEISH_CONSTANT)
    for weight, term in zip(rules.BENEISH_WEIGHTS, terms):
        score = score + F.lit(weight) * term
    has_history = old("RECEITA_LIQUIDA").isNotNull() & old("ATIVO_TOTAL").isNotNull()
    return F.when(_is(rules.INDUSTRIAL) & has_history, score)


@per_application
def growth_columns() -> dict[str, Column]:
    """Year-over-year growth, compound growth, cash conversion, stability,
    profit volatility and changes in ROE and net margin, in history order.
    """
    def cagr(cur: str, base: str, n: int) -> Column:
        return F.when(
            (c(cur) > 0) & (c(base) > 0),
            F.pow(c(cur) / c(base), F.lit(1.0) / F.lit(float(n))) - F.lit(1.0),
        )

    return {
        "CRESC_RECEITA_YOY": F.when(
            c(prev("RECEITA_LIQUIDA")) > 0, c("RECEITA_LIQUIDA") / c(prev("RECEITA_LIQUIDA")) - 1
        ),
        "CRESC_LUCRO_YOY": F.when(c(prev("LUCRO_FINAL")) > 0, c("LUCRO_FINAL") / c(prev("LUCRO_FINAL")) - 1),
        "CAGR_RECEITA_3A": cagr("RECEITA_LIQUIDA", "RECEITA_LIQUIDA__lag3", 3),
        "CAGR_RECEITA_5A": cagr("RECEITA_LIQUIDA", "RECEITA_LIQUIDA__lag5", 5),
        "CAGR_LUCRO_3A": cagr("LUCRO_FINAL", "LUCRO_FINAL__lag3", 3),
        "CAGR_LUCRO_5A": cagr("LUCRO_FINAL", "LUCRO_FINAL__lag5", 5),
        "CASH_CONVERSION": F.when(~_is(rules.FINANCEIRO), F.when(c("LUCRO_FINAL") > 0, c("FCO") / c("LUCRO_FINAL"))),
        "EARNINGS_STABILITY": c("ROE__std5"),
        "VOL_LUCRO": F.when(c("LUCRO_FINAL__mean5") > 0, c("LUCRO_FINAL__std5") / c("LUCRO_FINAL__mean5")),
        "DELTA_ROE": c("ROE") - c(prev("ROE")),
        "DELTA_MARGEM": c("MARGEM_LIQUIDA") - c(prev("MARGEM_LIQUIDA")),
    }


def helper_columns(df: DataFrame) -> list[str]:
    """Names of the lag and rolling helpers added by :func:`with_lags`."""
    return [n for n in df.columns if "__" in n]
