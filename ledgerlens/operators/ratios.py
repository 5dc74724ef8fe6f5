"""Single-year indicators of a company-year, before sector masks.

The base row is one account-pivot row with insurers' consolidated cash, the
resolved net income ``NI`` and the share counts of that year. ``a // b`` in
the docstrings is safe division: null when ``b`` is zero or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.arith import div_if_positive, sdiv
from ledgerlens.operators.accounts import insurer_cash, net_income
from ledgerlens.functions.memo import per_application

c = F.col


def _is(category: str) -> Column:
    """True on rows of ``category``."""
    return F.col("CATEGORIA") == F.lit(category)


def ratio_base(pivot: DataFrame, shares: DataFrame) -> DataFrame:
    """Pivot rows with consolidated cash, ``LUCRO_FINAL`` and share counts.

    Share counts join on (company, year) and stay null when absent.
    """
    counts = shares.select("CNPJ_CIA", "ANO", "QTDE_ACOES", "QTDE_ON", "QTDE_PN")
    return pivot.withColumns({"CAIXA_EQUIVALENTES": insurer_cash(), "LUCRO_FINAL": net_income()}).join(
        counts, ["CNPJ_CIA", "ANO"], "left"
    )


@per_application
def core_ratio_columns() -> dict[str, Column]:
    """ROE, ROA, per-share figures, asset turnover and margins."""
    ni = c("LUCRO_FINAL")
    return {
        "ROE": sdiv(ni, c("PATRIMONIO_LIQUIDO")),
        "ROA": sdiv(ni, c("ATIVO_TOTAL")),
        "LPA": sdiv(ni, c("QTDE_ACOES")),
        "VPA": sdiv(c("PATRIMONIO_LIQUIDO"), c("QTDE_ACOES")),
        "GIRO_ATIVO": sdiv(c("RECEITA_LIQUIDA"), c("ATIVO_TOTAL")),
        "MARGEM_BRUTA": sdiv(c("RESULTADO_BRUTO"), c("RECEITA_LIQUIDA")),
        "MARGEM_EBIT": sdiv(c("EBIT"), c("RECEITA_LIQUIDA")),
        "MARGEM_LIQUIDA": sdiv(ni, c("RECEITA_LIQUIDA")),
    }


@per_application
def cash_flow_columns() -> list[dict[str, Column]]:
    """Capex, depreciation, dividends, free cash flow, payout and accruals, in tiers."""
    ni = c("LUCRO_FINAL")
    first = {
        "CAPEX": F.when(~_is(rules.FINANCEIRO), c("CAPEX_VAL")),
        "PROVENTOS": F.abs(c("DIVIDENDOS_PAGOS")),
        "ACCRUALS": ni - c("FCO"),
    }
    second = {
        "FCL": F.when(_is(rules.FINANCEIRO), c("FCO") + c("FCI")).otherwise(c("FCO") + c("CAPEX")),
        "PAYOUT": sdiv(c("PROVENTOS"), ni),
        "ACCRUAL_RATIO": F.when(_is(rules.INDUSTRIAL), sdiv(c("ACCRUALS"), c("ATIVO_TOTAL"))),
        "GP_A": F.when(_is(rules.INDUSTRIAL), sdiv(c("RESULTADO_BRUTO"), c("ATIVO_TOTAL"))),
    }
    return [first, second]


@per_application
def debt_columns() -> list[dict[str, Column]]:
    """Gross and net debt, leverage and liquidity; coverage needs EBITDA."""
    first = {
        "DIVIDA_TOTAL": F.when(_is(rules.INDUSTRIAL), c("DIVIDA_CP") + c("DIVIDA_LP")).when(_is(rules.SEGURADORA), F.lit(0.0)),
        "LIQUIDEZ_CORRENTE": F.when(_is(rules.INDUSTRIAL), sdiv(c("ATIVO_CIRCULANTE"), c("PASSIVO_CIRCULANTE"))),
        "ALAVANCAGEM_LP": sdiv(c("DIVIDA_LP"), c("ATIVO_TOTAL")),
    }
    second = {
        "DIVIDA_LIQUIDA": c("DIVIDA_TOTAL") - c("CAIXA_EQUIVALENTES"),
        "DIVIDA_PL": F.when(_is(rules.INDUSTRIAL), sdiv(c("DIVIDA_TOTAL"), c("PATRIMONIO_LIQUIDO"))).when(_is(rules.SEGURADORA), F.lit(0.0)),
    }
    third = {"DL_EBITDA": F.when(_is(rules.INDUSTRIAL) | _is(rules.SEGURADORA), sdiv(c("DIVIDA_LIQUIDA"), c("EBITDA")))}
    return [first, second, third]


@per_application
def ebitda_columns(tax_rate: float = rules.TAX_RATE) -> list[dict[str, Column]]:
    """EBITDA and its margin; ROIC for industrials (needs total debt)."""
    first = {"EBITDA": c("EBIT") + F.abs(F.coalesce(c("DEPREC_AMORT"), F.lit(0.0)))}
    second = {
        "MARGEM_EBITDA": sdiv(c("EBITDA"), c("RECEITA_LIQUIDA")),
        "ROIC": F.when(
            _is(rules.INDUSTRIAL),
            sdiv(c("EBIT") * (F.lit(1.0) - F.lit(tax_rate)), c("PATRIMONIO_LIQUIDO") + c("DIVIDA_TOTAL")),
        ),
    }
    return [first, second]


@per_application
def altman_column(weights=rules.ALTMAN_WEIGHTS) -> Column:
    """Altman Z variant for industrials; equity stands for retained earnings."""
    at, pl = c("ATIVO_TOTAL"), c("PATRIMONIO_LIQUIDO")
    a = sdiv(c("ATIVO_CIRCULANTE") - c("PASSIVO_CIRCULANTE"), at)
    b = sdiv(pl, at)
    e = sdiv(c("EBIT"), at)
    d = sdiv(pl, at - pl)
    wa, wb, wc, wd = weights
    return F.when(_is(rules.INDUSTRIAL), F.lit(wa) * a + F.lit(wb) * b + F.lit(wc) * e + F.lit(wd) * d)


def single_year_ratios(base: DataFrame, tax_rate: float = rules.TAX_RATE) -> DataFrame:
    """All single-year indicators, computed in dependency tiers on one projection."""
    df = base.withColumns(core_ratio_columns())
    cash_first, cash_second = cash_flow_columns()
    debt_first, debt_second, debt_third = debt_columns()
    ebitda_first, ebitda_second = ebitda_columns(tax_rate)
    df = df.withColumns({**cash_first, **debt_first, **ebitda_first})
    df = df.withColumns({**cash_second, **debt_second, **ebitda_second})
    df = df.withColumns({**debt_third, "ALTMAN_Z": altman_column()})
    return df


@per_application
def efficiency_columns(tax_rate: float = rules.TAX_RATE) -> dict[str, Column]:
    """Cash margins, cash ROA, receivable days, working capital, ROCE, NOPAT,
    reinvestment, sustainable growth and cash ratio; banks keep only
    sustainable growth.
    """
    rec, at, pc = c("RECEITA_LIQUIDA"), c("ATIVO_TOTAL"), c("PASSIVO_CIRCULANTE")
    payout = F.least(F.greatest(c("PAYOUT"), F.lit(0.0)), F.lit(1.0))
    cols = {
        "MARGEM_FCO": div_if_positive(c("FCO"), rec),
        "MARGEM_FCL": div_if_positive(c("FCL"), rec),
        "CASH_ROA": div_if_positive(c("FCO"), at),
        "PMR": div_if_positive(c("CONTAS_A_RECEBER"), rec) * F.lit(365.0),
        "CAPITAL_DE_GIRO": c("ATIVO_CIRCULANTE") - pc,
        "ROCE": div_if_positive(c("EBIT"), at - pc),
        "NOPAT": c("EBIT") * (F.lit(1.0) - F.lit(tax_rate)),
        "REINVESTMENT_RATE": sdiv(F.abs(c("CAPEX")), F.abs(c("DEPREC_AMORT"))),
        "CASH_RATIO": div_if_positive(c("CAIXA_EQUIVALENTES"), pc),
    }
    out = {name: F.when(~_is(rules.FINANCEIRO), expr) for name, expr in cols.items()}
    out["SUSTAINABLE_GROWTH"] = F.when(
        c("ROE").isNotNull() & c("PAYOUT").isNotNull(), c("ROE") * (F.lit(1.0) - payout)
    )
    order = (
        "MARGEM_FCO",
        "MARGEM_FCL",
        "CASH_ROA",
        "PMR",
        "CAPITAL_DE_GIRO",
        "ROCE",
        "NOPAT",
        "REINVESTMENT_RATE",
        "SUSTAINABLE_GROWTH",
        "CASH_RATIO",
    )
    return {k: out[k] for k in order}


def mask(columns, category: str, names) -> dict[str, Column]:
    """Null the named columns for one category; names not in ``columns`` are skipped."""
    return _mask(tuple(columns), category, tuple(names))


@per_application
def _mask(columns: tuple, category: str, names: tuple) -> dict[str, Column]:
    present = [n for n in names if n in columns]
    return {n: F.when(~F.col("CATEGORIA").eqNullSafe(F.lit(category)), F.col(n)) for n in present}
