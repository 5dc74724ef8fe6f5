"""From account facts to the ticker-by-year indicator history.

Company-level work (pivot, ratios, lags, scores) runs once per company; the
ticker map is joined afterwards, so a company with several tickers is computed
once. Rows cross the network at the pivot, at the company window and at the
ticker join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.arith import round_half_even
from ledgerlens.functions.memo import per_application
from ledgerlens.operators import accounts, ratios, trends, valuation

IDENTITY = ("TICKER", "ANO", "CATEGORIA", "SETOR_ATIV", "RAZAO_CVM", "CNPJ_CIA")
FUNDAMENTALS = (
    "QTDE_ACOES",
    "QTDE_ON",
    "QTDE_PN",
    "RECEITA_LIQUIDA",
    "LUCRO_BRUTO",
    "EBIT",
    "EBITDA",
    "DEPREC_AMORT",
    "LUCRO_LIQUIDO",
    "FCO",
    "FCI",
    "FCF",
    "CAPEX",
    "FCL",
    "PROVENTOS",
    "PAYOUT",
    "ATIVO_TOTAL",
    "ATIVO_CIRCULANTE",
    "PASSIVO_CIRCULANTE",
    "PATRIMONIO_LIQUIDO",
    "CAIXA_EQUIVALENTES",
    "DIVIDA_BRUTA",
    "DIVIDA_LIQUIDA",
    "DL_EBITDA",
    "DIVIDA_PL",
    "CONTAS_A_RECEBER",
    "ATIVO_NAO_CIRCULANTE",
    "IMOBILIZADO",
    "DESPESAS_OPERACIONAIS",
    "ROE",
    "ROA",
    "ROIC",
    "GP_A",
    "MARGEM_BRUTA",
    "MARGEM_EBIT",
    "MARGEM_EBITDA",
    "MARGEM_LIQUIDA",
    "LIQUIDEZ_CORRENTE",
    "ACCRUALS",
    "ACCRUAL_RATIO",
    "LPA",
    "VPA",
    "GIRO_ATIVO",
    "ALTMAN_Z",
)
SCORES = ("F_SCORE", "BENEISH_M")
GROWTH = (
    "CRESC_RECEITA_YOY",
    "CRESC_LUCRO_YOY",
    "CAGR_RECEITA_3A",
    "CAGR_RECEITA_5A",
    "CAGR_LUCRO_3A",
    "CAGR_LUCRO_5A",
    "CASH_CONVERSION",
    "EARNINGS_STABILITY",
    "VOL_LUCRO",
    "DELTA_ROE",
    "DELTA_MARGEM",
)
EFFICIENCY = (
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
HISTORY_COLUMNS = IDENTITY + FUNDAMENTALS + SCORES + GROWTH + EFFICIENCY
PRICE_COLUMNS = ("PRECO_FIM_ANO", "PRECO_MEDIO_ANO", "VOLUME_MEDIO")
VALUATION_COLUMNS = ("MARKET_CAP", "P_L", "EARNINGS_YIELD", "P_VP", "P_RECEITA", "EV_EBITDA", "EV_RECEITA")

# Ratios, per-share figures, scores and growth: 4 decimals.
ROUND_4 = (
    "ROE",
    "ROA",
    "ROIC",
    "GP_A",
    "MARGEM_BRUTA",
    "MARGEM_EBIT",
    "MARGEM_EBITDA",
    "MARGEM_LIQUIDA",
    "LIQUIDEZ_CORRENTE",
    "DL_EBITDA",
    "DIVIDA_PL",
    "PAYOUT",
    "LPA",
    "VPA",
    "ALTMAN_Z",
    "BENEISH_M",
    "ACCRUAL_RATIO",
    "CRESC_RECEITA_YOY",
    "CRESC_LUCRO_YOY",
    "CAGR_RECEITA_3A",
    "CAGR_RECEITA_5A",
    "CAGR_LUCRO_3A",
    "CAGR_LUCRO_5A",
    "CASH_CONVERSION",
    "EARNINGS_STABILITY",
    "VOL_LUCRO",
    "DELTA_ROE",
    "DELTA_MARGEM",
    "MARGEM_FCO",
    "MARGEM_FCL",
    "CASH_ROA",
    "ROCE",
    "REINVESTMENT_RATE",
    "SUSTAINABLE_GROWTH",
    "CASH_RATIO",
)
# Money amounts and days: 2 decimals.
ROUND_2 = (
    "RECEITA_LIQUIDA",
    "LUCRO_BRUTO",
    "LUCRO_LIQUIDO",
    "DIVIDA_LIQUIDA",
    "EBITDA",
    "FCO",
    "CAPEX",
    "FCL",
    "DEPREC_AMORT",
    "DIVIDA_BRUTA",
    "CAPITAL_DE_GIRO",
    "NOPAT",
    "PMR",
)


def company_trends(company: DataFrame, tax_rate: float = rules.TAX_RATE) -> DataFrame:
    """Add scores, growth, factors and efficiency to single-year indicators.

    All lags and rolling frames read unmasked values; the masked columns never
    feed a score of a masked category, so the result equals masking first.
    """
    lagged = trends.with_lags(company)
    scored = lagged.withColumns(
        {"F_SCORE": trends.piotroski_column(), "BENEISH_M": trends.beneish_column("DIVIDA_TOTAL")}
    )
    grown = scored.withColumns(trends.growth_columns())
    done = grown.withColumns(ratios.efficiency_columns(tax_rate))
    return done.drop(*trends.helper_columns(done))


def sector_masked(df: DataFrame) -> DataFrame:
    """Null the industrial-only columns for banks and insurers."""
    cols = df.columns
    masked = df.withColumns(ratios.mask(cols, rules.FINANCEIRO, rules.BANK_MASK))
    return masked.withColumns(ratios.mask(cols, rules.SEGURADORA, rules.INSURER_MASK))


def rounded(df: DataFrame) -> DataFrame:
    """Round the ratio and money columns of the history."""
    return df.withColumns(_rounding(tuple(df.columns)))


@per_application
def _rounding(cols: tuple) -> dict:
    return {
        **{n: round_half_even(F.col(n), 4) for n in ROUND_4 if n in cols},
        **{n: round_half_even(F.col(n), 2) for n in ROUND_2 if n in cols},
    }


def indicator_history(company: DataFrame, tickers: DataFrame) -> DataFrame:
    """The 73-column ticker-by-year history, sector-masked and rounded.

    ``company`` is the output of :func:`company_trends`. Unlisted companies
    drop out at the inner join with the ticker map.
    """
    renamed = company.withColumnsRenamed(
        {"RESULTADO_BRUTO": "LUCRO_BRUTO", "DIVIDA_TOTAL": "DIVIDA_BRUTA", "LUCRO_LIQUIDO": "_LUCRO_LIQUIDO_LINE"}
    ).withColumnRenamed("LUCRO_FINAL", "LUCRO_LIQUIDO")
    listed = sector_masked(renamed).join(tickers.select("CNPJ_CIA", "TICKER", "RAZAO_CVM"), "CNPJ_CIA")
    return rounded(listed).select(*HISTORY_COLUMNS)


def with_yearly_prices(history: DataFrame, yearly: DataFrame) -> DataFrame:
    """Attach the three yearly prices; the row count is preserved."""
    return history.join(yearly, ["TICKER", "ANO"], "left")


def with_valuation(history_priced: DataFrame) -> DataFrame:
    """Attach market value and the year-end multiples (the 83-column history)."""
    return valuation.value_at(history_priced, "PRECO_FIM_ANO").select(
        *HISTORY_COLUMNS, *PRICE_COLUMNS, *VALUATION_COLUMNS
    )
