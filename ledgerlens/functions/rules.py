"""Accounting rules: documents, sectors, description rules, masks, weights.

These are the default rule values; every job takes them as arguments so a
caller can pass other rules.
"""

from __future__ import annotations

# Statement documents read by the statement jobs, in member-name spelling.
REQUESTED_DOCS = ("DRE", "BPA", "BPP", "DFC_MI", "DFC_MD")
# The two cash-flow documents; both are reported as document type DFC.
CASH_FLOW_DOCS = ("DFC_MI", "DFC_MD")
# ORDEM_EXERC value of the current period, accent and case included.
CURRENT_PERIOD = "ÚLTIMO"
# Columns every statement member must carry, in reporting order.
REQUIRED_COLUMNS = ("CD_CONTA", "CNPJ_CIA", "VL_CONTA", "ORDEM_EXERC", "DS_CONTA")

# Category names.
INDUSTRIAL = "INDUSTRIAL"
FINANCEIRO = "FINANCEIRO"
SEGURADORA = "SEGURADORA"
# Sector text given to companies absent from the registry.
UNKNOWN_SECTOR = "NAO INFORMADO"

# Sector keywords (substrings of the normalised sector), tried in this order;
# anything else is INDUSTRIAL.
SECTOR_KEYWORDS = (
    (FINANCEIRO, ("BANCO", "ARRENDAMENTO", "FACTORING", "CREDITO", "SECURITIZACAO")),
    (SEGURADORA, ("SEGURO", "SEGURADORA", "PREVIDENCIA", "CAPITALIZACAO")),
)

# Description rules, first match wins: (account, code prefix or None,
# insurer only, groups of words that must all be hit (any word of each group),
# words that must not appear).
TEXT_RULES = (
    ("DEPREC_AMORT", "6.01", False, (("DEPRECIA", "AMORTIZA"),), ("AJUSTE", "JUROS")),
    ("CAPEX_VAL", "6.02", False, (("AQUISIC", "ADIC", "COMPRA"), ("IMOBILIZADO", "INTANGIVEL")), ()),
    (
        "DIVIDENDOS_PAGOS",
        "6.03",
        False,
        (("DIVIDENDO", "JCP", "JURO SOBRE CAPITAL", "JUROS SOBRE CAPITAL", "JURO S CAPITAL", "JUROS S CAPITAL"),),
        (),
    ),
    ("EBIT", None, True, (("RESULTADO ANTES DO RESULTADO FINANCEIRO", "RESULTADO ANTES DAS RECEITAS"),), ()),
)

# The 26 account columns of the pivot: the 23 chart names, then the three
# description-rule names.
ACCOUNT_COLUMNS = (
    "ATIVO_TOTAL",
    "ATIVO_CIRCULANTE",
    "CAIXA_EQUIVALENTES",
    "APLICACOES_CP",
    "APLICACOES_LP",
    "CONTAS_A_RECEBER",
    "ATIVO_NAO_CIRCULANTE",
    "IMOBILIZADO",
    "PASSIVO_CIRCULANTE",
    "DIVIDA_CP",
    "DIVIDA_LP",
    "PATRIMONIO_LIQUIDO",
    "RECEITA_LIQUIDA",
    "RESULTADO_BRUTO",
    "DESPESAS_OPERACIONAIS",
    "EBIT",
    "LUCRO_CONTROLADORA",
    "LUCRO_CONTROLADORA_BCO",
    "LUCRO_LIQUIDO",
    "LUCRO_LIQUIDO_BCO",
    "FCO",
    "FCI",
    "FCF",
    "DEPREC_AMORT",
    "CAPEX_VAL",
    "DIVIDENDOS_PAGOS",
)

# Share-capital types that count as outstanding shares; the first is
# preferred when versions tie.
PAID_IN_CAPITAL = "Capital Integralizado"
ISSUED_CAPITAL = "Capital Emitido"

# Brazilian income tax plus social contribution used for ROIC and NOPAT.
TAX_RATE = 0.34

# Altman Z variant weights for working capital, equity, EBIT and
# equity-to-liabilities, each over total assets; no constant term.
ALTMAN_WEIGHTS = (6.56, 3.26, 6.72, 1.05)

# Beneish M-score constant and weights of DSRI, GMI, AQI, SGI, DEPI, SGAI,
# TATA and LVGI, in that order.
BENEISH_CONSTANT = -4.84
BENEISH_WEIGHTS = (0.920, 0.528, 0.404, 0.892, 0.115, -0.172, 4.679, -0.327)

# Columns nulled for banks and insurers before the multi-year scores.
BANK_MASK = (
    "EBITDA",
    "MARGEM_EBITDA",
    "MARGEM_EBIT",
    "MARGEM_BRUTA",
    "CAPEX",
    "DEPREC_AMORT",
    "ROIC",
    "LIQUIDEZ_CORRENTE",
    "DIVIDA_BRUTA",
    "DIVIDA_LIQUIDA",
    "DL_EBITDA",
    "DIVIDA_PL",
    "ATIVO_CIRCULANTE",
    "ATIVO_NAO_CIRCULANTE",
    "CONTAS_A_RECEBER",
)
INSURER_MASK = ("MARGEM_BRUTA", "ROIC", "LIQUIDEZ_CORRENTE", "DL_EBITDA", "DIVIDA_PL", "DIVIDA_BRUTA", "DIVIDA_LIQUIDA")
# Quality severities, lowest first.
SEVERITIES = ("OK", "LOW", "MEDIUM", "HIGH")
