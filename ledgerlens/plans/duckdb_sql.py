"""The queries restated in DuckDB SQL, over the landed tables as views.

Tests run these next to the Spark jobs and compare the results. Each constant
is one query's SQL; shared steps are written once as common table expressions
and prefixed where a query needs them. Number formats follow the jobs: sums of
money are exact, rounding is half to even on the scaled double.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _norm(x: str) -> str:
    return (
        f"translate({_strip(f'upper(coalesce({x}, {chr(39)}{chr(39)}))')}, "
        "'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN')"
    )


def _decimal(x: str) -> str:
    t = _strip(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END"


def _integer(x: str) -> str:
    t = _strip(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _round(x: str, d: int) -> str:
    s = f"{10 ** d}.0::DOUBLE"
    return f"(round_even(({x}) * {s}, 0) / {s} + 0.0::DOUBLE)"


def _sdiv(a: str, b: str) -> str:
    return f"(({a}) / NULLIF(({b}), 0.0::DOUBLE))"


def _xsum(x: str) -> str:
    return f"CAST(SUM(TRY_CAST({x} AS DECIMAL(38,10))) AS DOUBLE)"


# Member provenance parsed from the member name.
PROVENANCE_CTE = """
members AS (
  SELECT file_id,
    regexp_extract(member, '^dfp_cia_aberta_(.+)_(con|ind)_([0-9]{4})\\.csv$', 1) AS doc,
    regexp_extract(member, '^dfp_cia_aberta_(.+)_(con|ind)_([0-9]{4})\\.csv$', 2) AS scope,
    regexp_extract(member, '^dfp_cia_aberta_(.+)_(con|ind)_([0-9]{4})\\.csv$', 3) AS yr
  FROM statement_files),
provenance AS (
  SELECT file_id,
    CASE WHEN yr <> '' THEN CAST(yr AS INTEGER) END AS ANO,
    CASE WHEN doc IN ('DFC_MI', 'DFC_MD') THEN 'DFC' WHEN doc <> '' THEN doc END AS DOC_TYPE,
    CASE scope WHEN 'con' THEN 1 WHEN 'ind' THEN 2 END AS SCOPE_RANK,
    CASE doc WHEN 'DFC_MI' THEN 1 WHEN 'DFC_MD' THEN 2 ELSE 0 END AS METHOD_RANK,
    doc IN ('DRE', 'BPA', 'BPP', 'DFC_MI', 'DFC_MD') AS REQUESTED
  FROM members)"""

TYPED_LINES_CTE = (
    PROVENANCE_CTE
    + f""",
typed AS (
  SELECT l.line_id, {_strip('l.CNPJ_CIA')} AS CNPJ_CIA, p.ANO, p.DOC_TYPE,
    CASE WHEN p.SCOPE_RANK = 1 THEN 'con' ELSE 'ind' END AS SCOPE, p.METHOD_RANK,
    {_integer('l.VERSAO')} AS VERSION, {_strip('l.CD_CONTA')} AS CD_CONTA, l.DS_CONTA,
    CASE WHEN upper(l.ESCALA_MOEDA) LIKE '%MIL%' THEN {_decimal('l.VL_CONTA')} * 1000.0::DOUBLE
         ELSE {_decimal('l.VL_CONTA')} END AS VL_CONTA
  FROM statement_lines l JOIN provenance p ON l.file_id = p.file_id
  WHERE l.ORDEM_EXERC = 'ÚLTIMO' AND p.REQUESTED)"""
)

WINNERS_CTE = (
    TYPED_LINES_CTE
    + """,
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CNPJ_CIA, ANO, CD_CONTA
      ORDER BY SCOPE ASC, METHOD_RANK ASC, VERSION DESC NULLS LAST, VL_CONTA DESC NULLS LAST,
               DS_CONTA ASC NULLS LAST, line_id ASC) AS rk
    FROM typed) WHERE rk = 1),
facts AS (SELECT CNPJ_CIA, ANO, DOC_TYPE, CD_CONTA, DS_CONTA, VL_CONTA FROM winners)"""
)

SECTORS_CTE = f"""
sectors AS (
  SELECT CNPJ_CIA, SETOR_ATIV,
    CASE WHEN SETOR_ATIV LIKE '%BANCO%' OR SETOR_ATIV LIKE '%ARRENDAMENTO%' OR SETOR_ATIV LIKE '%FACTORING%'
              OR SETOR_ATIV LIKE '%CREDITO%' OR SETOR_ATIV LIKE '%SECURITIZACAO%' THEN 'FINANCEIRO'
         WHEN SETOR_ATIV LIKE '%SEGURO%' OR SETOR_ATIV LIKE '%SEGURADORA%' OR SETOR_ATIV LIKE '%PREVIDENCIA%'
              OR SETOR_ATIV LIKE '%CAPITALIZACAO%' THEN 'SEGURADORA'
         ELSE 'INDUSTRIAL' END AS CATEGORIA
  FROM (
    SELECT CNPJ_CIA, coalesce(min(CASE WHEN s <> '' THEN s END), '') AS SETOR_ATIV
    FROM (SELECT {_strip('CNPJ_CIA')} AS CNPJ_CIA, {_norm('SETOR_ATIV')} AS s FROM company_registry)
    GROUP BY CNPJ_CIA))"""

TICKERS_CTE = f"""
tickers AS (
  SELECT CNPJ_CIA, TICKER, min(nm) AS RAZAO_CVM
  FROM (SELECT {_strip('CNPJ_CIA')} AS CNPJ_CIA, {_strip('TICKER')} AS TICKER, {_norm('RAZAO_CVM')} AS nm
        FROM ticker_map)
  WHERE TICKER IS NOT NULL AND TICKER <> ''
  GROUP BY CNPJ_CIA, TICKER)"""

_D = _norm("f.DS_CONTA")
LABELS_CTE = (
    WINNERS_CTE
    + ","
    + SECTORS_CTE
    + f""",
facts_cat AS (
  SELECT f.*, coalesce(s.CATEGORIA, 'INDUSTRIAL') AS CATEGORIA,
    coalesce(s.SETOR_ATIV, 'NAO INFORMADO') AS SETOR_ATIV
  FROM facts f LEFT JOIN sectors s ON f.CNPJ_CIA = s.CNPJ_CIA),
text_named AS (
  SELECT f.*,
    CASE
      WHEN starts_with(f.CD_CONTA, '6.01') AND ({_D} LIKE '%DEPRECIA%' OR {_D} LIKE '%AMORTIZA%')
           AND {_D} NOT LIKE '%AJUSTE%' AND {_D} NOT LIKE '%JUROS%' THEN 'DEPREC_AMORT'
      WHEN starts_with(f.CD_CONTA, '6.02') AND ({_D} LIKE '%AQUISIC%' OR {_D} LIKE '%ADIC%' OR {_D} LIKE '%COMPRA%')
           AND ({_D} LIKE '%IMOBILIZADO%' OR {_D} LIKE '%INTANGIVEL%') THEN 'CAPEX_VAL'
      WHEN starts_with(f.CD_CONTA, '6.03') AND ({_D} LIKE '%DIVIDENDO%' OR {_D} LIKE '%JCP%'
           OR {_D} LIKE '%JURO SOBRE CAPITAL%' OR {_D} LIKE '%JUROS SOBRE CAPITAL%'
           OR {_D} LIKE '%JURO S CAPITAL%' OR {_D} LIKE '%JUROS S CAPITAL%') THEN 'DIVIDENDOS_PAGOS'
      WHEN f.CATEGORIA = 'SEGURADORA' AND ({_D} LIKE '%RESULTADO ANTES DO RESULTADO FINANCEIRO%'
           OR {_D} LIKE '%RESULTADO ANTES DAS RECEITAS%') THEN 'EBIT'
    END AS TEXT_CONTA
  FROM facts_cat f),
chart AS (SELECT DISTINCT CATEGORIA, CD_CONTA, CONTA FROM account_chart),
candidates AS (
  SELECT t.*, coalesce(t.TEXT_CONTA, c.CONTA) AS CONTA
  FROM text_named t LEFT JOIN chart c ON t.CATEGORIA = c.CATEGORIA AND t.CD_CONTA = c.CD_CONTA),
labels AS (SELECT * FROM candidates WHERE CONTA IS NOT NULL)"""
)

ACCOUNTS = (
    "ATIVO_TOTAL ATIVO_CIRCULANTE CAIXA_EQUIVALENTES APLICACOES_CP APLICACOES_LP CONTAS_A_RECEBER "
    "ATIVO_NAO_CIRCULANTE IMOBILIZADO PASSIVO_CIRCULANTE DIVIDA_CP DIVIDA_LP PATRIMONIO_LIQUIDO "
    "RECEITA_LIQUIDA RESULTADO_BRUTO DESPESAS_OPERACIONAIS EBIT LUCRO_CONTROLADORA LUCRO_CONTROLADORA_BCO "
    "LUCRO_LIQUIDO LUCRO_LIQUIDO_BCO FCO FCI FCF DEPREC_AMORT CAPEX_VAL DIVIDENDOS_PAGOS"
).split()

PIVOT_CTE = (
    LABELS_CTE
    + """,
piv AS (
  SELECT CNPJ_CIA, ANO, CATEGORIA, SETOR_ATIV, """
    + ",\n    ".join(
        f"coalesce({_xsum(f'CASE WHEN CONTA = {chr(39)}{a}{chr(39)} THEN VL_CONTA END')}, 0.0::DOUBLE) AS {a}"
        for a in ACCOUNTS
    )
    + """
  FROM labels GROUP BY CNPJ_CIA, ANO, CATEGORIA, SETOR_ATIV)"""
)

SHARES_CTE = f"""
cap_rows AS (
  SELECT {_strip('CNPJ_Companhia')} AS CNPJ_CIA,
    CAST(regexp_extract(source_file, 'capital_social_([0-9]{{4}})\\.csv$', 1) AS INTEGER) AS ANO,
    {_integer('Versao')} AS ver, Tipo_Capital = 'Capital Integralizado' AS paid_in, doc_id,
    {_decimal('Quantidade_Total_Acoes')} AS QTDE_ACOES,
    {_decimal('Quantidade_Acoes_Ordinarias')} AS QTDE_ON,
    {_decimal('Quantidade_Acoes_Preferenciais')} AS QTDE_PN
  FROM capital_filings
  WHERE Tipo_Capital IS NULL OR Tipo_Capital IN ('Capital Integralizado', 'Capital Emitido')),
shares AS (
  SELECT CNPJ_CIA, ANO, QTDE_ACOES, QTDE_ON, QTDE_PN FROM (
    SELECT *, row_number() OVER (PARTITION BY CNPJ_CIA, ANO
      ORDER BY ver DESC, paid_in DESC NULLS LAST, QTDE_ACOES DESC NULLS LAST, doc_id ASC) AS rk
    FROM cap_rows) WHERE rk = 1)"""


def _ratio_exprs() -> str:
    ni = "LUCRO_FINAL"
    ind, fin, seg = "CATEGORIA = 'INDUSTRIAL'", "CATEGORIA = 'FINANCEIRO'", "CATEGORIA = 'SEGURADORA'"
    return f"""
base AS (
  SELECT p.* REPLACE (
      CASE WHEN p.CATEGORIA = 'SEGURADORA' THEN p.CAIXA_EQUIVALENTES + p.APLICACOES_CP + p.APLICACOES_LP
           ELSE p.CAIXA_EQUIVALENTES END AS CAIXA_EQUIVALENTES),
    coalesce(NULLIF(p.LUCRO_CONTROLADORA, 0.0), NULLIF(p.LUCRO_CONTROLADORA_BCO, 0.0), NULLIF(p.LUCRO_LIQUIDO, 0.0),
             p.LUCRO_LIQUIDO_BCO) AS LUCRO_FINAL,
    s.QTDE_ACOES, s.QTDE_ON, s.QTDE_PN
  FROM piv p LEFT JOIN shares s ON p.CNPJ_CIA = s.CNPJ_CIA AND p.ANO = s.ANO),
r1 AS (
  SELECT *,
    {_sdiv(ni, 'PATRIMONIO_LIQUIDO')} AS ROE, {_sdiv(ni, 'ATIVO_TOTAL')} AS ROA,
    {_sdiv(ni, 'QTDE_ACOES')} AS LPA, {_sdiv('PATRIMONIO_LIQUIDO', 'QTDE_ACOES')} AS VPA,
    {_sdiv('RECEITA_LIQUIDA', 'ATIVO_TOTAL')} AS GIRO_ATIVO,
    {_sdiv('RESULTADO_BRUTO', 'RECEITA_LIQUIDA')} AS MARGEM_BRUTA,
    {_sdiv('EBIT', 'RECEITA_LIQUIDA')} AS MARGEM_EBIT, {_sdiv(ni, 'RECEITA_LIQUIDA')} AS MARGEM_LIQUIDA,
    CASE WHEN NOT ({fin}) THEN CAPEX_VAL END AS CAPEX, abs(DIVIDENDOS_PAGOS) AS PROVENTOS,
    {ni} - FCO AS ACCRUALS,
    CASE WHEN {ind} THEN DIVIDA_CP + DIVIDA_LP WHEN {seg} THEN 0.0::DOUBLE END AS DIVIDA_TOTAL,
    CASE WHEN {ind} THEN {_sdiv('ATIVO_CIRCULANTE', 'PASSIVO_CIRCULANTE')} END AS LIQUIDEZ_CORRENTE,
    {_sdiv('DIVIDA_LP', 'ATIVO_TOTAL')} AS ALAVANCAGEM_LP,
    EBIT + abs(coalesce(DEPREC_AMORT, 0.0::DOUBLE)) AS EBITDA
  FROM base),
r2 AS (
  SELECT *,
    CASE WHEN {fin} THEN FCO + FCI ELSE FCO + CAPEX END AS FCL,
    {_sdiv('PROVENTOS', ni)} AS PAYOUT,
    CASE WHEN {ind} THEN {_sdiv('ACCRUALS', 'ATIVO_TOTAL')} END AS ACCRUAL_RATIO,
    CASE WHEN {ind} THEN {_sdiv('RESULTADO_BRUTO', 'ATIVO_TOTAL')} END AS GP_A,
    DIVIDA_TOTAL - CAIXA_EQUIVALENTES AS DIVIDA_LIQUIDA,
    CASE WHEN {ind} THEN {_sdiv('DIVIDA_TOTAL', 'PATRIMONIO_LIQUIDO')} WHEN {seg} THEN 0.0::DOUBLE END AS DIVIDA_PL,
    {_sdiv('EBITDA', 'RECEITA_LIQUIDA')} AS MARGEM_EBITDA,
    CASE WHEN {ind} THEN {_sdiv('EBIT * (1.0::DOUBLE - 0.34::DOUBLE)', 'PATRIMONIO_LIQUIDO + DIVIDA_TOTAL')} END AS ROIC
  FROM r1),
company AS (
  SELECT *,
    CASE WHEN {ind} OR {seg} THEN {_sdiv('DIVIDA_LIQUIDA', 'EBITDA')} END AS DL_EBITDA,
    CASE WHEN {ind} THEN 6.56::DOUBLE * {_sdiv('ATIVO_CIRCULANTE - PASSIVO_CIRCULANTE', 'ATIVO_TOTAL')}
      + 3.26::DOUBLE * {_sdiv('PATRIMONIO_LIQUIDO', 'ATIVO_TOTAL')}
      + 6.72::DOUBLE * {_sdiv('EBIT', 'ATIVO_TOTAL')}
      + 1.05::DOUBLE * {_sdiv('PATRIMONIO_LIQUIDO', 'ATIVO_TOTAL - PATRIMONIO_LIQUIDO')} END AS ALTMAN_Z,
    CASE WHEN NOT ({fin}) THEN CASE WHEN RECEITA_LIQUIDA > 0 THEN FCO / RECEITA_LIQUIDA END END AS MARGEM_FCO,
    CASE WHEN NOT ({fin}) THEN CASE WHEN RECEITA_LIQUIDA > 0 THEN FCL / RECEITA_LIQUIDA END END AS MARGEM_FCL,
    CASE WHEN NOT ({fin}) THEN CASE WHEN ATIVO_TOTAL > 0 THEN FCO / ATIVO_TOTAL END END AS CASH_ROA,
    CASE WHEN NOT ({fin}) THEN CASE WHEN RECEITA_LIQUIDA > 0 THEN CONTAS_A_RECEBER / RECEITA_LIQUIDA END * 365.0::DOUBLE END AS PMR,
    CASE WHEN NOT ({fin}) THEN ATIVO_CIRCULANTE - PASSIVO_CIRCULANTE END AS CAPITAL_DE_GIRO,
    CASE WHEN NOT ({fin}) THEN CASE WHEN ATIVO_TOTAL - PASSIVO_CIRCULANTE > 0
         THEN EBIT / (ATIVO_TOTAL - PASSIVO_CIRCULANTE) END END AS ROCE,
    CASE WHEN NOT ({fin}) THEN EBIT * (1.0::DOUBLE - 0.34::DOUBLE) END AS NOPAT,
    CASE WHEN NOT ({fin}) THEN {_sdiv('abs(CAPEX)', 'abs(DEPREC_AMORT)')} END AS REINVESTMENT_RATE,
    CASE WHEN ROE IS NOT NULL AND PAYOUT IS NOT NULL THEN ROE * (1.0::DOUBLE - least(greatest(PAYOUT, 0.0::DOUBLE), 1.0::DOUBLE)) END AS SUSTAINABLE_GROWTH,
    CASE WHEN NOT ({fin}) THEN CASE WHEN PASSIVO_CIRCULANTE > 0 THEN CAIXA_EQUIVALENTES / PASSIVO_CIRCULANTE END END AS CASH_RATIO
  FROM r2)"""


COMPANY_CTE = PIVOT_CTE + "," + SHARES_CTE + "," + _ratio_exprs()


def _lag(x: str, n: int = 1) -> str:
    return f"lag({x}, {n}) OVER (PARTITION BY CNPJ_CIA ORDER BY ANO)"


def _roll(fn: str, x: str) -> str:
    frame = "OVER (PARTITION BY CNPJ_CIA ORDER BY ANO ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({x}) {frame} = 5 THEN {fn}({x}) {frame} END"


_LAGGED = (
    "ROA ALAVANCAGEM_LP LIQUIDEZ_CORRENTE QTDE_ACOES MARGEM_BRUTA GIRO_ATIVO CONTAS_A_RECEBER RECEITA_LIQUIDA "
    "ATIVO_CIRCULANTE IMOBILIZADO ATIVO_TOTAL DEPREC_AMORT DESPESAS_OPERACIONAIS DIVIDA_TOTAL LUCRO_FINAL ROE "
    "MARGEM_LIQUIDA"
).split()


def _beneish() -> str:
    def parts(p: str) -> dict[str, str]:
        return {
            "r": _sdiv(f"{p}CONTAS_A_RECEBER", f"{p}RECEITA_LIQUIDA"),
            "q": f"(1.0::DOUBLE - {_sdiv(f'{p}ATIVO_CIRCULANTE + coalesce({p}IMOBILIZADO, 0.0::DOUBLE)', f'{p}ATIVO_TOTAL')})",
            "d": _sdiv(f"abs({p}DEPREC_AMORT)", f"abs({p}DEPREC_AMORT) + coalesce({p}IMOBILIZADO, 0.0::DOUBLE)"),
            "s": _sdiv(f"abs(coalesce({p}DESPESAS_OPERACIONAIS, 0.0::DOUBLE))", f"{p}RECEITA_LIQUIDA"),
            "l": _sdiv(f"{p}DIVIDA_TOTAL", f"{p}ATIVO_TOTAL"),
        }

    cur, old = parts(""), parts("p_")
    terms = [
        _sdiv(cur["r"], old["r"]),
        _sdiv("p_MARGEM_BRUTA", "MARGEM_BRUTA"),
        _sdiv(cur["q"], old["q"]),
        _sdiv("RECEITA_LIQUIDA", "p_RECEITA_LIQUIDA"),
        _sdiv(old["d"], cur["d"]),
        _sdiv(cur["s"], old["s"]),
        _sdiv("ACCRUALS", "ATIVO_TOTAL"),
        _sdiv(cur["l"], old["l"]),
    ]
    weights = ["0.920", "0.528", "0.404", "0.892", "0.115", "-0.172", "4.679", "-0.327"]
    score = "-4.84::DOUBLE"
    for w, t in zip(weights, terms):
        score = f"({score} + {w}::DOUBLE * {t})"
    return score


def _cagr(cur: str, base: str, n: int) -> str:
    return f"CASE WHEN {cur} > 0 AND {base} > 0 THEN pow({cur} / {base}, 1.0::DOUBLE / {n}.0::DOUBLE) - 1.0::DOUBLE END"


TRENDS_CTE = (
    COMPANY_CTE
    + """,
lagged AS (
  SELECT *, """
    + ", ".join(f"{_lag(x)} AS p_{x}" for x in _LAGGED)
    + f""",
    {_lag('RECEITA_LIQUIDA', 3)} AS rec3, {_lag('RECEITA_LIQUIDA', 5)} AS rec5,
    {_lag('LUCRO_FINAL', 3)} AS ni3, {_lag('LUCRO_FINAL', 5)} AS ni5,
    {_roll('stddev_samp', 'ROE')} AS roe_std, {_roll('stddev_samp', 'LUCRO_FINAL')} AS ni_std,
    {_roll('avg', 'LUCRO_FINAL')} AS ni_mean
  FROM company),
trends AS (
  SELECT *,
    CASE WHEN CATEGORIA = 'INDUSTRIAL' AND p_ROA IS NOT NULL THEN CAST(
      (CASE WHEN ROA > 0 THEN 1 ELSE 0 END) + (CASE WHEN FCO > 0 THEN 1 ELSE 0 END)
      + (CASE WHEN ROA > p_ROA THEN 1 ELSE 0 END) + (CASE WHEN FCO > LUCRO_FINAL THEN 1 ELSE 0 END)
      + (CASE WHEN ALAVANCAGEM_LP < p_ALAVANCAGEM_LP THEN 1 ELSE 0 END)
      + (CASE WHEN LIQUIDEZ_CORRENTE > p_LIQUIDEZ_CORRENTE THEN 1 ELSE 0 END)
      + (CASE WHEN QTDE_ACOES <= p_QTDE_ACOES THEN 1 ELSE 0 END)
      + (CASE WHEN MARGEM_BRUTA > p_MARGEM_BRUTA THEN 1 ELSE 0 END)
      + (CASE WHEN GIRO_ATIVO > p_GIRO_ATIVO THEN 1 ELSE 0 END) AS INTEGER) END AS F_SCORE,
    CASE WHEN CATEGORIA = 'INDUSTRIAL' AND p_RECEITA_LIQUIDA IS NOT NULL AND p_ATIVO_TOTAL IS NOT NULL
      THEN {_beneish()} END AS BENEISH_M,
    CASE WHEN p_RECEITA_LIQUIDA > 0 THEN RECEITA_LIQUIDA / p_RECEITA_LIQUIDA - 1 END AS CRESC_RECEITA_YOY,
    CASE WHEN p_LUCRO_FINAL > 0 THEN LUCRO_FINAL / p_LUCRO_FINAL - 1 END AS CRESC_LUCRO_YOY,
    {_cagr('RECEITA_LIQUIDA', 'rec3', 3)} AS CAGR_RECEITA_3A,
    {_cagr('RECEITA_LIQUIDA', 'rec5', 5)} AS CAGR_RECEITA_5A,
    {_cagr('LUCRO_FINAL', 'ni3', 3)} AS CAGR_LUCRO_3A,
    {_cagr('LUCRO_FINAL', 'ni5', 5)} AS CAGR_LUCRO_5A,
    CASE WHEN CATEGORIA <> 'FINANCEIRO' AND LUCRO_FINAL > 0 THEN FCO / LUCRO_FINAL END AS CASH_CONVERSION,
    roe_std AS EARNINGS_STABILITY,
    CASE WHEN ni_mean > 0 THEN ni_std / ni_mean END AS VOL_LUCRO,
    ROE - p_ROE AS DELTA_ROE, MARGEM_LIQUIDA - p_MARGEM_LIQUIDA AS DELTA_MARGEM
  FROM lagged)"""
)

# Parquet statistics can make DuckDB fold isnan() to false, so NaN is tested on its text form.
QUOTES_CTE = """
keyed AS (
  SELECT regexp_replace(SYMBOL, '\\.SA$', '') AS TICKER, CAST(DATA AS DATE) AS DATA, fetched_at,
    ABERTURA, MAXIMA, MINIMA, FECHAMENTO, FECHAMENTO_AJUSTADO, VOLUME
  FROM quote_rows),
latest_fetch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY TICKER, DATA ORDER BY fetched_at DESC) AS rk FROM keyed)
  WHERE rk = 1),
clean AS (
  SELECT TICKER, DATA,
    CASE WHEN lower(CAST(ABERTURA AS VARCHAR)) <> 'nan' THEN ABERTURA END AS ABERTURA,
    CASE WHEN lower(CAST(MAXIMA AS VARCHAR)) <> 'nan' THEN MAXIMA END AS MAXIMA,
    CASE WHEN lower(CAST(MINIMA AS VARCHAR)) <> 'nan' THEN MINIMA END AS MINIMA,
    FECHAMENTO,
    coalesce(CASE WHEN lower(CAST(FECHAMENTO_AJUSTADO AS VARCHAR)) <> 'nan' THEN FECHAMENTO_AJUSTADO END, FECHAMENTO) AS FECHAMENTO_AJUSTADO,
    coalesce(CASE WHEN lower(CAST(VOLUME AS VARCHAR)) <> 'nan' THEN VOLUME END, 0.0::DOUBLE) AS VOLUME
  FROM latest_fetch
  WHERE FECHAMENTO IS NOT NULL AND NOT (lower(CAST(FECHAMENTO AS VARCHAR)) = 'nan'))"""

YEARLY_CTE = (
    QUOTES_CTE
    + f""",
yearly AS (
  SELECT TICKER, ANO,
    {_round('close_last', 2)} AS PRECO_FIM_ANO, {_round('close_mean', 2)} AS PRECO_MEDIO_ANO,
    {_round('vol_mean', 0)} AS VOLUME_MEDIO
  FROM (
    SELECT TICKER, CAST(year(DATA) AS INTEGER) AS ANO, arg_max(FECHAMENTO, DATA) AS close_last,
      {_xsum('FECHAMENTO')} / count(FECHAMENTO) AS close_mean, {_xsum('VOLUME')} / count(VOLUME) AS vol_mean
    FROM clean GROUP BY TICKER, CAST(year(DATA) AS INTEGER)))"""
)

_MASK_FIN = (
    "EBITDA MARGEM_EBITDA MARGEM_EBIT MARGEM_BRUTA CAPEX DEPREC_AMORT ROIC LIQUIDEZ_CORRENTE DIVIDA_TOTAL "
    "DIVIDA_LIQUIDA DL_EBITDA DIVIDA_PL ATIVO_CIRCULANTE ATIVO_NAO_CIRCULANTE CONTAS_A_RECEBER"
).split()
_MASK_SEG = "MARGEM_BRUTA ROIC LIQUIDEZ_CORRENTE DL_EBITDA DIVIDA_PL DIVIDA_TOTAL DIVIDA_LIQUIDA".split()
_ROUND4 = (
    "ROE ROA ROIC GP_A MARGEM_BRUTA MARGEM_EBIT MARGEM_EBITDA MARGEM_LIQUIDA LIQUIDEZ_CORRENTE DL_EBITDA "
    "DIVIDA_PL PAYOUT LPA VPA ALTMAN_Z BENEISH_M ACCRUAL_RATIO CRESC_RECEITA_YOY CRESC_LUCRO_YOY "
    "CAGR_RECEITA_3A CAGR_RECEITA_5A CAGR_LUCRO_3A CAGR_LUCRO_5A CASH_CONVERSION EARNINGS_STABILITY VOL_LUCRO "
    "DELTA_ROE DELTA_MARGEM MARGEM_FCO MARGEM_FCL CASH_ROA ROCE REINVESTMENT_RATE SUSTAINABLE_GROWTH CASH_RATIO"
).split()
_ROUND2 = (
    "RECEITA_LIQUIDA RESULTADO_BRUTO LUCRO_FINAL DIVIDA_LIQUIDA EBITDA FCO CAPEX FCL DEPREC_AMORT DIVIDA_TOTAL "
    "CAPITAL_DE_GIRO NOPAT PMR"
).split()


def _masked_rounded(col: str) -> str:
    expr = col
    conds = []
    if col in _MASK_FIN:
        conds.append("'FINANCEIRO'")
    if col in _MASK_SEG:
        conds.append("'SEGURADORA'")
    if conds:
        expr = f"CASE WHEN t.CATEGORIA NOT IN ({', '.join(conds)}) THEN t.{col} END"
    else:
        expr = f"t.{col}"
    if col in _ROUND4:
        expr = _round(expr, 4)
    elif col in _ROUND2:
        expr = _round(expr, 2)
    return expr


_HISTORY_SOURCE = [
    ("QTDE_ACOES", "QTDE_ACOES"), ("QTDE_ON", "QTDE_ON"), ("QTDE_PN", "QTDE_PN"),
    ("RECEITA_LIQUIDA", "RECEITA_LIQUIDA"), ("LUCRO_BRUTO", "RESULTADO_BRUTO"), ("EBIT", "EBIT"),
    ("EBITDA", "EBITDA"), ("DEPREC_AMORT", "DEPREC_AMORT"), ("LUCRO_LIQUIDO", "LUCRO_FINAL"), ("FCO", "FCO"),
    ("FCI", "FCI"), ("FCF", "FCF"), ("CAPEX", "CAPEX"), ("FCL", "FCL"), ("PROVENTOS", "PROVENTOS"),
    ("PAYOUT", "PAYOUT"), ("ATIVO_TOTAL", "ATIVO_TOTAL"), ("ATIVO_CIRCULANTE", "ATIVO_CIRCULANTE"),
    ("PASSIVO_CIRCULANTE", "PASSIVO_CIRCULANTE"), ("PATRIMONIO_LIQUIDO", "PATRIMONIO_LIQUIDO"),
    ("CAIXA_EQUIVALENTES", "CAIXA_EQUIVALENTES"), ("DIVIDA_BRUTA", "DIVIDA_TOTAL"),
    ("DIVIDA_LIQUIDA", "DIVIDA_LIQUIDA"), ("DL_EBITDA", "DL_EBITDA"), ("DIVIDA_PL", "DIVIDA_PL"),
    ("CONTAS_A_RECEBER", "CONTAS_A_RECEBER"), ("ATIVO_NAO_CIRCULANTE", "ATIVO_NAO_CIRCULANTE"),
    ("IMOBILIZADO", "IMOBILIZADO"), ("DESPESAS_OPERACIONAIS", "DESPESAS_OPERACIONAIS"), ("ROE", "ROE"),
    ("ROA", "ROA"), ("ROIC", "ROIC"), ("GP_A", "GP_A"), ("MARGEM_BRUTA", "MARGEM_BRUTA"),
    ("MARGEM_EBIT", "MARGEM_EBIT"), ("MARGEM_EBITDA", "MARGEM_EBITDA"), ("MARGEM_LIQUIDA", "MARGEM_LIQUIDA"),
    ("LIQUIDEZ_CORRENTE", "LIQUIDEZ_CORRENTE"), ("ACCRUALS", "ACCRUALS"), ("ACCRUAL_RATIO", "ACCRUAL_RATIO"),
    ("LPA", "LPA"), ("VPA", "VPA"), ("GIRO_ATIVO", "GIRO_ATIVO"), ("ALTMAN_Z", "ALTMAN_Z"),
    ("F_SCORE", "F_SCORE"), ("BENEISH_M", "BENEISH_M"),
] + [(n, n) for n in (
    "CRESC_RECEITA_YOY CRESC_LUCRO_YOY CAGR_RECEITA_3A CAGR_RECEITA_5A CAGR_LUCRO_3A CAGR_LUCRO_5A "
    "CASH_CONVERSION EARNINGS_STABILITY VOL_LUCRO DELTA_ROE DELTA_MARGEM MARGEM_FCO MARGEM_FCL CASH_ROA PMR "
    "CAPITAL_DE_GIRO ROCE NOPAT REINVESTMENT_RATE SUSTAINABLE_GROWTH CASH_RATIO"
).split()]

HISTORY_CTE = (
    TRENDS_CTE
    + ","
    + TICKERS_CTE
    + ","
    + YEARLY_CTE
    + """,
history AS (
  SELECT k.TICKER, t.ANO, t.CATEGORIA, t.SETOR_ATIV, k.RAZAO_CVM, t.CNPJ_CIA, """
    + ", ".join(f"{_masked_rounded(src)} AS {out}" for out, src in _HISTORY_SOURCE)
    + """
  FROM trends t JOIN tickers k ON t.CNPJ_CIA = k.CNPJ_CIA),
priced AS (
  SELECT h.*, y.PRECO_FIM_ANO, y.PRECO_MEDIO_ANO, y.VOLUME_MEDIO
  FROM history h LEFT JOIN yearly y ON h.TICKER = y.TICKER AND h.ANO = y.ANO),
classed AS (
  SELECT *,
    CASE WHEN TICKER LIKE '%3' THEN 'ON' WHEN TICKER LIKE '%11' THEN 'UNIT' ELSE 'PN' END AS CLASSE
  FROM priced),
class_priced AS (
  SELECT *,
    max(CASE WHEN CLASSE = 'ON' THEN PRECO_FIM_ANO END) OVER (PARTITION BY CNPJ_CIA, ANO) AS PRECO_ON,
    max(CASE WHEN CLASSE = 'PN' THEN PRECO_FIM_ANO END) OVER (PARTITION BY CNPJ_CIA, ANO) AS PRECO_PN,
    max(CASE WHEN CLASSE = 'UNIT' THEN PRECO_FIM_ANO END) OVER (PARTITION BY CNPJ_CIA, ANO) AS PRECO_UNIT
  FROM classed),
capped AS (
  SELECT *,
    CASE WHEN cons > 0 THEN cons WHEN QTDE_ACOES * PRECO_FIM_ANO > 0 THEN QTDE_ACOES * PRECO_FIM_ANO END AS cap,
    LUCRO_LIQUIDO / NULLIF(QTDE_ACOES, 0.0::DOUBLE) AS eps, PATRIMONIO_LIQUIDO / NULLIF(QTDE_ACOES, 0.0::DOUBLE) AS bvps
  FROM (SELECT *, coalesce(QTDE_ON, 0.0::DOUBLE) * coalesce(PRECO_ON, 0.0::DOUBLE)
                 + coalesce(QTDE_PN, 0.0::DOUBLE) * coalesce(PRECO_PN, 0.0::DOUBLE) AS cons FROM class_priced)),
valued AS (
  SELECT *,
    """
    + _round("cap", 0)
    + """ AS MARKET_CAP,
    CASE WHEN PRECO_FIM_ANO > 0 AND QTDE_ACOES > 0 AND eps > 0 THEN """
    + _round("PRECO_FIM_ANO / eps", 2)
    + """ END AS P_L,
    CASE WHEN PRECO_FIM_ANO > 0 AND QTDE_ACOES > 0 AND eps > 0 THEN """
    + _round("eps / PRECO_FIM_ANO", 4)
    + """ END AS EARNINGS_YIELD,
    CASE WHEN PRECO_FIM_ANO > 0 AND QTDE_ACOES > 0 AND bvps > 0 THEN """
    + _round("PRECO_FIM_ANO / bvps", 2)
    + """ END AS P_VP,
    CASE WHEN cap > 0 AND RECEITA_LIQUIDA > 0 THEN """
    + _round("cap / RECEITA_LIQUIDA", 2)
    + """ END AS P_RECEITA,
    CASE WHEN CATEGORIA = 'INDUSTRIAL' AND cap > 0 AND EBITDA > 0 THEN """
    + _round("(cap + coalesce(DIVIDA_LIQUIDA, 0.0::DOUBLE)) / EBITDA", 2)
    + """ END AS EV_EBITDA,
    CASE WHEN CATEGORIA = 'INDUSTRIAL' AND cap > 0 AND RECEITA_LIQUIDA > 0 THEN """
    + _round("(cap + coalesce(DIVIDA_LIQUIDA, 0.0::DOUBLE)) / RECEITA_LIQUIDA", 2)
    + """ END AS EV_RECEITA
  FROM capped)"""
)

AS_OF_CTE = """
as_of AS (SELECT CAST(max(fetched_at) AS DATE) AS d, CAST(year(max(fetched_at)) AS INTEGER) AS y FROM quote_rows)"""

CHECKS_CTE = (
    HISTORY_CTE
    + ","
    + AS_OF_CTE
    + """,
stats AS (
  SELECT TICKER, min(ANO) AS PRIMEIRO_ANO, max(ANO) AS ULTIMO_ANO_CVM, CAST(count(DISTINCT ANO) AS INTEGER) AS ANOS_CVM_TOTAL,
    max(CASE WHEN PRECO_FIM_ANO IS NOT NULL THEN ANO END) AS ULTIMO_ANO_YAHOO,
    CAST(count(PRECO_FIM_ANO) AS INTEGER) AS ANOS_COM_PRECO_YAHOO,
    list_sort(list_filter(range(min(ANO), max(ANO) + 1), lambda x: NOT list_contains(list(ANO), x))) AS ANOS_FALTANTES
  FROM valued GROUP BY TICKER),
flag_rows AS (
  SELECT s.*, f.*
  FROM stats s, as_of a,
  LATERAL (SELECT * FROM (VALUES
    (1, 'NO_YAHOO_HISTORY', 'HIGH', 3, s.ANOS_COM_PRECO_YAHOO = 0,
        format('{} has no year-end price in any year', s.TICKER)),
    (2, 'YAHOO_STALE', 'MEDIUM', 2, coalesce(s.ULTIMO_ANO_CVM - s.ULTIMO_ANO_YAHOO > 1, false),
        printf('last filing year %d but last priced year %d (%d years apart)', s.ULTIMO_ANO_CVM, s.ULTIMO_ANO_YAHOO,
               s.ULTIMO_ANO_CVM - s.ULTIMO_ANO_YAHOO)),
    (3, 'LIKELY_DELISTED', 'HIGH', 3, a.y - s.ULTIMO_ANO_CVM >= 2,
        printf('last filing year %d is %d years before %d', s.ULTIMO_ANO_CVM, a.y - s.ULTIMO_ANO_CVM, a.y)),
    (4, 'TICKER_MAY_BE_WRONG', 'MEDIUM', 2, s.ANOS_COM_PRECO_YAHOO = 0 AND regexp_matches(s.TICKER, '([4-8]|11)$'),
        printf('%s is a %s ticker and was never priced', s.TICKER,
               CASE WHEN s.TICKER LIKE '%11' THEN 'unit' ELSE 'preferred' END)),
    (5, 'TEMPORAL_GAP', 'LOW', 1, len(s.ANOS_FALTANTES) > 0,
        'missing years: ' || array_to_string(s.ANOS_FALTANTES, ', ')),
    (6, 'RECENT_LISTING', 'LOW', 1, s.ANOS_CVM_TOTAL < 3, printf('only %d filing years', s.ANOS_CVM_TOTAL))
  ) v(pos, FLAG, SEVERIDADE, sev_rank, raised, detail)) f
  WHERE f.raised)"""
)


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


SQL: dict[str, str] = {}

SQL["file_provenance"] = _with(
    PROVENANCE_CTE, "SELECT file_id, ANO, DOC_TYPE, SCOPE_RANK, METHOD_RANK, REQUESTED FROM provenance"
)
SQL["header_check"] = """
SELECT file_id, member, list_filter(['CD_CONTA', 'CNPJ_CIA', 'VL_CONTA', 'ORDEM_EXERC', 'DS_CONTA'],
                                    lambda x: NOT list_contains(header, x)) AS MISSING
FROM statement_files
WHERE len(list_filter(['CD_CONTA', 'CNPJ_CIA', 'VL_CONTA', 'ORDEM_EXERC', 'DS_CONTA'],
                      lambda x: NOT list_contains(header, x))) > 0
"""
SQL["typed_lines"] = _with(
    TYPED_LINES_CTE,
    "SELECT line_id, CNPJ_CIA, ANO, DOC_TYPE, SCOPE, METHOD_RANK, VERSION, CD_CONTA, DS_CONTA, VL_CONTA FROM typed",
)
SQL["filing_dedup"] = _with(WINNERS_CTE, "SELECT CNPJ_CIA, ANO, CD_CONTA, line_id, SCOPE, VERSION FROM winners")
SQL["statement_ingest"] = _with(WINNERS_CTE, "SELECT * FROM facts")
SQL["facts_refresh"] = SQL["statement_ingest"]
SQL["restatement_changes"] = _with(
    TYPED_LINES_CTE,
    """
SELECT CNPJ_CIA, ANO, SCOPE, CD_CONTA, count(DISTINCT VERSION) AS N_VERSOES, min(VERSION) AS FIRST_VERSION,
  max(VERSION) AS LAST_VERSION, count(DISTINCT VL_CONTA) AS N_VALORES
FROM typed GROUP BY CNPJ_CIA, ANO, SCOPE, CD_CONTA HAVING count(DISTINCT VERSION) >= 2""",
)
SQL["scope_mix"] = _with(
    WINNERS_CTE,
    """
SELECT CNPJ_CIA, ANO, count(*) FILTER (WHERE SCOPE = 'con') AS N_CON, count(*) FILTER (WHERE SCOPE = 'ind') AS N_IND
FROM winners GROUP BY CNPJ_CIA, ANO
HAVING count(*) FILTER (WHERE SCOPE = 'con') > 0 AND count(*) FILTER (WHERE SCOPE = 'ind') > 0""",
)
SQL["share_count_ingest"] = _with(SHARES_CTE, "SELECT * FROM shares")
SQL["share_dilution"] = _with(
    SHARES_CTE,
    """
SELECT CNPJ_CIA, ANO, QTDE_ACOES, QTDE_ANTERIOR,
  CASE WHEN QTDE_ANTERIOR > 0 AND QTDE_ACOES IS NOT NULL THEN QTDE_ACOES / QTDE_ANTERIOR - 1 END AS VARIACAO
FROM (SELECT *, lag(QTDE_ACOES) OVER (PARTITION BY CNPJ_CIA ORDER BY ANO) AS QTDE_ANTERIOR,
             row_number() OVER (PARTITION BY CNPJ_CIA ORDER BY ANO) AS rn FROM shares)
WHERE rn > 1""",
)
SQL["sector_registry_load"] = _with(SECTORS_CTE, "SELECT CNPJ_CIA, SETOR_ATIV, CATEGORIA FROM sectors")
SQL["ticker_map_load"] = _with(TICKERS_CTE, "SELECT * FROM tickers")
SQL["account_text_rules"] = _with(
    LABELS_CTE, "SELECT CNPJ_CIA, ANO, CD_CONTA, TEXT_CONTA AS CONTA FROM text_named WHERE TEXT_CONTA IS NOT NULL"
)
SQL["account_labels"] = _with(LABELS_CTE, "SELECT CNPJ_CIA, ANO, CD_CONTA, CATEGORIA, CONTA, VL_CONTA FROM labels")
SQL["account_pivot"] = _with(PIVOT_CTE, "SELECT * FROM piv")
SQL["insurer_cash"] = _with(
    PIVOT_CTE,
    """
SELECT CNPJ_CIA, ANO, CASE WHEN CATEGORIA = 'SEGURADORA' THEN CAIXA_EQUIVALENTES + APLICACOES_CP + APLICACOES_LP
  ELSE CAIXA_EQUIVALENTES END AS CAIXA_EQUIVALENTES FROM piv""",
)
SQL["net_income"] = _with(
    PIVOT_CTE,
    """
SELECT CNPJ_CIA, ANO, coalesce(NULLIF(LUCRO_CONTROLADORA, 0.0), NULLIF(LUCRO_CONTROLADORA_BCO, 0.0),
  NULLIF(LUCRO_LIQUIDO, 0.0), LUCRO_LIQUIDO_BCO) AS LUCRO_FINAL FROM piv""",
)
SQL["unmapped_accounts"] = _with(
    LABELS_CTE,
    """
SELECT CATEGORIA, CD_CONTA, count(*) AS N_FATOS, count(DISTINCT CNPJ_CIA) AS N_EMPRESAS
FROM candidates WHERE CONTA IS NULL GROUP BY CATEGORIA, CD_CONTA""",
)
SQL["account_tree_check"] = _with(
    WINNERS_CTE,
    f""",
kids AS (
  SELECT CNPJ_CIA, ANO, regexp_extract(CD_CONTA, '^(.+)\\.[^.]+$', 1) AS parent, count(*) AS N_FILHOS,
    {_xsum('VL_CONTA')} AS SOMA_FILHOS
  FROM facts WHERE regexp_extract(CD_CONTA, '^(.+)\\.[^.]+$', 1) <> '' GROUP BY ALL)
SELECT f.CNPJ_CIA, f.ANO, f.CD_CONTA, f.VL_CONTA AS VALOR, k.N_FILHOS, k.SOMA_FILHOS, f.VL_CONTA - k.SOMA_FILHOS AS DIFERENCA
FROM facts f JOIN kids k ON f.CNPJ_CIA = k.CNPJ_CIA AND f.ANO = k.ANO AND f.CD_CONTA = k.parent""",
)
SQL["registry_coverage"] = _with(
    WINNERS_CTE + "," + TICKERS_CTE,
    f""",
reg AS (
  SELECT CNPJ_CIA, count(DISTINCT CASE WHEN s <> '' THEN s END) AS N_SETORES
  FROM (SELECT {_strip('CNPJ_CIA')} AS CNPJ_CIA, {_norm('SETOR_ATIV')} AS s FROM company_registry) GROUP BY CNPJ_CIA),
tk AS (SELECT CNPJ_CIA, count(*) AS N_TICKERS FROM tickers GROUP BY CNPJ_CIA)
SELECT f.CNPJ_CIA, count(DISTINCT f.ANO) AS N_ANOS, any_value(r.CNPJ_CIA) IS NOT NULL AS EM_REGISTRO,
  coalesce(any_value(r.N_SETORES), 0) AS N_SETORES, coalesce(any_value(t.N_TICKERS), 0) AS N_TICKERS
FROM facts f LEFT JOIN reg r ON f.CNPJ_CIA = r.CNPJ_CIA LEFT JOIN tk t ON f.CNPJ_CIA = t.CNPJ_CIA
GROUP BY f.CNPJ_CIA""",
)


def _company(cols: str) -> str:
    return _with(COMPANY_CTE, f"SELECT CNPJ_CIA, ANO, {cols} FROM company")


SQL["core_ratios"] = _company("ROE, ROA, LPA, VPA, GIRO_ATIVO, MARGEM_BRUTA, MARGEM_EBIT, MARGEM_LIQUIDA")
SQL["cash_flow_items"] = _company("CAPEX, DEPREC_AMORT, PROVENTOS, FCL, PAYOUT, ACCRUALS, ACCRUAL_RATIO, GP_A")
SQL["debt_ratios"] = _company("DIVIDA_TOTAL, DIVIDA_LIQUIDA, DIVIDA_PL, LIQUIDEZ_CORRENTE, ALAVANCAGEM_LP, DL_EBITDA")
SQL["ebitda_roic"] = _company("EBITDA, MARGEM_EBITDA, ROIC")
SQL["altman_z"] = _company("ALTMAN_Z")
SQL["efficiency_ratios"] = _company(
    "MARGEM_FCO, MARGEM_FCL, CASH_ROA, PMR, CAPITAL_DE_GIRO, ROCE, NOPAT, REINVESTMENT_RATE, SUSTAINABLE_GROWTH, CASH_RATIO"
)


def _median(col: str) -> str:
    return f"""(SELECT sum(v) / count(v) FROM (
      SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS r, count(*) OVER () AS n
      FROM company x WHERE x.CATEGORIA = g.CATEGORIA AND x.ANO = g.ANO AND x.{col} IS NOT NULL)
    WHERE r = floor((n + 1) / 2) OR r = ceil((n + 1) / 2))"""


SQL["sector_ratio_medians"] = _with(
    COMPANY_CTE,
    f"""
SELECT g.CATEGORIA, g.ANO, g.N, {_median('ROE')} AS MEDIANA_ROE, {_median('MARGEM_LIQUIDA')} AS MEDIANA_MARGEM_LIQUIDA
FROM (SELECT CATEGORIA, ANO, count(*) AS N FROM company GROUP BY CATEGORIA, ANO) g""",
)
SQL["peer_ranks"] = _with(
    COMPANY_CTE,
    """
SELECT CNPJ_CIA, ANO, CATEGORIA,
  CASE WHEN count(*) OVER w = 1 THEN 0.0 ELSE (rank() OVER (w ORDER BY ROE) - 1) / (count(*) OVER w - 1) END AS RANK_ROE
FROM company WHERE ROE IS NOT NULL
WINDOW w AS (PARTITION BY CATEGORIA, ANO)""",
)


def _trend(cols: str) -> str:
    return _with(TRENDS_CTE, f"SELECT CNPJ_CIA, ANO, {cols} FROM trends")


SQL["piotroski_fscore"] = _trend("F_SCORE")
SQL["beneish_mscore"] = _trend("BENEISH_M")
SQL["yoy_growth"] = _trend("CRESC_RECEITA_YOY, CRESC_LUCRO_YOY, DELTA_ROE, DELTA_MARGEM, CASH_CONVERSION")
SQL["cagr_growth"] = _trend("CAGR_RECEITA_3A, CAGR_RECEITA_5A, CAGR_LUCRO_3A, CAGR_LUCRO_5A")
SQL["rolling_factors"] = _trend("EARNINGS_STABILITY, VOL_LUCRO")

SQL["quote_ingest"] = _with(QUOTES_CTE, "SELECT * FROM clean")
SQL["quote_coverage"] = _with(
    QUOTES_CTE + "," + TICKERS_CTE,
    "SELECT DISTINCT TICKER FROM tickers WHERE TICKER NOT IN (SELECT TICKER FROM clean)",
)
SQL["yearly_prices"] = _with(YEARLY_CTE, "SELECT * FROM yearly")
SQL["latest_close"] = _with(
    QUOTES_CTE,
    "SELECT TICKER, max(DATA) AS DATA_COTACAO, arg_max(FECHAMENTO, DATA) AS PRECO_ATUAL FROM clean GROUP BY TICKER",
)
SQL["quote_anomalies"] = _with(
    QUOTES_CTE,
    """
SELECT TICKER, DATA, p AS PROBLEMAS FROM (
  SELECT TICKER, DATA, list_filter([
      CASE WHEN MAXIMA < MINIMA THEN 'HIGH_BELOW_LOW' END,
      CASE WHEN FECHAMENTO > MAXIMA THEN 'CLOSE_ABOVE_HIGH' END,
      CASE WHEN FECHAMENTO < MINIMA THEN 'CLOSE_BELOW_LOW' END,
      CASE WHEN FECHAMENTO <= 0 THEN 'NON_POSITIVE_CLOSE' END], lambda x: x IS NOT NULL) AS p
  FROM clean) WHERE len(p) > 0""",
)
SQL["annual_returns"] = _with(
    QUOTES_CTE,
    """,
ya AS (SELECT TICKER, CAST(year(DATA) AS INTEGER) AS ANO, arg_max(FECHAMENTO_AJUSTADO, DATA) AS a FROM clean GROUP BY ALL)
SELECT c.TICKER, c.ANO, CASE WHEN p.a > 0 THEN c.a / p.a - 1 END AS RETORNO
FROM ya c JOIN ya p ON c.TICKER = p.TICKER AND p.ANO = c.ANO - 1""",
)
SQL["ticker_fundamentals"] = _with(
    HISTORY_CTE,
    """
SELECT TICKER, ANO, CNPJ_CIA, RAZAO_CVM, CATEGORIA, QTDE_ACOES, QTDE_ON, QTDE_PN, PATRIMONIO_LIQUIDO, PROVENTOS,
  RECEITA_LIQUIDA, LUCRO_LIQUIDO, EBITDA, DIVIDA_LIQUIDA, ROE, PRECO_FIM_ANO FROM priced""",
)
SQL["indicator_history"] = _with(HISTORY_CTE, "SELECT * FROM history")
SQL["share_class_prices"] = _with(
    HISTORY_CTE, "SELECT TICKER, ANO, CLASSE, PRECO_ON, PRECO_PN, PRECO_UNIT FROM class_priced"
)
SQL["market_cap"] = _with(HISTORY_CTE, "SELECT TICKER, ANO, MARKET_CAP FROM valued")
SQL["per_share_multiples"] = _with(HISTORY_CTE, "SELECT TICKER, ANO, P_L, EARNINGS_YIELD, P_VP FROM valued")
SQL["ev_multiples"] = _with(HISTORY_CTE, "SELECT TICKER, ANO, P_RECEITA, EV_EBITDA, EV_RECEITA FROM valued")
SQL["historical_valuation"] = _with(
    HISTORY_CTE,
    """
SELECT TICKER, ANO, CNPJ_CIA, CATEGORIA, PROVENTOS, PRECO_FIM_ANO, PRECO_MEDIO_ANO, VOLUME_MEDIO, MARKET_CAP, P_L,
  EARNINGS_YIELD, P_VP, P_RECEITA, EV_EBITDA, EV_RECEITA FROM valued""",
)
SQL["valued_indicator_history"] = _with(
    HISTORY_CTE,
    "SELECT * EXCLUDE (CLASSE, PRECO_ON, PRECO_PN, PRECO_UNIT, cons, cap, eps, bvps) FROM valued",
)
SQL["latest_fiscal_year"] = _with(
    HISTORY_CTE,
    "SELECT TICKER, max(ANO) AS ANO_REFERENCIA, arg_max(PRECO_FIM_ANO, ANO) AS PRECO_FIM_ANO FROM priced GROUP BY TICKER",
)
SQL["dividend_yield"] = _with(
    HISTORY_CTE,
    "SELECT TICKER, ANO, PROVENTOS / MARKET_CAP AS DIVIDEND_YIELD FROM valued WHERE MARKET_CAP > 0 AND PROVENTOS IS NOT NULL",
)
SQL["value_screen"] = _with(
    HISTORY_CTE,
    """
SELECT TICKER, ANO, F_SCORE, P_L, ROE FROM (
  SELECT *, row_number() OVER (PARTITION BY TICKER ORDER BY ANO DESC, CNPJ_CIA ASC) AS rk FROM valued)
WHERE rk = 1 AND F_SCORE >= 7 AND P_L <= 15 AND ROE >= 0.10""",
)
SQL["history_stats"] = _with(
    CHECKS_CTE,
    "SELECT TICKER, PRIMEIRO_ANO, ULTIMO_ANO_CVM, ANOS_CVM_TOTAL, ULTIMO_ANO_YAHOO, ANOS_COM_PRECO_YAHOO FROM stats",
)
SQL["missing_years"] = _with(CHECKS_CTE, "SELECT TICKER, ANOS_FALTANTES FROM stats")
SQL["quality_flags"] = _with(CHECKS_CTE, "SELECT TICKER, FLAG, SEVERIDADE FROM flag_rows")

REPORT_CTE = (
    CHECKS_CTE
    + """,
last_rows AS (
  SELECT TICKER, CATEGORIA, RAZAO_CVM, PRECO_FIM_ANO FROM (
    SELECT *, row_number() OVER (PARTITION BY TICKER ORDER BY ANO DESC, CNPJ_CIA ASC) AS rk FROM valued) WHERE rk = 1),
agg_flags AS (
  SELECT TICKER, max(sev_rank) AS sev, string_agg(FLAG, ',' ORDER BY pos) AS FLAGS,
    string_agg(detail, ' | ' ORDER BY pos) AS DETALHES
  FROM flag_rows GROUP BY TICKER),
report AS (
  SELECT s.TICKER, l.CATEGORIA, l.RAZAO_CVM,
    CASE coalesce(a.sev, 0) WHEN 0 THEN 'OK' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' ELSE 'HIGH' END AS SEVERIDADE,
    coalesce(a.FLAGS, '') AS FLAGS,
    (s.TICKER IN (SELECT TICKER FROM clean)) OR l.PRECO_FIM_ANO IS NOT NULL AS TEM_PRECO_ATUAL,
    s.ULTIMO_ANO_CVM, s.ULTIMO_ANO_YAHOO, s.ULTIMO_ANO_CVM - s.ULTIMO_ANO_YAHOO AS GAP_ANOS_PRECO,
    s.ANOS_CVM_TOTAL, s.ANOS_COM_PRECO_YAHOO, coalesce(a.DETALHES, '') AS DETALHES
  FROM stats s LEFT JOIN last_rows l ON s.TICKER = l.TICKER LEFT JOIN agg_flags a ON s.TICKER = a.TICKER)"""
)
SQL["quality_report"] = _with(REPORT_CTE, "SELECT * FROM report")
SQL["severity_summary"] = _with(
    REPORT_CTE,
    """
SELECT count(*) AS TOTAL,
  count(*) FILTER (WHERE SEVERIDADE = 'OK') AS N_OK, count(*) FILTER (WHERE SEVERIDADE = 'LOW') AS N_LOW,
  count(*) FILTER (WHERE SEVERIDADE = 'MEDIUM') AS N_MEDIUM, count(*) FILTER (WHERE SEVERIDADE = 'HIGH') AS N_HIGH,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE SEVERIDADE = 'OK') / count(*) ELSE 0.0 END AS PCT_OK,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE SEVERIDADE = 'LOW') / count(*) ELSE 0.0 END AS PCT_LOW,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE SEVERIDADE = 'MEDIUM') / count(*) ELSE 0.0 END AS PCT_MEDIUM,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE SEVERIDADE = 'HIGH') / count(*) ELSE 0.0 END AS PCT_HIGH
FROM report""",
)
SQL["flag_counts"] = _with(CHECKS_CTE, "SELECT FLAG, count(*) AS N FROM flag_rows GROUP BY FLAG")
SQL["high_severity_tickers"] = _with(
    REPORT_CTE, "SELECT TICKER, FLAGS FROM report WHERE SEVERIDADE = 'HIGH' ORDER BY TICKER LIMIT 10"
)
_AUDIT = (
    """
SELECT count(*) FILTER (WHERE j) AS GAPS_COUNT, count(DISTINCT CASE WHEN j THEN TICKER END) AS TICKERS_WITH_GAPS,
  count(*) FILTER (WHERE abs(ROE) > 5) AS ROE_OUTLIERS,
  CASE WHEN count(*) > 0 THEN """
    + _round("100.0 * count(*) FILTER (WHERE coalesce(RECEITA_LIQUIDA = 0, true)) / count(*)", 1)
    + """ ELSE 0.0 END AS ZERO_REVENUE_PCT
FROM (SELECT *, ANO - lag(ANO) OVER (PARTITION BY TICKER ORDER BY ANO) > 1 AS j FROM priced)"""
)
SQL["panel_audit"] = _with(HISTORY_CTE, _AUDIT)
SQL["coverage_figures"] = _with(
    HISTORY_CTE,
    """
SELECT count(*) AS HIST_ROWS, count(DISTINCT TICKER) AS HIST_TICKERS, count(PRECO_FIM_ANO) AS WITH_YEAR_PRICE,
  count(MARKET_CAP) AS WITH_MARKET_CAP,
  CASE WHEN count(*) > 0 THEN 100.0 * count(PRECO_FIM_ANO) / count(*) ELSE 0.0 END AS PCT_YEAR_PRICE,
  CASE WHEN count(*) > 0 THEN 100.0 * count(MARKET_CAP) / count(*) ELSE 0.0 END AS PCT_MARKET_CAP,
  (SELECT count(*) FROM clean) AS QUOTE_ROWS, (SELECT count(DISTINCT TICKER) FROM clean) AS QUOTE_TICKERS
FROM valued""",
)

SQL["requested_quotes"] = _with(
    TICKERS_CTE + "," + QUOTES_CTE, "SELECT * FROM clean WHERE TICKER IN (SELECT TICKER FROM tickers)"
)

# The winner is sought anew for every moment at which a line of the account landed.
SQL["fact_timeline"] = _with(
    TYPED_LINES_CTE
    + """,
dated AS (
  SELECT t.*, f.landed_at FROM typed t JOIN statement_lines l USING (line_id) JOIN statement_files f USING (file_id)),
moments AS (SELECT DISTINCT CNPJ_CIA, ANO, CD_CONTA, landed_at AS t FROM dated),
known AS (
  SELECT * FROM (
    SELECT m.*, d.VL_CONTA, row_number() OVER (PARTITION BY m.CNPJ_CIA, m.ANO, m.CD_CONTA, m.t
      ORDER BY d.SCOPE, d.METHOD_RANK, d.VERSION DESC NULLS LAST, d.VL_CONTA DESC NULLS LAST,
               d.DS_CONTA NULLS LAST, d.line_id) AS rk
    FROM moments m JOIN dated d
      ON m.CNPJ_CIA = d.CNPJ_CIA AND m.ANO = d.ANO AND m.CD_CONTA = d.CD_CONTA AND d.landed_at <= m.t) WHERE rk = 1),
begun AS (
  SELECT * FROM (
    SELECT *, lag(VL_CONTA) OVER w AS before, row_number() OVER w AS nth
    FROM known WINDOW w AS (PARTITION BY CNPJ_CIA, ANO, CD_CONTA ORDER BY t))
  WHERE nth = 1 OR VL_CONTA IS DISTINCT FROM before)""",
    """
SELECT CNPJ_CIA, ANO, CD_CONTA, t AS VALID_FROM, lead(t) OVER (PARTITION BY CNPJ_CIA, ANO, CD_CONTA ORDER BY t) AS VALID_TO, VL_CONTA
FROM begun""",
)

SQL["daily_multiples"] = _with(
    HISTORY_CTE
    + """,
published AS (
  SELECT t.CNPJ_CIA, t.ANO, CAST(min(f.landed_at) AS DATE) AS day
  FROM typed t JOIN statement_lines l USING (line_id) JOIN statement_files f USING (file_id) GROUP BY ALL),
matched AS (
  SELECT * FROM (
    SELECT q.TICKER, q.DATA, v.ANO, v.CNPJ_CIA, q.FECHAMENTO, v.QTDE_ACOES AS n,
      v.LUCRO_LIQUIDO / NULLIF(v.QTDE_ACOES, 0.0::DOUBLE) AS e, v.PATRIMONIO_LIQUIDO / NULLIF(v.QTDE_ACOES, 0.0::DOUBLE) AS b,
      row_number() OVER (PARTITION BY q.TICKER, q.DATA ORDER BY v.ANO DESC, v.CNPJ_CIA) AS rk
    FROM clean q JOIN valued v ON q.TICKER = v.TICKER
    JOIN published p ON v.CNPJ_CIA = p.CNPJ_CIA AND v.ANO = p.ANO AND p.day < q.DATA) WHERE rk = 1)""",
    """
SELECT TICKER, DATA, ANO, CNPJ_CIA, FECHAMENTO,
  CASE WHEN FECHAMENTO > 0 AND n > 0 AND e > 0 THEN FECHAMENTO / e END AS P_L,
  CASE WHEN FECHAMENTO > 0 AND n > 0 AND e > 0 THEN e / FECHAMENTO END AS EARNINGS_YIELD,
  CASE WHEN FECHAMENTO > 0 AND n > 0 AND b > 0 THEN FECHAMENTO / b END AS P_VP
FROM matched""",
)

SQL["screen_backtest"] = _with(
    HISTORY_CTE
    + """,
rows AS (
  SELECT TICKER, ANO, arg_min(coalesce(F_SCORE >= 7 AND P_L <= 15 AND ROE >= 0.10, false), CNPJ_CIA) AS picked
  FROM valued GROUP BY TICKER, ANO),
prices AS (
  SELECT r.TICKER, r.ANO, r.picked,
    arg_max(q.FECHAMENTO_AJUSTADO, q.DATA) FILTER (WHERE year(q.DATA) = r.ANO + 1 AND month(q.DATA) = 6) AS buy,
    arg_max(q.FECHAMENTO_AJUSTADO, q.DATA) FILTER (WHERE q.DATA <= make_date(r.ANO + 2, 6, 30)) AS sell
  FROM rows r JOIN clean q ON r.TICKER = q.TICKER GROUP BY ALL)""",
    """
SELECT ANO, count(*) AS N_TICKERS, count(*) FILTER (WHERE picked) AS N_ESCOLHIDOS,
  avg(sell / buy - 1) AS RETORNO_TODOS, avg(sell / buy - 1) FILTER (WHERE picked) AS RETORNO_ESCOLHIDOS
FROM prices WHERE buy > 0 AND make_date(ANO + 2, 6, 30) <= (SELECT max(DATA) FROM clean) GROUP BY ANO""",
)

SQL["quality_by_year"] = _with(
    HISTORY_CTE
    + """,
bases AS (SELECT CAST(unnest(range(min(ANO), max(ANO) + 1)) AS INTEGER) AS y FROM valued),
seen AS (
  SELECT y, TICKER, min(ANO) AS a, max(ANO) AS z, count(DISTINCT ANO) AS n, count(PRECO_FIM_ANO) AS priced,
    max(CASE WHEN PRECO_FIM_ANO IS NOT NULL THEN ANO END) AS last_priced
  FROM bases JOIN valued ON ANO <= y GROUP BY y, TICKER),
rated AS (
  SELECT y, CASE WHEN priced = 0 OR y + 1 - z >= 2 THEN 'HIGH' WHEN z - last_priced > 1 THEN 'MEDIUM'
                 WHEN z - a + 1 > n OR n < 3 THEN 'LOW' ELSE 'OK' END AS s
  FROM seen)""",
    """
SELECT y AS ANO_BASE, l.s AS SEVERIDADE, count(*) FILTER (WHERE r.s = l.s) AS N_TICKERS,
  100.0::DOUBLE * count(*) FILTER (WHERE r.s = l.s) / count(*) AS PCT
FROM rated r, (VALUES ('OK'), ('LOW'), ('MEDIUM'), ('HIGH')) l(s) GROUP BY y, l.s""",
)


def _proposed_pivot() -> str:
    """The account pivot under a proposed chart, bank keyword and dividend text."""
    changes = (
        ("SETOR_ATIV LIKE '%BANCO%'", "SETOR_ATIV LIKE '%INTERMEDIACAO%' OR SETOR_ATIV LIKE '%BANCO%'"),
        (f"{_D} LIKE '%DIVIDENDO%'", f"{_D} LIKE '%JUROS S/ CAPITAL%' OR {_D} LIKE '%DIVIDENDO%'"),
        (
            "SELECT DISTINCT CATEGORIA, CD_CONTA, CONTA FROM account_chart",
            "SELECT DISTINCT CATEGORIA, CD_CONTA, CASE WHEN CATEGORIA = 'INDUSTRIAL' AND CD_CONTA = '1.01.02' "
            "THEN 'APLICACOES_CP' ELSE CONTA END AS CONTA FROM account_chart",
        ),
    )
    cte = PIVOT_CTE
    for old, new in changes:
        cte = cte.replace(old, new)
    return _with(cte, "SELECT * FROM piv")


_PAIRS = ", ".join(f"{{'k': '{a}', 'x': coalesce(o.{a}, 0), 'y': coalesce(p.{a}, 0)}}" for a in ACCOUNTS)
SQL["rule_change_impact"] = f"""
SELECT CNPJ_CIA, ANO, v.k AS CONTA, v.x AS VALOR_ATUAL, v.y AS VALOR_PROPOSTO FROM (
  SELECT CNPJ_CIA, ANO, unnest([{_PAIRS}]) AS v
  FROM ({SQL["account_pivot"]}) o FULL JOIN ({_proposed_pivot()}) p USING (CNPJ_CIA, ANO))
WHERE abs(v.x - v.y) > 0.01
"""

# Every missed session of a ticker is listed, then neighbouring ones are joined.
SQL["missed_sessions"] = _with(
    QUOTES_CTE,
    """
, sessions AS (SELECT DATA, row_number() OVER (ORDER BY DATA) AS n FROM (SELECT DISTINCT DATA FROM clean)),
missed AS (
  SELECT t.TICKER, s.DATA, s.n - row_number() OVER (PARTITION BY t.TICKER ORDER BY s.n) AS run
  FROM (SELECT TICKER, min(DATA) AS first FROM clean GROUP BY TICKER) t
  JOIN sessions s ON s.DATA > t.first
  ANTI JOIN clean q ON q.TICKER = t.TICKER AND q.DATA = s.DATA)
SELECT TICKER, min(DATA) AS INICIO, max(DATA) AS FIM, count(*) AS N_PREGOES FROM missed GROUP BY TICKER, run""",
)
SQL["price_risk"] = _with(
    QUOTES_CTE,
    """
, daily AS (
  SELECT TICKER, DATA, year(DATA) AS ANO, FECHAMENTO_AJUSTADO AS a,
    FECHAMENTO_AJUSTADO / lag(FECHAMENTO_AJUSTADO) OVER (PARTITION BY TICKER ORDER BY DATA) - 1 AS r
  FROM clean WHERE FECHAMENTO_AJUSTADO > 0),
paired AS (
  SELECT *, avg(r) OVER (PARTITION BY DATA) AS m, a / max(a) OVER (PARTITION BY TICKER, ANO ORDER BY DATA) - 1 AS fall FROM daily)
SELECT TICKER, CAST(ANO AS INTEGER) AS ANO, count(r) AS N_RETORNOS, stddev_samp(r) * sqrt(252) AS VOLATILIDADE,
  CASE WHEN var_samp(m) FILTER (WHERE r IS NOT NULL) <> 0 THEN covar_samp(r, m) / var_samp(m) FILTER (WHERE r IS NOT NULL) END AS BETA,
  min(fall) AS QUEDA_MAXIMA
FROM paired GROUP BY TICKER, ANO HAVING count(r) >= 2""",
)
SQL["market_cap_check"] = _with(
    HISTORY_CTE,
    f"""
SELECT TICKER, ANO, CNPJ_CIA,
  CASE WHEN PRECO_FIM_ANO > 0 AND QTDE_ACOES > 0 THEN {_round('PRECO_FIM_ANO * QTDE_ACOES', 0)} END AS VALOR_SIMPLES, MARKET_CAP,
  list_filter([CASE WHEN QTDE_ON > 0 AND PRECO_ON IS NULL THEN 'ON' END, CASE WHEN QTDE_PN > 0 AND PRECO_PN IS NULL THEN 'PN' END],
    lambda x: x IS NOT NULL) AS CLASSES_SEM_PRECO
FROM valued""",
)
SQL["requested_facts"] = _with(
    WINNERS_CTE,
    f"""
SELECT * FROM facts WHERE ANO BETWEEN 2010 AND 2025 AND CNPJ_CIA <> ''
  AND CNPJ_CIA IN (SELECT {_strip('CNPJ_CIA')} FROM ticker_map WHERE CNPJ_CIA IS NOT NULL)""",
)
# The facts as they stood before the later members are sought anew.
SQL["history_refresh"] = _with(
    TRENDS_CTE,
    """
, earlier AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY t.CNPJ_CIA, t.ANO, t.CD_CONTA
      ORDER BY SCOPE ASC, METHOD_RANK ASC, VERSION DESC NULLS LAST, t.VL_CONTA DESC NULLS LAST, t.DS_CONTA ASC NULLS LAST, t.line_id ASC) AS rk
    FROM typed t JOIN statement_lines l ON l.line_id = t.line_id JOIN statement_files f ON f.file_id = l.file_id
    WHERE f.landed_at <= TIMESTAMP '2025-12-31') WHERE rk = 1),
changed AS (
  SELECT f.CNPJ_CIA, min(f.ANO) AS since FROM facts f
  LEFT JOIN earlier e ON e.CNPJ_CIA = f.CNPJ_CIA AND e.ANO = f.ANO AND e.CD_CONTA = f.CD_CONTA
  WHERE e.line_id IS NULL OR e.DOC_TYPE IS DISTINCT FROM f.DOC_TYPE OR e.DS_CONTA IS DISTINCT FROM f.DS_CONTA
    OR e.VL_CONTA IS DISTINCT FROM f.VL_CONTA
  GROUP BY f.CNPJ_CIA)
SELECT t.CNPJ_CIA, t.ANO, ROE, F_SCORE, BENEISH_M, CRESC_RECEITA_YOY, CAGR_LUCRO_5A, EARNINGS_STABILITY,
  coalesce(t.ANO >= c.since, false) AS RECALCULADO
FROM trends t LEFT JOIN changed c ON c.CNPJ_CIA = t.CNPJ_CIA""",
)
SQL["sector_overview"] = _with(
    HISTORY_CTE,
    """
, worth AS (SELECT CNPJ_CIA, ANO, max(MARKET_CAP) AS v FROM valued GROUP BY CNPJ_CIA, ANO),
b AS (SELECT c.*, w.v FROM company c LEFT JOIN worth w ON w.CNPJ_CIA = c.CNPJ_CIA AND w.ANO = c.ANO)
SELECT ANO, CATEGORIA, SETOR_ATIV, count(*) AS N_EMPRESAS, sum(RECEITA_LIQUIDA) AS RECEITA, sum(LUCRO_FINAL) AS LUCRO, sum(v) AS VALOR,
  CASE WHEN sum(LUCRO_FINAL) FILTER (WHERE v IS NOT NULL) > 0 THEN sum(v) / sum(LUCRO_FINAL) FILTER (WHERE v IS NOT NULL) END AS P_L,
  sum(RECEITA_LIQUIDA ** 2) FILTER (WHERE RECEITA_LIQUIDA > 0) / sum(RECEITA_LIQUIDA) FILTER (WHERE RECEITA_LIQUIDA > 0) ** 2 AS CONCENTRACAO
FROM b GROUP BY GROUPING SETS ((ANO), (ANO, CATEGORIA), (ANO, CATEGORIA, SETOR_ATIV))""",
)
SQL["run_metrics"] = _with(
    REPORT_CTE,
    f"""
, figures AS (
  SELECT count(*) AS rows_generated, count(DISTINCT TICKER) AS unique_tickers, count(PRECO_FIM_ANO) AS market_coverage_rows FROM priced),
snapshot AS (
  SELECT count(*) AS n, count(coalesce(q.d, CASE WHEN p.price IS NOT NULL THEN DATE '2000-01-01' END)) AS covered
  FROM (SELECT TICKER, max_by(struct_pack(x := PRECO_FIM_ANO), ANO).x AS price FROM priced GROUP BY TICKER) p
  LEFT JOIN (SELECT TICKER, max(DATA) AS d FROM clean GROUP BY TICKER) q ON q.TICKER = p.TICKER),
quotes AS (SELECT count(*) AS n, count(DISTINCT TICKER) AS t FROM clean WHERE TICKER IN (SELECT TICKER FROM tickers)),
audit AS ({_AUDIT}),
levels AS (SELECT SEVERIDADE AS s, count(*) AS n FROM report GROUP BY SEVERIDADE)
SELECT METRICA, CAST(VALOR AS DOUBLE) AS VALOR FROM (
  SELECT 'rows_generated' AS METRICA, rows_generated::DOUBLE AS VALOR FROM figures UNION ALL
  SELECT 'unique_tickers', unique_tickers FROM figures UNION ALL
  SELECT 'market_coverage_rows', market_coverage_rows FROM figures UNION ALL
  SELECT 'market_coverage_pct', coalesce({_round('100.0 * market_coverage_rows / nullif(rows_generated, 0)', 1)}, 0) FROM figures UNION ALL
  SELECT 'snapshot_tickers', n FROM snapshot UNION ALL
  SELECT 'snapshot_coverage_rows', covered FROM snapshot UNION ALL
  SELECT 'snapshot_coverage_pct', coalesce({_round('100.0 * covered / nullif(n, 0)', 1)}, 0) FROM snapshot UNION ALL
  SELECT 'quote_rows', n FROM quotes UNION ALL
  SELECT 'quote_tickers', t FROM quotes UNION ALL
  SELECT 'sessions_per_ticker', coalesce(n // nullif(t, 0), 0) FROM quotes UNION ALL
  SELECT 'temporal_gaps', GAPS_COUNT FROM audit UNION ALL
  SELECT 'roe_outliers', ROE_OUTLIERS FROM audit UNION ALL
  SELECT 'zero_revenue_pct', ZERO_REVENUE_PCT FROM audit UNION ALL
  SELECT 'dq_' || lower(k), coalesce((SELECT n FROM levels WHERE s = k), 0) FROM (VALUES ('OK'), ('LOW'), ('MEDIUM'), ('HIGH')) v(k))""",
)
_RULES = (
    "starts_with(CD_CONTA, '6.01') AND (d LIKE '%DEPRECIA%' OR d LIKE '%AMORTIZA%') AND d NOT LIKE '%AJUSTE%' AND d NOT LIKE '%JUROS%'",
    "starts_with(CD_CONTA, '6.02') AND (d LIKE '%AQUISIC%' OR d LIKE '%ADIC%' OR d LIKE '%COMPRA%') AND (d LIKE '%IMOBILIZADO%' OR d LIKE '%INTANGIVEL%')",
    "starts_with(CD_CONTA, '6.03') AND (d LIKE '%DIVIDENDO%' OR d LIKE '%JCP%' OR d LIKE '%JURO SOBRE CAPITAL%' "
    "OR d LIKE '%JUROS SOBRE CAPITAL%' OR d LIKE '%JURO S CAPITAL%' OR d LIKE '%JUROS S CAPITAL%')",
    "CATEGORIA = 'SEGURADORA' AND (d LIKE '%RESULTADO ANTES DO RESULTADO FINANCEIRO%' OR d LIKE '%RESULTADO ANTES DAS RECEITAS%')",
)
SQL["rule_usage"] = _with(
    LABELS_CTE,
    f"""
, words AS (
  SELECT 'SETOR' AS TIPO, i AS rule, w AS REGRA FROM (
    SELECT unnest(['BANCO', 'ARRENDAMENTO', 'FACTORING', 'CREDITO', 'SECURITIZACAO', 'SEGURO', 'SEGURADORA', 'PREVIDENCIA', 'CAPITALIZACAO']) AS w,
      unnest(range(9)) AS i)),
entries AS (
  SELECT 'CONTA' AS TIPO, 3 + row_number() OVER (ORDER BY CATEGORIA, CD_CONTA) AS rule, CATEGORIA || ' ' || CD_CONTA AS REGRA, CATEGORIA, CD_CONTA
  FROM (SELECT DISTINCT CATEGORIA, CD_CONTA FROM account_chart)),
named AS (
  SELECT * FROM words UNION ALL SELECT TIPO, rule, REGRA FROM entries UNION ALL
  SELECT 'CONTA', i, r FROM (SELECT unnest(['DEPREC_AMORT', 'CAPEX_VAL', 'DIVIDENDOS_PAGOS', 'EBIT']) AS r, unnest(range(4)) AS i)),
described AS (SELECT row_number() OVER () AS id, *, {_norm('DS_CONTA')} AS d FROM facts_cat),
met AS (
  SELECT 'SETOR' AS TIPO, hash(s.CNPJ_CIA) AS id, w.rule, s.SETOR_ATIV AS example
  FROM sectors s JOIN words w ON contains(s.SETOR_ATIV, w.REGRA) UNION ALL
  """
    + " UNION ALL ".join(f"SELECT 'CONTA', id, {i}, DS_CONTA FROM described WHERE {cond}" for i, cond in enumerate(_RULES))
    + """ UNION ALL
  SELECT 'CONTA', id, rule, DS_CONTA FROM described JOIN entries USING (CATEGORIA, CD_CONTA)),
decided AS (SELECT *, min(rule) OVER (PARTITION BY TIPO, id) AS winner FROM met),
lost AS (
  SELECT TIPO, rule, winner, row_number() OVER (PARTITION BY TIPO, rule ORDER BY count(*) DESC, winner) AS place
  FROM decided WHERE winner <> rule GROUP BY TIPO, rule, winner),
counted AS (
  SELECT TIPO, rule, count(*) AS n, count(*) FILTER (WHERE winner = rule) AS own, min(example) FILTER (WHERE winner <> rule) AS example
  FROM decided GROUP BY TIPO, rule)
SELECT k.TIPO, k.REGRA, coalesce(c.n, 0) AS N_CASOS, coalesce(c.own, 0) AS N_DECIDE, w.REGRA AS VENCIDA_POR, c.example AS EXEMPLO
FROM named k LEFT JOIN counted c ON c.TIPO = k.TIPO AND c.rule = k.rule
LEFT JOIN lost l ON l.TIPO = k.TIPO AND l.rule = k.rule AND l.place = 1
LEFT JOIN named w ON w.TIPO = k.TIPO AND w.rule = l.winner""",
)
# Every row meets the rows of all its peers; the medians are taken anew for each.
SQL["peer_valuation"] = _with(
    HISTORY_CTE,
    """
, met AS (
  SELECT v.TICKER, v.ANO, v.CNPJ_CIA, v.SETOR_ATIV, v.PRECO_FIM_ANO AS price,
    count(DISTINCT p.CNPJ_CIA) FILTER (WHERE coalesce(p.P_L, p.P_VP, p.P_RECEITA) IS NOT NULL) AS n,
    v.PRECO_FIM_ANO * median(p.P_L) / nullif(v.P_L, 0) AS a,
    v.PRECO_FIM_ANO * median(p.P_VP) / nullif(v.P_VP, 0) AS b,
    v.PRECO_FIM_ANO * median(p.P_RECEITA) / nullif(v.P_RECEITA, 0) AS c
  FROM valued v LEFT JOIN valued p ON p.ANO = v.ANO AND p.SETOR_ATIV = v.SETOR_ATIV AND p.CNPJ_CIA <> v.CNPJ_CIA
  GROUP BY v.TICKER, v.ANO, v.CNPJ_CIA, v.SETOR_ATIV, v.PRECO_FIM_ANO, v.P_L, v.P_VP, v.P_RECEITA)
SELECT TICKER, ANO, CNPJ_CIA, SETOR_ATIV, n AS N_PARES, a AS PRECO_P_L, b AS PRECO_P_VP, c AS PRECO_P_RECEITA,
  list_avg(list_filter([a, b, c], lambda x: x IS NOT NULL)) / price - 1 AS POTENCIAL
FROM met""",
)
