"""Declared schemas of the landed input tables, so no job infers a schema."""

from __future__ import annotations

STATEMENT_LINES = (
    "line_id bigint, file_id bigint, CNPJ_CIA string, DT_REFER string, VERSAO string, "
    "DENOM_CIA string, ESCALA_MOEDA string, ORDEM_EXERC string, CD_CONTA string, "
    "DS_CONTA string, VL_CONTA string"
)
STATEMENT_FILES = (
    "file_id bigint, archive string, member string, header array<string>, "
    "landed_at timestamp, line_count bigint"
)
CAPITAL_FILINGS = (
    "doc_id bigint, source_file string, CNPJ_Companhia string, Data_Referencia string, "
    "Versao string, Tipo_Capital string, Quantidade_Acoes_Ordinarias string, "
    "Quantidade_Acoes_Preferenciais string, Quantidade_Total_Acoes string"
)
COMPANY_REGISTRY = "CNPJ_CIA string, DENOM_SOCIAL string, DT_REG string, SIT string, SETOR_ATIV string"
TICKER_MAP = "CNPJ_CIA string, TICKER string, RAZAO_CVM string"
QUOTE_ROWS = (
    "SYMBOL string, DATA string, ABERTURA double, MAXIMA double, MINIMA double, "
    "FECHAMENTO double, FECHAMENTO_AJUSTADO double, VOLUME double, fetched_at timestamp"
)
ACCOUNT_CHART = "CATEGORIA string, CD_CONTA string, CONTA string"

BY_NAME = {
    "statement_lines": STATEMENT_LINES,
    "statement_files": STATEMENT_FILES,
    "capital_filings": CAPITAL_FILINGS,
    "company_registry": COMPANY_REGISTRY,
    "ticker_map": TICKER_MAP,
    "quote_rows": QUOTE_ROWS,
    "account_chart": ACCOUNT_CHART,
}

# Account facts as written by the statement ingest.
FACTS = "CNPJ_CIA string, ANO int, DOC_TYPE string, CD_CONTA string, DS_CONTA string, VL_CONTA double"
