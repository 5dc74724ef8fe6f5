"""History refresh, missed sessions and other jobs on rows whose results were worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import accounts, prices, quality, shares, valuation
from ledgerlens.plans import refresh
from ledgerlens.plans.workspace import Workspace
from ledgerlens.sources import files, schemas
from ledgerlens.sources.tables import Landed
from ledgerlens.streaming import tables

TABLES = ("company_registry", "account_chart", "capital_filings", "ticker_map")


@pytest.fixture()
def landed(spark, data_dir, tmp_path):
    """A copy of the small tables to which a test can add filings."""
    for name in (*TABLES, "statement_files", "statement_lines"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_one_restated_filing_recomputes_one_company(spark, landed):
    path = f"{landed}/history"
    given = Landed(spark, landed)
    before = given.dated_files.agg(F.max("landed_at").cast("string")).first()[0]
    refresh.refresh_history(spark, landed, path, before)

    revenue = given.statement_lines.filter("ORDEM_EXERC = 'ÚLTIMO' AND trim(CD_CONTA) = '3.01' AND VL_CONTA IS NOT NULL")
    line = revenue.join(given.dated_files.filter("member LIKE '%DRE_con_2020%'").select("file_id", "member"), "file_id").orderBy("line_id").first()
    restated = {**line.asDict(), "line_id": -1, "file_id": -1, "VERSAO": "99", "VL_CONTA": "123456789"}
    spark.createDataFrame([tuple(restated[n] for n in given.statement_lines.columns)], given.statement_lines.schema).write.mode("append").parquet(f"{landed}/statement_lines.parquet")
    header = ["CNPJ_CIA", "VERSAO", "CD_CONTA", "DS_CONTA", "VL_CONTA", "ORDEM_EXERC", "ESCALA_MOEDA"]
    member = spark.createDataFrame([(-1, "x.zip", line["member"], header, dt.datetime(2030, 1, 1), 1)], given.statement_files.schema)
    member.write.mode("append").parquet(f"{landed}/statement_files.parquet")

    refresh.refresh_history(spark, landed, path, "2030-01-02")
    company = line["CNPJ_CIA"].strip()
    after = refresh.read_history(spark, path, before)
    touched = after.filter("RECALCULADO").select("CNPJ_CIA", "ANO").collect()
    assert {r["CNPJ_CIA"] for r in touched} == {company} and min(r["ANO"] for r in touched) == 2020

    full = Workspace(spark, landed).company_trends.select(*refresh.KEY, *refresh.FIGURES)
    assert _same(after.drop("RECALCULADO"), full)
    # Only that company was computed: the new folder holds nothing else.
    newest = refresh._last(spark, path)["folders"][-1]
    assert {r[0] for r in spark.read.parquet(f"{path}/rows/{newest}").select("CNPJ_CIA").distinct().collect()} == {company}

    refresh.refresh_history(spark, landed, path, "2030-01-02")
    assert refresh._last(spark, path)["step"] == 2 and _same(refresh.read_history(spark, path, before), after)


def test_stopped_refresh_starts_over(spark, landed, monkeypatch):
    path = f"{landed}/history"
    stamps = Landed(spark, landed).dated_files.agg(F.percentile_approx(F.unix_timestamp("landed_at"), 0.5).alias("m"), F.max("landed_at").cast("string")).first()
    middle = str(dt.datetime.fromtimestamp(stamps["m"], dt.UTC).replace(tzinfo=None))
    refresh.refresh_history(spark, landed, path, middle)
    stored = refresh.read_history(spark, path, middle)
    rows = sorted(map(str, stored.collect()))

    with monkeypatch.context() as stop:
        stop.setattr(refresh, "_write", lambda rows, path: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_history(spark, landed, path, stamps[1])
    assert sorted(map(str, refresh.read_history(spark, path, middle).collect())) == rows

    monkeypatch.setattr(refresh, "FOLDERS", 1)  # merges the folders too
    refresh.refresh_history(spark, landed, path, stamps[1])
    assert len(refresh._last(spark, path)["folders"]) == 1
    full = Workspace(spark, landed).company_trends.select(*refresh.KEY, *refresh.FIGURES)
    assert _same(refresh.read_history(spark, path, middle).drop("RECALCULADO"), full)


def test_digest_tells_nulls_and_neighbouring_texts_apart(spark):
    rows = [("a", 1, "x", "1", None), ("b", 1, None, "1", "x"), ("c", 1, "x", "1", "x"), ("d", 1, None, "1", None)]
    facts = spark.createDataFrame([(*r, 1.0) for r in rows], "CNPJ_CIA string, ANO int, DOC_TYPE string, CD_CONTA string, DS_CONTA string, VL_CONTA double")
    assert refresh.fact_digests(facts).select("digest").distinct().count() == 4


def _quotes(spark, days: dict[str, str]):
    """Quotes of tickers on days of January 2024, all at 10.0."""
    rows = [(t, dt.date(2024, 1, int(d)), 10.0) for t, listed in days.items() for d in listed.split()]
    return spark.createDataFrame(rows, "TICKER string, DATA date, FECHAMENTO double")


def test_missed_sessions(spark):
    clean = _quotes(spark, {"AAAA3": "2 3 4 5 8 9", "BBBB3": "3 8", "CCCC3": "9", "DDDD3": "2 3"})
    found = {(r.TICKER, r.INICIO.day, r.FIM.day, r.N_PREGOES) for r in prices.missed_sessions(clean).collect()}
    assert found == {("BBBB3", 4, 5, 2), ("BBBB3", 9, 9, 1), ("DDDD3", 4, 9, 4)}
    assert prices.missed_sessions(clean.limit(0)).count() == 0


def test_price_risk(spark):
    rows = [("A", 1, 10.0), ("A", 2, 11.0), ("A", 3, 9.9), ("B", 1, 5.0), ("B", 2, 5.0), ("B", 3, 5.0), ("C", 1, 1.0), ("C", 2, 2.0)]
    clean = spark.createDataFrame([(t, dt.date(2024, 1, d), a) for t, d, a in rows], "TICKER string, DATA date, FECHAMENTO_AJUSTADO double")
    risk = {r.TICKER: r for r in prices.price_risk(clean).collect()}
    assert set(risk) == {"A", "B"}  # C has one return only
    assert risk["A"].VOLATILIDADE == pytest.approx(0.02**0.5 * 252**0.5)
    assert risk["A"].QUEDA_MAXIMA == pytest.approx(-0.1) and risk["B"].QUEDA_MAXIMA == 0
    market = (1.1 / 3, -0.05)  # mean returns of the two days
    assert risk["A"].BETA == pytest.approx(0.2 / (market[0] - market[1])) and risk["B"].BETA == 0


def test_market_value_without_counts_by_class(spark):
    rows = [("AAAA3", 2024, "a", 10.0, 5.0), ("BBBB3", 2024, "b", None, 5.0), ("CCCC3", 2024, "c", 10.0, None)]
    df = spark.createDataFrame(rows, "TICKER string, ANO int, CNPJ_CIA string, QTDE_ACOES double, PRECO_FIM_ANO double")
    found = {r.TICKER: (r.VALOR_SIMPLES, r.MARKET_CAP, r.CLASSES_SEM_PRECO) for r in valuation.market_cap_check(df).collect()}
    assert found == {"AAAA3": (50.0, 50.0, []), "BBBB3": (None, None, []), "CCCC3": (None, None, [])}
    by_class = df.withColumns({"QTDE_ON": F.lit(4.0), "QTDE_PN": F.lit(6.0)})
    assert valuation.market_cap_check(by_class).filter("TICKER = 'AAAA3'").first()[3:] == (50.0, 20.0, ["PN"])


def test_sector_keywords_that_never_decide(spark):
    sectors = spark.createDataFrame([("a", "BANCO"), ("b", "SEGURADORA"), ("c", "BANCO E SEGURADORA"), ("d", "ENERGIA")], "CNPJ_CIA string, SETOR_ATIV string")
    used = {r.REGRA: tuple(r)[1:] for r in accounts.sector_keyword_usage(sectors).collect()}
    assert used["BANCO"] == (2, 2, None, None)
    assert used["SEGURADORA"] == (2, 1, "BANCO", "BANCO E SEGURADORA")
    assert used["FACTORING"] == (0, 0, None, None) and len(used) == 9


def _capital(spark, total):
    row = {"doc_id": 1, "source_file": "x/fre_cia_aberta_capital_social_2024.csv", "CNPJ_Companhia": "a", "Versao": "1", "Quantidade_Total_Acoes": total}
    schema = spark.createDataFrame([], schemas.CAPITAL_FILINGS).schema
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)


@pytest.mark.parametrize("total", [None, "", "  "])
def test_empty_share_total_is_missing(spark, total):
    assert shares.share_counts(_capital(spark, total)).first()["QTDE_ACOES"] is None


def test_share_total_that_is_no_number_fails(spark):
    with pytest.raises(Exception, match="non-numeric"):
        shares.share_counts(_capital(spark, "NA")).collect()


def test_wide_quotes_of_files_with_other_tickers(spark, tmp_path):
    fields = ", ".join(f"{i}.0D AS {name}" for i, name in enumerate(files.QUOTE_FIELDS))
    for i, ticker in enumerate(("AAAA3", "BBBB4")):
        day = spark.range(1).selectExpr(f"'2024-01-0{i + 1}' AS DATA", "current_timestamp() AS fetched_at", f"(SELECT struct({fields})) AS {ticker}")
        day.write.mode("append").parquet(f"{tmp_path}/wide_quotes.parquet")
    wide = Landed(spark, str(tmp_path)).wide_quotes
    assert {(r.SYMBOL, r.DATA) for r in files.wide_quotes_to_rows(wide).collect()} == {("AAAA3.SA", "2024-01-01"), ("BBBB4.SA", "2024-01-02")}
    none = files.wide_quotes_to_rows(wide.select("DATA", "fetched_at"))
    assert none.count() == 0 and none.columns == files.wide_quotes_to_rows(wide).columns


def test_ticker_map_is_bound_by_header(spark, tmp_path):
    (tmp_path / "map.csv").write_text("TICKER;RAZAO_CVM;CNPJ_CIA\nAAAA3;Some name;11\n;;\n", encoding="utf-8")
    assert [r.asDict() for r in files.read_ticker_map_csv(spark, str(tmp_path / "map.csv")).collect()] == [
        {"CNPJ_CIA": "11", "TICKER": "AAAA3", "RAZAO_CVM": "Some name"}
    ]


def test_merges_read_current_versions_only(spark, tmp_path):
    path, partitions = f"{tmp_path}/table", ("ANO",)
    latest = lambda df: df.groupBy("k", "ANO").agg(F.max("v").alias("v")).select("k", "v", "ANO")
    rows = lambda *values: spark.createDataFrame(values, "k int, v int, ANO int")
    for batch in range(6):
        tables.merge_partitions(rows((1, batch, 2020), (batch, 1, 2021 + batch % 2)), path, partitions, latest)
    current = tables.read_current(spark, path, rows().schema, partitions)
    assert sorted(map(tuple, current.collect())) == [(0, 1, 2021), (1, 1, 2022), (1, 5, 2020), (2, 1, 2021), (3, 1, 2022), (4, 1, 2021), (5, 1, 2022)]
    read = {name.split("table_version=")[1].split("/")[0] for name in current.inputFiles()}
    assert len(read) == 2  # of six versions, those that hold a partition's current rows
    wanted = rows((0, 0, 2020)).select("ANO")
    assert tables.read_current(spark, path, rows().schema, partitions, wanted).count() == 1


def test_quality_limits_and_day_are_arguments(spark):
    history = spark.createDataFrame([("AAAA3", y, 1.0 if y < 2021 else None) for y in (2018, 2019, 2020, 2022)], "TICKER string, ANO int, PRECO_FIM_ANO double")
    stats = quality.year_stats(history)
    assert stats.first().asDict() == {
        "TICKER": "AAAA3", "PRIMEIRO_ANO": 2018, "ULTIMO_ANO_CVM": 2022, "ANOS_CVM_TOTAL": 4, "ULTIMO_ANO_YAHOO": 2020, "ANOS_COM_PRECO_YAHOO": 3, "ANOS_FALTANTES": [2021]
    }
    raised = lambda year, **limits: {r.FLAG for r in quality.quality_flags(quality.with_flags(stats, F.lit(year), quality.Limits(**limits))).collect()}
    assert raised(2023) == {"YAHOO_STALE", "TEMPORAL_GAP"}
    assert raised(2023, stale=3) == {"TEMPORAL_GAP"}
    assert raised(2023, delisted=1, established=5) == {"YAHOO_STALE", "LIKELY_DELISTED", "TEMPORAL_GAP", "RECENT_LISTING"}


def test_run_day_is_taken_as_given(spark, data_dir):
    day = dt.date(2031, 5, 6)
    w = Workspace(spark, f"{data_dir}/sf0.001", as_of=day)
    assert spark.range(1).select(w.as_of, w.current_year).first()[:] == (day, 2031)


def test_tax_rate_is_an_argument(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rates = [Workspace(spark, root, tax_rate=rate).company_trends.agg(F.sum("NOPAT")).first()[0] for rate in (0.0, 0.5)]
    assert rates[1] == pytest.approx(rates[0] / 2) and rates[0] != 0
