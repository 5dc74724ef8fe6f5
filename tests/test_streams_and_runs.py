"""Streams, refreshes, the whole run and the approximate queries."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators import prices
from ledgerlens.plans import fundamentals, market, runs, statements
from ledgerlens.plans.duckdb_sql import SQL
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import Landed
from ledgerlens.streaming import quotes as quote_stream
from ledgerlens.streaming import statements as statement_stream
from ledgerlens.streaming import tables
from tests.compare import diff_rows, duckdb_over


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def _land(df, wave, landing):
    waves = sorted(r[0] for r in df.select(wave.alias("w")).distinct().collect())
    for w in waves:
        df.filter(wave == w).write.mode("append").parquet(landing)


def test_statement_stream_equals_batch_ingest(spark, data_dir):
    root = f"{data_dir}/odd"
    landed = Landed(spark, root)
    lines = landed.statement_lines.join(landed.statement_files.select("file_id", "member", "landed_at"), "file_id")
    base = _scratch()
    # Newest landings first, so restatements arrive before the filings they replace.
    _land(lines, -F.year("landed_at"), f"{base}/landing")
    q = statement_stream.start_statement_stream(spark, f"{base}/landing", f"{base}/facts", f"{base}/ckpt", files_per_batch=2)
    q.awaitTermination()
    got = [tuple(r) for r in statement_stream.read_stream_facts(spark, f"{base}/facts").collect()]
    assert diff_rows(got, duckdb_over(root).sql(SQL["statement_ingest"]).fetchall()) == []
    again = statement_stream.start_statement_stream(spark, f"{base}/landing", f"{base}/facts", f"{base}/ckpt")
    again.awaitTermination()
    assert statement_stream.read_stream_facts(spark, f"{base}/facts").count() == len(got)


def test_quote_stream_equals_batch(spark, data_dir):
    root = f"{data_dir}/odd"
    base = _scratch()
    _land(Landed(spark, root).quote_rows, F.to_date("fetched_at"), f"{base}/landing")
    q = quote_stream.start_quote_stream(spark, f"{base}/landing", f"{base}/tables", f"{base}/ckpt", files_per_batch=3)
    q.awaitTermination()
    con = duckdb_over(root)
    latest = [tuple(r) for r in quote_stream.read_latest_close(spark, f"{base}/tables").collect()]
    assert diff_rows(latest, con.sql(SQL["latest_close"]).fetchall()) == []
    yearly = [tuple(r) for r in quote_stream.read_yearly_prices(spark, f"{base}/tables").collect()]
    assert diff_rows(yearly, con.sql(SQL["yearly_prices"]).fetchall()) == []


def test_quote_stream_correction_removes_latest_day(spark):
    base = _scratch()
    day = dt.datetime(2026, 1, 10)
    first = [("X.SA", "2025-12-30", 1.0, 1.0, 1.0, 10.0, 10.0, 5.0, day), ("X.SA", "2025-12-31", 1.0, 1.0, 1.0, 11.0, 11.0, 5.0, day)]
    # A made-up later fetch that blanks the last day's close.
    fix = [("X.SA", "2025-12-31", 1.0, 1.0, 1.0, float("nan"), 11.0, 5.0, day + dt.timedelta(days=3))]
    spark.createDataFrame(first, schemas.QUOTE_ROWS).write.parquet(f"{base}/landing", mode="append")
    spark.createDataFrame(fix, schemas.QUOTE_ROWS).write.parquet(f"{base}/landing", mode="append")
    q = quote_stream.start_quote_stream(spark, f"{base}/landing", f"{base}/tables", f"{base}/ckpt", files_per_batch=1)
    q.awaitTermination()
    row = quote_stream.read_latest_close(spark, f"{base}/tables").first()
    assert (str(row["DATA_COTACAO"]), row["PRECO_ATUAL"]) == ("2025-12-30", 10.0)


@pytest.mark.parametrize("stopped_write", [1, 2, 3, 4])
def test_a_stopped_quote_batch_is_made_good_by_its_replay(spark, monkeypatch, stopped_write):
    """A batch writes rows and manifest of two tables; it is stopped before each of the four writes."""
    store, years = f"{_scratch()}/store", f"{_scratch()}/yearly"
    day = dt.datetime(2026, 1, 10)
    rows = [(f"T{i}.SA", f"202{i % 3 + 3}-12-30", 1.0, 1.0, 1.0, float(i + 1), 1.0, 5.0, day) for i in range(12)]
    first, second = (spark.createDataFrame(part, schemas.QUOTE_ROWS) for part in (rows[:8], rows[6:]))
    quote_stream.merge_quote_batch(first, store, years)
    add, calls = tables._add, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == stopped_write:
            raise OSError("stopped")
        add(*args)

    monkeypatch.setattr(tables, "_add", stopping)
    with pytest.raises(OSError):
        quote_stream.merge_quote_batch(second, store, years)
    quote_stream.merge_quote_batch(second, store, years)
    found = tables.read_current(spark, years, StructType.fromDDL(quote_stream.YEAR_ROWS), quote_stream.PARTITIONS).collect()
    assert sorted((r.TICKER, r.LAST_CLOSE) for r in found) == sorted((r[0][:-3], r[5]) for r in rows)


def test_a_quote_batch_aggregates_the_merged_quotes_once(spark, monkeypatch):
    """Yearly prices and last closes come from one pass over the merged store."""
    day = dt.datetime(2026, 1, 10)
    # Made-up fetches: the second replaces the first one's close.
    rows = [("X.SA", "2025-12-30", 1.0, 1.0, 1.0, close, 1.0, 5.0, day + dt.timedelta(days=i)) for i, close in enumerate((10.004, 12.006))]
    plans, replace = [], quote_stream.replace_partitions
    monkeypatch.setattr(quote_stream, "replace_partitions", lambda df, *args: plans.append(df) or replace(df, *args))
    years = f"{_scratch()}/yearly"
    quote_stream.merge_quote_batch(spark.createDataFrame(rows, schemas.QUOTE_ROWS), f"{_scratch()}/store", years)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        plans[0].explain()
    assert plan.getvalue().count("FileScan") == 1
    found = tables.read_current(spark, years, StructType.fromDDL(quote_stream.YEAR_ROWS), quote_stream.PARTITIONS).first()
    assert (found.PRECO_FIM_ANO, found.LAST_CLOSE, found.LAST_DATA) == (12.01, 12.006, dt.date(2025, 12, 30))


def test_a_batch_from_many_tasks_writes_few_files_per_partition(spark):
    path = f"{_scratch()}/table"
    rows = spark.range(600).select("id", (F.col("id") % 2).cast("int").alias("ANO"), (F.col("id") % 3).cast("int").alias("BUCKET")).repartition(10)
    stored = tables.replace_partitions(rows, rows, path, ("ANO", "BUCKET"))
    assert len(stored.inputFiles()) == 6
    assert sorted(r.id for r in stored.collect()) == list(range(600))


def test_a_merge_computes_its_updates_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def year(i):
        computed.add(1)
        return 2020 + i % 2

    updates = spark.range(50).select("id", year.asNondeterministic()("id").alias("ANO"))
    merged = tables.merge_partitions(updates, f"{_scratch()}/table", ("ANO",), lambda df: df.dropDuplicates(["id"]))
    assert merged.count() == 50 and computed.value == 50


def test_refresh_touches_only_new_years_and_is_repeatable(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    landed = Landed(spark, root)
    files = landed.statement_files
    stamps = sorted(r[0] for r in files.select("landed_at").distinct().collect())
    middle, last = stamps[len(stamps) // 2], stamps[-1]
    base = _scratch()
    start = stamps[0] - dt.timedelta(days=1)
    statements.refresh_facts(landed.statement_lines, files, f"{base}/facts", start, middle, f"{base}/state")
    touched = {r[0] for r in files.filter((F.col("landed_at") > middle)).select(F.regexp_extract("member", r"_(\d{4})\.csv$", 1).cast("int")).collect()}
    before = {d: os.listdir(f"{base}/facts/{d}") for d in os.listdir(f"{base}/facts") if d.startswith("ANO=")}
    statements.refresh_facts(landed.statement_lines, files, f"{base}/facts", middle, last, f"{base}/state")
    after = {d: os.listdir(f"{base}/facts/{d}") for d in os.listdir(f"{base}/facts") if d.startswith("ANO=")}
    for d, names in before.items():
        if int(d.split("=")[1]) not in touched:
            assert after[d] == names
    once = [tuple(r) for r in statements.read_facts(spark, f"{base}/facts").collect()]
    statements.refresh_facts(landed.statement_lines, files, f"{base}/facts", middle, last, f"{base}/state")
    twice = [tuple(r) for r in statements.read_facts(spark, f"{base}/facts").collect()]
    expected = duckdb_over(root).sql(SQL["statement_ingest"]).fetchall()
    assert diff_rows(once, expected) == []
    assert diff_rows(twice, expected) == []


def test_whole_run_and_export_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = _scratch()
    written = {r["TABLE"]: r["ROWS"] for r in runs.run_all(spark, root, out).collect() if r["FORMAT"] == "parquet"}
    history = spark.read.parquet(f"{out}/history")
    assert written["history"] == history.count() == market.historical_valuation(spark, root).count()
    csv = spark.read.option("sep", ";").option("header", True).csv(f"{out}/exports/history_csv")
    assert csv.count() == written["history"]
    assert "E" not in "".join(str(v) for r in csv.select("MARKET_CAP").collect() for v in r if v)
    only = _scratch()
    runs.run_all(spark, root, only, years=[2020])
    told = spark.read.parquet(f"{only}/quality_report").agg(F.min("ULTIMO_ANO_CVM"), F.max("ULTIMO_ANO_CVM")).first()
    assert tuple(told) == (2020, 2020)  # the report speaks of the stored history only
    rerun = {r["TABLE"]: r["ROWS"] for r in runs.run_all(spark, root, out, years=[2024]).collect()}
    assert rerun["facts"] == written["facts"] and rerun["history"] == written["history"]


def test_approx_distinct_tickers_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["ANO"]: r["N_TICKERS"] for r in market.approx_distinct_tickers(spark, root).collect()}
    clean = prices.quote_ingest(Landed(spark, root).quote_rows)
    exact = {r["ANO"]: r["n"] for r in clean.groupBy(F.year("DATA").alias("ANO")).agg(F.countDistinct("TICKER").alias("n")).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.02 * n + 1


def test_approx_quartiles_are_near_rank(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = fundamentals.approx_ratio_quantiles(spark, root).collect()
    company = fundamentals.core_ratios(spark, root).join(
        fundamentals.account_pivot(spark, root).select("CNPJ_CIA", "ANO", "CATEGORIA"), ["CNPJ_CIA", "ANO"]
    )
    values = {}
    for r in company.filter(F.col("ROE").isNotNull()).collect():
        values.setdefault((r["CATEGORIA"], r["ANO"]), []).append(r["ROE"])
    assert {(r["CATEGORIA"], r["ANO"]) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r["CATEGORIA"], r["ANO"])])
        n = len(vals)
        assert r["N"] == n
        assert r["Q1_ROE"] <= r["Q2_ROE"] <= r["Q3_ROE"]
        for p, q in ((0.25, r["Q1_ROE"]), (0.5, r["Q2_ROE"]), (0.75, r["Q3_ROE"])):
            positions = [i + 1 for i, v in enumerate(vals) if v == q]
            target = math.ceil(p * n)
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_read_facts_prunes_years_and_companies(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    facts = statements.statement_ingest(spark, root)
    path = facts.inputFiles()[0].rsplit("/ANO=", 1)[0]
    one = facts.select("CNPJ_CIA").distinct().limit(1)
    picked = statements.read_facts(spark, path, 2015, 2020, one)
    years = {r[0] for r in picked.select("ANO").distinct().collect()}
    assert years and years <= set(range(2015, 2020))
    assert picked.select("CNPJ_CIA").distinct().count() == 1
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        picked.explain()
    assert "PartitionFilters: [isnotnull(ANO" in buf.getvalue()


def test_statement_stream_restarts_without_losing_or_doubling(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    landed = Landed(spark, root)
    lines = landed.statement_lines.join(landed.statement_files.select("file_id", "member", "landed_at"), "file_id")
    base = _scratch()
    years = sorted(r[0] for r in lines.select(F.year("landed_at")).distinct().collect())
    cut = years[len(years) // 2]
    _land(lines.filter(F.year("landed_at") <= cut), F.year("landed_at"), f"{base}/landing")
    first = statement_stream.start_statement_stream(spark, f"{base}/landing", f"{base}/facts", f"{base}/ckpt")
    first.awaitTermination()
    _land(lines.filter(F.year("landed_at") > cut), F.year("landed_at"), f"{base}/landing")
    second = statement_stream.start_statement_stream(spark, f"{base}/landing", f"{base}/facts", f"{base}/ckpt")
    second.awaitTermination()
    got = [tuple(r) for r in statement_stream.read_stream_facts(spark, f"{base}/facts").collect()]
    assert diff_rows(got, duckdb_over(root).sql(SQL["statement_ingest"]).fetchall()) == []


def test_csv_ready_prints_plain_numbers(spark):
    df = spark.createDataFrame(
        [(2.5413153257e10, -0.0, [2011, 2013], None), (0.1234, 1e-9, [], 7.0)],
        "a double, b double, c array<int>, d double",
    )
    got = [tuple(r) for r in runs.csv_ready(df).collect()]
    assert got == [("25413153257", "0", "2011,2013", None), ("0.1234", "0.000000001", "", "7")]
    fixed = [tuple(r) for r in runs.csv_ready(df, decimals=2).collect()]
    assert fixed[1][0] == "0.12" and fixed[0][3] is None
