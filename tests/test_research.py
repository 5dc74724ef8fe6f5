"""Factor research against plain recomputation: accounts known on a day, peer medians, factor returns, loss forecasts."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import peers, research
from ledgerlens.plans import research as jobs
from ledgerlens.plans.workspace import Workspace


@pytest.mark.parametrize("slices", [1, 5])
def test_median_of_others(spark, slices):
    rng = random.Random(3)
    rows = [(g, rng.randint(0, size // 2), rng.choice([None, 0.0, 1.0, rng.uniform(-5, 5)])) for g, size in (("A", 80), ("B", 3), ("C", 1)) for _ in range(size)]
    df = spark.createDataFrame(rows, "G string, M int, V double")
    got = {(r.G, r.M): r.X for r in peers.median_of_others(df, ("G",), "M", "V", "X", slices).collect()}
    expected = {}
    for g, m, v in rows:
        others = [w for h, n, w in rows if h == g and n != m and w is not None]
        if v is not None and others:
            expected[g, m] = statistics.median(others)
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_factors_equal_a_full_run_over_the_members_landed_by_then(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    panel = jobs.point_in_time_factors(spark, root).collect()
    days = sorted({r.DATA for r in panel})
    for day in random.Random(5).sample(days, 3):
        w = Workspace(spark, root)
        landed = w.dated_lines.filter(F.col("landed_at") < F.lit(day)).drop("landed_at")
        then = Workspace(spark, root, given={"typed_lines": landed}, persist=("facts",))
        documents = then.facts.groupBy("CNPJ_CIA", "ANO").agg(F.countDistinct("DOC_TYPE").alias("n")).filter("n = 4")
        latest = {r.CNPJ_CIA: r.ANO for r in documents.groupBy("CNPJ_CIA").agg(F.max("ANO").alias("ANO")).collect()}
        trends = {(r.CNPJ_CIA, r.ANO): r for r in then.company_trends.select("CNPJ_CIA", "ANO", "ROE", "F_SCORE", "CRESC_LUCRO_YOY", "LPA").collect()}
        closes = {r.TICKER: r.FECHAMENTO for r in w.clean_quotes.filter(F.col("DATA") == F.lit(day)).collect()}
        got = [r for r in panel if r.DATA == day]
        assert got
        for r in got:
            assert r.ANO == latest[r.CNPJ_CIA]
            own = trends.get((r.CNPJ_CIA, r.ANO))
            expected = (own.ROE, own.F_SCORE, own.CRESC_LUCRO_YOY) if own else (None,) * 3
            assert (r.ROE, r.F_SCORE, r.CRESC_LUCRO_YOY) == pytest.approx(expected)
            price = closes[r.TICKER]
            assert r.EARNINGS_YIELD == (pytest.approx(own.LPA / price) if own and own.LPA is not None and price > 0 else None)


def test_every_listed_ticker_with_a_complete_year_has_its_months(spark):
    """A company known from 2 May on has no row in April; a later restatement starts to count the day after it landed."""
    day = dt.date
    factors = spark.createDataFrame(
        [("C", day(2020, 5, 2), day(2020, 7, 31), 2019, 0.1, 2.0, 5, 0.2), ("C", day(2020, 7, 31), None, 2019, 0.3, 4.0, 6, None)],
        "CNPJ_CIA string, DIA date, ATE date, ANO int, ROE double, LPA double, F_SCORE int, CRESC_LUCRO_YOY double",
    )
    quotes = [("T3", day(2019, 8, 30), 0.0, 4.0), ("T3", day(2020, 4, 30), 8.0, 8.0), ("T3", day(2020, 5, 29), 10.0, 10.0), ("T3", day(2020, 7, 31), 0.0, 6.0), ("T3", day(2020, 8, 31), 8.0, 8.0)]
    months = research.monthly_closes(spark.createDataFrame(quotes, "TICKER string, DATA date, FECHAMENTO double, FECHAMENTO_AJUSTADO double"))
    tickers = spark.createDataFrame([("T3", "C"), ("T4", "C")], "TICKER string, CNPJ_CIA string")
    rows = research.point_in_time_factors(months, tickers, factors).orderBy("DATA").collect()
    assert [(r.DATA, r.ROE, r.EARNINGS_YIELD, r.MOMENTO) for r in rows] == [
        (day(2020, 5, 29), 0.1, 0.2, None),
        (day(2020, 7, 31), 0.1, None, None),
        (day(2020, 8, 31), 0.3, 0.5, 0.5),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_factor_returns_equal_plain_counting(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    panel = jobs.point_in_time_factors(spark, root).collect()
    by_month = {}
    for q in Workspace(spark, root).clean_quotes.select("TICKER", "DATA", "FECHAMENTO_AJUSTADO").collect():
        key = (q.TICKER, q.DATA.year * 12 + q.DATA.month)
        by_month[key] = max(by_month.get(key, (q.DATA, q.FECHAMENTO_AJUSTADO)), (q.DATA, q.FECHAMENTO_AJUSTADO))
    last = max(day for day, _ in by_month.values())
    first = {}
    for r in sorted(panel, key=lambda r: r.CNPJ_CIA):
        first.setdefault((r.TICKER, r.DATA.year * 12 + r.DATA.month), r)
    groups = {}
    for (ticker, month), r in first.items():
        price = by_month[ticker, month][1]
        if price > 0 and last.year * 12 + last.month > month + 1:
            gain = by_month.get((ticker, month + 1), (None, price))[1] / price - 1
            for name in research.FACTORS:
                if r[name] is not None:
                    groups.setdefault((name, month), []).append((r[name], gain))
    means, count = {}, {}
    for (name, _), held in groups.items():
        fifths = {}
        for value, gain in held:
            fifths.setdefault(1 + 5 * sum(v < value for v, _ in held) // len(held), []).append(gain)
        for fifth, gains in fifths.items():
            means.setdefault((name, fifth), []).append(statistics.fmean(gains))
            count[name, fifth] = count.get((name, fifth), 0) + len(gains)
    got = {(r.FATOR, r.QUINTO): r for r in jobs.factor_returns(spark, root).collect()}
    assert set(got) == set(means)
    for key, r in got.items():
        assert (r.N_OBS, r.N_MESES) == (count[key], len(means[key]))
        assert r.RETORNO_MEDIO == pytest.approx(statistics.fmean(means[key]))
        assert r.DESVIO == (pytest.approx(statistics.stdev(means[key])) if len(means[key]) > 1 else None)


_PANEL = "CNPJ_CIA string, ANO int, LUCRO_FINAL double, FCO double, PATRIMONIO_LIQUIDO double"


def _forecasts(spark, rows):
    return {(r.CNPJ_CIA, r.ANO): (r.PROB_PREJUIZO, r.PREJUIZO) for r in research.loss_forecast(spark.createDataFrame(rows, _PANEL)).collect()}


def _log_loss(pairs) -> float:
    return -statistics.fmean(math.log(p if lost else 1 - p) for p, lost in pairs)


def test_lasting_losses_are_forecast(spark):
    rows = [(f"{i}", year, -1.0 if i % 4 == 0 else 1.0, None, 1.0) for i in range(600) for year in range(2010, 2016)]
    known = [(p, lost) for (_, year), (p, lost) in _forecasts(spark, rows).items() if lost is not None and year >= 2012]
    assert _log_loss(known) < 0.5 * _log_loss([(0.25, lost) for _, lost in known])


def test_losses_by_chance_cost_little_and_later_years_change_nothing(spark):
    rng = random.Random(11)
    rows = [(f"{i}", year, rng.choice([-1.0, 1.0, 1.0]), rng.uniform(-1, 1), rng.uniform(-1, 3)) for i in range(600) for year in range(2010, 2016)]
    forecasts = _forecasts(spark, rows)
    assert {year for _, year in forecasts} == set(range(2011, 2016))
    assert all(lost is None for (_, year), (_, lost) in forecasts.items() if year == 2015)
    known = [(p, lost) for (_, year), (p, lost) in forecasts.items() if lost is not None and year >= 2012]
    assert _log_loss(known) < _log_loss([(1 / 3, lost) for _, lost in known]) + 0.02
    changed = _forecasts(spark, [(i, year, -profit if year > 2013 else profit, *rest) for i, year, profit, *rest in rows])
    assert all(changed[key][0] == p for key, (p, _) in forecasts.items() if key[1] <= 2013)


def test_a_gap_in_years_leaves_the_outcome_unknown(spark):
    rows = [("A", 2010, 1.0, 1.0, 1.0), ("A", 2011, -1.0, None, None), ("A", 2013, None, None, None), ("B", 2010, 1.0, 1.0, 1.0)]
    got = _forecasts(spark, rows)
    assert {key: lost for key, (_, lost) in got.items()} == {("A", 2011): None, ("A", 2013): None}
    assert all(0 < p < 1 for p, _ in got.values())
    assert _forecasts(spark, rows[:1]) == {}
