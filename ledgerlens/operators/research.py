"""Factor research on the company panel: what was known when, what it was worth, what came after.

Everything here avoids hindsight. Accounts are taken as filed up to a day, so
a later restatement never changes an earlier month, and a forecast learns from
earlier years only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.operators import accounts, filings, peers, ratios, trends

c = F.col
_YEAR = ("CNPJ_CIA", "ANO")
_DOCUMENTS = ("DRE", "BPA", "BPP", "DFC")
FACTORS = ("ROE", "F_SCORE", "CRESC_LUCRO_YOY", "EARNINGS_YIELD", "MOMENTO")
MULTIPLES = ("P_L", "P_VP", "P_RECEITA")


def fact_changes(typed: DataFrame) -> DataFrame:
    """Facts that entered (``SINAL`` 1) or left (-1) the known set, with the day (``DIA``).

    ``typed`` carries its member's ``landed_at``. A line that beats all earlier
    ones of its account replaces the fact known until then. Summing the signs up
    to a day gives the facts as they stood that evening.
    """
    key = Window.partitionBy(*filings.FACT_KEY)
    by_day = key.orderBy("DIA")
    ranked = typed.select(
        *filings.FACT_KEY,
        "DOC_TYPE",
        "DS_CONTA",
        "VL_CONTA",
        F.to_date("landed_at").alias("DIA"),
        F.row_number().over(key.orderBy(*filings.winner_order())).alias("_rank"),
    )
    best = F.min("_rank").over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    known = ranked.withColumn("_best", best).filter(c("_rank") == c("_best")).withColumn("_until", F.lead("DIA").over(by_day))
    moves = F.array(
        F.struct(c("DIA").alias("DIA"), F.lit(1).alias("SINAL")), F.struct(c("_until").alias("DIA"), F.lit(-1).alias("SINAL"))
    )
    return known.select(*filings.FACT_KEY, "DOC_TYPE", "DS_CONTA", "VL_CONTA", F.inline(moves)).filter(c("DIA").isNotNull())


def known_accounts(changes: DataFrame, sectors: DataFrame, chart: DataFrame) -> DataFrame:
    """The account pivot of every company-year after each day that changed it, valid until ``ATE``.

    Sums are kept as decimals while facts come and go, so a fact that left takes
    exactly its value with it. A year whose last labelled fact left has no row.
    """
    named = accounts.labels_by_category(changes, chart, keep=("DIA", "SINAL"))
    amount = (c("VL_CONTA") * c("SINAL")).cast("decimal(38,10)")
    moved = named.groupBy(*_YEAR, "_CATEGORY", "DIA").agg(
        F.sum("SINAL").alias("_facts"), *[F.sum(F.when(c("CONTA") == name, amount)).alias(name) for name in rules.ACCOUNT_COLUMNS]
    )
    by_day = Window.partitionBy(*_YEAR, "_CATEGORY").orderBy("DIA")
    sums = [F.coalesce(F.sum(name).over(by_day).cast("double"), F.lit(0.0)).alias(name) for name in rules.ACCOUNT_COLUMNS]
    so_far = moved.select(
        *_YEAR, "_CATEGORY", "DIA", F.lead("DIA").over(by_day).alias("ATE"), F.sum("_facts").over(by_day).alias("_facts"), *sums
    )
    return accounts.in_own_category(so_far.filter(c("_facts") > 0).drop("_facts"), sectors)


def known_years(changes: DataFrame) -> DataFrame:
    """Per company and day of change (``DIA``): the greatest year with facts of all four documents, valid until ``ATE``."""
    counts = [F.sum(F.when(c("DOC_TYPE") == doc, c("SINAL")).otherwise(0)).alias(doc) for doc in _DOCUMENTS]
    by_day = Window.partitionBy(*_YEAR).orderBy("DIA")
    complete = F.least(*[F.sum(doc).over(by_day) for doc in _DOCUMENTS]) > 0
    years = changes.groupBy(*_YEAR, "DIA").agg(*counts).select(*_YEAR, "DIA", F.lead("DIA").over(by_day).alias("_until"), complete.alias("_all"))
    days = changes.select("CNPJ_CIA", "DIA").distinct()
    in_force = (c("y.DIA") <= c("d.DIA")) & (c("_until").isNull() | (c("d.DIA") < c("_until")))
    latest = (
        days.alias("d").join(years.filter("_all").alias("y"), (c("d.CNPJ_CIA") == c("y.CNPJ_CIA")) & in_force, "left")
        .groupBy("d.CNPJ_CIA", "d.DIA").agg(F.max("ANO").alias("ANO"))
    )
    until = F.lead("DIA").over(Window.partitionBy("CNPJ_CIA").orderBy("DIA"))
    return latest.withColumn("ATE", until).filter(c("ANO").isNotNull())


def known_factors(years: DataFrame, known: DataFrame, shares: DataFrame) -> DataFrame:
    """ROE, F-score, profit growth and earnings per share of each company's latest known year.

    ``years`` is :func:`known_years`, ``known`` is :func:`known_accounts`. Ratios
    are computed once per state of a company-year; only their few columns meet
    the days on which another year of the company changed.
    """
    used = (*trends.FSCORE_LAGS, "LUCRO_FINAL")
    states = ratios.single_year_ratios(ratios.ratio_base(known, shares)).select(
        *_YEAR, c("DIA").alias("_from"), c("ATE").alias("_until"), "CATEGORIA", "FCO", "ROE", "LPA", *used
    )
    moment = years.select("CNPJ_CIA", "DIA", "ATE", c("ANO").alias("_latest"))
    in_force = (c("_from") <= c("DIA")) & (c("_until").isNull() | (c("DIA") < c("_until"))) & (c("ANO") <= c("_latest"))
    panel = moment.join(states.withColumnRenamed("CNPJ_CIA", "_company"), (c("CNPJ_CIA") == c("_company")) & in_force)
    in_order = Window.partitionBy("CNPJ_CIA", "DIA").orderBy("ANO")
    lagged = panel.withColumns({trends.prev(name): F.lag(name).over(in_order) for name in used}).filter(c("ANO") == c("_latest"))
    factors = lagged.select(
        "CNPJ_CIA",
        "DIA",
        "ROE",
        "LPA",
        trends.piotroski_column().alias("F_SCORE"),
        trends.growth_columns()["CRESC_LUCRO_YOY"].alias("CRESC_LUCRO_YOY"),
    )
    return years.join(factors, ["CNPJ_CIA", "DIA"], "left")


def monthly_closes(clean: DataFrame) -> DataFrame:
    """Each ticker's latest quote of every calendar month; ``MES`` numbers the months without gaps."""
    return clean.groupBy("TICKER", (F.year("DATA") * 12 + F.month("DATA")).alias("MES")).agg(
        F.max("DATA").alias("DATA"),
        F.max_by("FECHAMENTO", "DATA").alias("FECHAMENTO"),
        F.max_by("FECHAMENTO_AJUSTADO", "DATA").alias("FECHAMENTO_AJUSTADO"),
    )


def _months_away(name: str, months: int) -> Column:
    """The ticker's ``name`` so many calendar months later, null if it has no quote then."""
    return F.max(name).over(Window.partitionBy("TICKER").orderBy("MES").rangeBetween(months, months))


def point_in_time_factors(months: DataFrame, tickers: DataFrame, factors: DataFrame) -> DataFrame:
    """Value, quality, growth and momentum per ticker and month, from what was filed before its last quote.

    ``months`` is :func:`monthly_closes`, ``factors`` is :func:`known_factors`.
    """
    year_ago = _months_away("FECHAMENTO_AJUSTADO", -12)
    momentum = F.when(year_ago > 0, _months_away("FECHAMENTO_AJUSTADO", -1) / year_ago - 1)
    priced = months.select("TICKER", "DATA", "FECHAMENTO", momentum.alias("MOMENTO"))
    listed = priced.join(tickers.select("TICKER", "CNPJ_CIA"), "TICKER")
    in_force = (c("DIA") < c("DATA")) & (c("ATE").isNull() | (c("DATA") <= c("ATE")))
    return listed.join(factors.withColumnRenamed("CNPJ_CIA", "_company"), (c("CNPJ_CIA") == c("_company")) & in_force).select(
        "TICKER",
        "DATA",
        "CNPJ_CIA",
        "ANO",
        "ROE",
        "F_SCORE",
        "CRESC_LUCRO_YOY",
        F.when(c("FECHAMENTO") > 0, c("LPA") / c("FECHAMENTO")).alias("EARNINGS_YIELD"),
        "MOMENTO",
    )


def factor_returns(panel: DataFrame, months: DataFrame, fifths: int = 5) -> DataFrame:
    """Mean return in the following month of the tickers in each fifth of a factor.

    ``panel`` is :func:`point_in_time_factors`. A ticker without a quote in the
    following month returns 0. The last months, whose following month isn't over
    in the quotes, don't count.
    """
    adjusted = c("FECHAMENTO_AJUSTADO")
    later = F.coalesce(_months_away("FECHAMENTO_AJUSTADO", 1), adjusted)
    last_day = months.agg(F.max("DATA")).scalar()
    deals = months.select("TICKER", "DATA", "MES", adjusted, (later / adjusted - 1).alias("_return")).filter(
        (adjusted > 0) & (F.last_day(F.add_months("DATA", 1)) < last_day)
    )
    first = panel.groupBy("TICKER", "DATA").agg(F.min_by(F.struct(*FACTORS), "CNPJ_CIA").alias("_factors"))
    values = [F.struct(F.lit(name).alias("FATOR"), c("_factors")[name].cast("double").alias("_value")) for name in FACTORS]
    held = first.join(deals, ["TICKER", "DATA"]).select("MES", "_return", F.inline(F.array(*values)))
    ranked = peers.ranked_in_groups(held, ("MES", "FATOR"), "_value")
    fifth = (F.floor((c("_rank") - 1) * fifths / c("_n")) + 1).cast("int")
    monthly = ranked.groupBy("FATOR", fifth.alias("QUINTO"), "MES").agg(F.count(F.lit(1)).alias("_n"), F.avg("_return").alias("_mean"))
    return monthly.groupBy("FATOR", "QUINTO").agg(
        F.sum("_n").alias("N_OBS"),
        F.count(F.lit(1)).alias("N_MESES"),
        F.avg("_mean").alias("RETORNO_MEDIO"),
        F.stddev_samp("_mean").alias("DESVIO"),
    )


def peer_valuation(valued: DataFrame) -> DataFrame:
    """The price at which each multiple would equal the median of the sector's other companies that year."""
    sector = ("ANO", "SETOR_ATIV")
    entries = [F.struct(F.lit(name).alias("MULTIPLO"), c(name).alias("_value")) for name in MULTIPLES]
    priced = valued.select(*sector, "CNPJ_CIA", F.inline(F.array(*entries))).filter(c("_value").isNotNull())
    medians = (
        peers.median_of_others(priced, (*sector, "MULTIPLO"), "CNPJ_CIA", "_value", "_median")
        .groupBy("ANO", "CNPJ_CIA")
        .agg(*[F.max(F.when(c("MULTIPLO") == name, c("_median"))).alias(f"_{name}") for name in MULTIPLES])
    )
    companies = priced.select(*sector, "CNPJ_CIA").distinct()
    in_sector = companies.groupBy(*sector).agg(F.count(F.lit(1)).alias("_companies"))
    itself = companies.select("ANO", "CNPJ_CIA", F.lit(1).alias("_itself"))
    implied = {f"PRECO_{name}": F.try_divide(c("PRECO_FIM_ANO") * c(f"_{name}"), c(name)) for name in MULTIPLES}
    rows = (
        valued.select("TICKER", "ANO", "CNPJ_CIA", "SETOR_ATIV", "PRECO_FIM_ANO", *MULTIPLES)
        .join(medians, ["ANO", "CNPJ_CIA"], "left")
        .join(in_sector, list(sector), "left")
        .join(itself, ["ANO", "CNPJ_CIA"], "left")
        .withColumns(implied)
    )
    known = F.array_compact(F.array(*implied))
    total = F.aggregate(known, F.lit(0.0), lambda so_far, price: so_far + price)
    others = F.coalesce(c("_companies"), F.lit(0)) - F.coalesce(c("_itself"), F.lit(0))
    upside = F.try_divide(F.try_divide(total, F.size(known)), c("PRECO_FIM_ANO")) - 1
    return rows.select("TICKER", "ANO", "CNPJ_CIA", "SETOR_ATIV", others.cast("long").alias("N_PARES"), *implied, upside.alias("POTENCIAL"))


def loss_forecast(company: DataFrame, weight: float = 30.0) -> DataFrame:
    """Probability that a company reports a loss in the next fiscal year, learned from earlier years only.

    Companies are told apart by ever finer traits: a loss this year, a loss the
    year before, cash burnt in operations, negative equity. The share of losses
    that followed each combination in earlier years is pulled towards that of the
    next coarser one as if ``weight`` more companies had been seen there, so rare
    combinations don't mislead. One aggregation counts all years; running sums
    over its few rows give every year the counts before it.
    """
    in_order = Window.partitionBy("CNPJ_CIA").orderBy("ANO")
    loss = c("LUCRO_FINAL") < 0

    def trait(condition: Column) -> Column:
        return F.coalesce(condition.cast("int"), F.lit(-1))

    traits = {
        "_loss": trait(loss),
        "_loss_before": trait(F.lag(loss).over(in_order)),
        "_burns_cash": trait(c("FCO") < 0),
        "_negative_equity": trait(c("PATRIMONIO_LIQUIDO") < 0),
    }
    outcome = F.when(F.lead("ANO").over(in_order) == c("ANO") + 1, F.lead(loss).over(in_order))
    rows = company.select("CNPJ_CIA", "ANO", outcome.alias("PREJUIZO"), *[column.alias(name) for name, column in traits.items()])
    counts = rows.groupBy("ANO", *traits).agg(F.count("PREJUIZO").alias("_n"), F.count_if("PREJUIZO").alias("_losses"))

    chance = F.lit(0.5)
    for depth in range(len(traits) + 1):
        earlier = Window.partitionBy(F.lit(0), *list(traits)[:depth]).orderBy("ANO").rangeBetween(Window.unboundedPreceding, -1)
        n, losses = (F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in ("_n", "_losses"))
        if depth == 0:
            learned = n
        pull = weight if depth else 1.0
        counts = counts.withColumn(f"_p{depth}", (losses + chance * pull) / (n + pull))
        chance = c(f"_p{depth}")
    rates = counts.withColumn("_learned", learned).filter(c("_learned") > 0).select("ANO", *traits, chance.alias("PROB_PREJUIZO"))
    return rows.join(rates, ["ANO", *traits]).select("CNPJ_CIA", "ANO", "PROB_PREJUIZO", "PREJUIZO")
