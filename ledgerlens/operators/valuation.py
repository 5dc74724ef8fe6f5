"""Market value and multiples at a given price, per ticker and year.

The same operators value the history at the year-end price and the current
snapshot at the latest close. Class prices are spread over the tickers of a
company with a window on (company, year), so no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.arith import round_half_even, sdiv
from ledgerlens.functions.memo import per_application

c = F.col


def share_class(ticker: Column) -> Column:
    """ON for tickers ending in 3, UNIT for 11, PN for anything else ('3B' too)."""
    return F.when(ticker.endswith("3"), F.lit("ON")).when(ticker.endswith("11"), F.lit("UNIT")).otherwise(F.lit("PN"))


def class_prices(df: DataFrame, price: str, key=("CNPJ_CIA", "ANO")) -> DataFrame:
    """Add CLASSE and the highest price of each class among the company's tickers."""
    return df.withColumn("CLASSE", share_class(c("TICKER"))).withColumns(_class_price_columns(price, tuple(key)))


def with_class_counts(df: DataFrame) -> DataFrame:
    """``df`` with null share counts by class where it has no such columns."""
    return df.withColumns({name: F.lit(None).cast("double") for name in ("QTDE_ON", "QTDE_PN") if name not in df.columns})


def market_cap_check(df: DataFrame, price: str = "PRECO_FIM_ANO") -> DataFrame:
    """Consolidated market value next to price times total shares, and the classes left out for lack of a price."""
    priced = class_prices(with_class_counts(df), price)
    unpriced = [F.when((c(f"QTDE_{k}") > 0) & c(f"PRECO_{k}").isNull(), F.lit(k)) for k in ("ON", "PN")]
    simple = F.when((c(price) > 0) & (c("QTDE_ACOES") > 0), c(price) * c("QTDE_ACOES"))
    return priced.select(
        "TICKER",
        "ANO",
        "CNPJ_CIA",
        round_half_even(simple, 0).alias("VALOR_SIMPLES"),
        round_half_even(market_cap(price), 0).alias("MARKET_CAP"),
        F.array_compact(F.array(*unpriced)).alias("CLASSES_SEM_PRECO"),
    )


@per_application
def _class_price_columns(price: str, key: tuple) -> dict[str, Column]:
    w = Window.partitionBy(*key)
    return {f"PRECO_{k}": F.max(F.when(c("CLASSE") == F.lit(k), c(price))).over(w) for k in ("ON", "PN", "UNIT")}


@per_application
def market_cap(price: str) -> Column:
    """Consolidated market value: common and preferred counts at their class prices.

    A null factor counts 0. When that is not positive, the total share count at
    the ticker's own price; null when neither is positive. Needs
    :func:`class_prices` columns.
    """
    consolidated = F.coalesce(c("QTDE_ON"), F.lit(0.0)) * F.coalesce(c("PRECO_ON"), F.lit(0.0)) + F.coalesce(
        c("QTDE_PN"), F.lit(0.0)
    ) * F.coalesce(c("PRECO_PN"), F.lit(0.0))
    own = c("QTDE_ACOES") * c(price)
    return F.when(consolidated > 0, consolidated).when(own > 0, own)


@per_application
def per_share_multiples(price: str) -> dict[str, Column]:
    """P/E, earnings yield and P/BV from recomputed per-share figures, unrounded."""
    p, q = c(price), c("QTDE_ACOES")
    eps = sdiv(c("LUCRO_LIQUIDO"), q)
    bvps = sdiv(c("PATRIMONIO_LIQUIDO"), q)
    ok = (p > 0) & (q > 0)
    return {
        "P_L": F.when(ok & (eps > 0), p / eps),
        "EARNINGS_YIELD": F.when(ok & (eps > 0), eps / p),
        "P_VP": F.when(ok & (bvps > 0), p / bvps),
    }


@per_application
def ev_multiples(cap: str) -> dict[str, Column]:
    """Price-to-sales and enterprise-value multiples; EV ones only for industrials."""
    k = c(cap)
    ev = k + F.coalesce(c("DIVIDA_LIQUIDA"), F.lit(0.0))
    industrial = c("CATEGORIA") == F.lit(rules.INDUSTRIAL)
    rev_ok = (k > 0) & (c("RECEITA_LIQUIDA") > 0)
    return {
        "P_RECEITA": F.when(rev_ok, k / c("RECEITA_LIQUIDA")),
        "EV_EBITDA": F.when(industrial & (k > 0) & (c("EBITDA") > 0), ev / c("EBITDA")),
        "EV_RECEITA": F.when(industrial & rev_ok, ev / c("RECEITA_LIQUIDA")),
    }


def value_at(df: DataFrame, price: str, cap_name: str = "MARKET_CAP", key=("CNPJ_CIA", "ANO")) -> DataFrame:
    """Add market value and the six multiples at ``price``, rounded.

    Market value to 0 decimals, earnings yield to 4, the other multiples to 2.
    EV multiples use the market value before rounding. Without share counts by
    class, the total count at the ticker's own price is the market value.
    """
    priced = class_prices(with_class_counts(df), price, key).withColumn("_cap", market_cap(price))
    priced = priced.withColumns({**per_share_multiples(price), **ev_multiples("_cap")})
    return priced.withColumns(_valuation_rounding(cap_name)).drop("_cap", "CLASSE", "PRECO_ON", "PRECO_PN", "PRECO_UNIT")


@per_application
def _valuation_rounding(cap_name: str) -> dict[str, Column]:
    return {
        cap_name: round_half_even(c("_cap"), 0),
        "P_L": round_half_even(c("P_L"), 2),
        "EARNINGS_YIELD": round_half_even(c("EARNINGS_YIELD"), 4),
        "P_VP": round_half_even(c("P_VP"), 2),
        "P_RECEITA": round_half_even(c("P_RECEITA"), 2),
        "EV_EBITDA": round_half_even(c("EV_EBITDA"), 2),
        "EV_RECEITA": round_half_even(c("EV_RECEITA"), 2),
    }


def meets_screen(min_f: int, max_pl: float, min_roe: float) -> Column:
    """True for rows with a high F-score, a low P/E and a high ROE; a missing figure fails."""
    return F.coalesce((c("F_SCORE") >= min_f) & (c("P_L") <= max_pl) & (c("ROE") >= min_roe), F.lit(False))


def known_fundamentals(fundamentals: DataFrame, published: DataFrame) -> DataFrame:
    """Each ticker's fundamentals with the days on which they were the latest published.

    A year is known from the day after ``PUBLICADO_EM`` until the day a newer
    year is published (KNOWN_AFTER < day <= KNOWN_UNTIL, null: still known). A
    year filed late never replaces a newer one.
    """
    ticker = Window.partitionBy("TICKER")
    by_day = ticker.orderBy("KNOWN_AFTER")
    dated = fundamentals.join(published, ["CNPJ_CIA", "ANO"]).withColumn("KNOWN_AFTER", F.to_date("PUBLICADO_EM"))
    ranked = dated.withColumn("_rank", F.row_number().over(ticker.orderBy(c("ANO").desc(), c("CNPJ_CIA").asc())))
    best = F.min("_rank").over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    newest = ranked.withColumn("_best", best).filter(c("_rank") == c("_best"))
    return newest.withColumn("KNOWN_UNTIL", F.lead("KNOWN_AFTER").over(by_day)).drop("_rank", "_best", "PUBLICADO_EM")


def daily_multiples(clean: DataFrame, known: DataFrame) -> DataFrame:
    """P/E, earnings yield and P/BV at every close, from :func:`known_fundamentals`.

    The day range is part of the join on the ticker, so each quote meets at
    most the few years of its own ticker and one of them stays.
    """
    quotes = clean.select("TICKER", "DATA", "FECHAMENTO")
    facts = known.select("TICKER", "ANO", "CNPJ_CIA", "QTDE_ACOES", "LUCRO_LIQUIDO", "PATRIMONIO_LIQUIDO", "KNOWN_AFTER", "KNOWN_UNTIL")
    in_force = (c("DATA") > c("KNOWN_AFTER")) & (c("KNOWN_UNTIL").isNull() | (c("DATA") <= c("KNOWN_UNTIL")))
    multiples = [column.alias(name) for name, column in per_share_multiples("FECHAMENTO").items()]
    joined = quotes.join(facts.withColumnRenamed("TICKER", "_ticker"), (c("TICKER") == c("_ticker")) & in_force)
    return joined.select("TICKER", "DATA", "ANO", "CNPJ_CIA", "FECHAMENTO", *multiples)


def screen_backtest(history: DataFrame, clean: DataFrame, screen: Column) -> DataFrame:
    """Mean return of the screen's picks and of all tickers, per fiscal year.

    A year's ticker is bought at its latest adjusted close of the following
    June and sold at its latest one up to the end of June a year later. Quotes
    are reduced to one row per ticker and July-to-June year before any join.
    """
    to_june = F.year("DATA") + F.when(F.month("DATA") > 6, 1).otherwise(0)
    yearly = clean.groupBy("TICKER", to_june.alias("_until")).agg(
        F.max("DATA").alias("_day"), F.max_by("FECHAMENTO_AJUSTADO", "DATA").alias("_buy")
    )
    by_year = Window.partitionBy("TICKER").orderBy("_until")
    # Without a quote in the next twelve months the ticker leaves at the price it was bought at.
    sell = F.when(F.lead("_until").over(by_year) == c("_until") + 1, F.lead("_buy").over(by_year)).otherwise(c("_buy"))
    last_day = clean.agg(F.max("DATA")).scalar()
    deals = (
        yearly.withColumn("_sell", sell)
        .filter((F.month("_day") == 6) & (c("_buy") > 0) & (F.make_date(c("_until") + 1, F.lit(6), F.lit(30)) <= last_day))
        .select("TICKER", (c("_until") - 1).alias("ANO"), (c("_sell") / c("_buy") - 1).alias("_return"))
    )
    picks = history.groupBy("TICKER", "ANO").agg(F.min_by(screen, "CNPJ_CIA").alias("_picked"))
    return (
        picks.join(deals, ["TICKER", "ANO"])
        .groupBy("ANO")
        .agg(
            F.count(F.lit(1)).alias("N_TICKERS"),
            F.count_if("_picked").alias("N_ESCOLHIDOS"),
            F.avg("_return").alias("RETORNO_TODOS"),
            F.avg(F.when(c("_picked"), c("_return"))).alias("RETORNO_ESCOLHIDOS"),
        )
    )


def sector_overview(company: DataFrame, valued: DataFrame) -> DataFrame:
    """Yearly totals of the market, of each category and of each sector.

    A company counts once: its value is the greatest among its tickers.
    """
    value = valued.groupBy("CNPJ_CIA", "ANO").agg(F.max("MARKET_CAP").alias("_value"))
    rows = company.select("CNPJ_CIA", "ANO", "CATEGORIA", "SETOR_ATIV", "RECEITA_LIQUIDA", "LUCRO_FINAL").join(value, ["CNPJ_CIA", "ANO"], "left")
    keys = ("ANO", "CATEGORIA", "SETOR_ATIV")
    earned = F.when(c("RECEITA_LIQUIDA") > 0, c("RECEITA_LIQUIDA"))
    profit = F.sum(F.when(c("_value").isNotNull(), c("LUCRO_FINAL")))
    return rows.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        F.count(F.lit(1)).alias("N_EMPRESAS"),
        F.sum("RECEITA_LIQUIDA").alias("RECEITA"),
        F.sum("LUCRO_FINAL").alias("LUCRO"),
        F.sum("_value").alias("VALOR"),
        F.when(profit > 0, F.sum("_value") / profit).alias("P_L"),
        (F.sum(earned * earned) / (F.sum(earned) * F.sum(earned))).alias("CONCENTRACAO"),
    )


def latest_fiscal_year(history: DataFrame) -> DataFrame:
    """Greatest fiscal year per ticker and its year-end price."""
    return history.groupBy("TICKER").agg(
        F.max("ANO").alias("ANO_REFERENCIA"), F.max_by("PRECO_FIM_ANO", "ANO").alias("PRECO_FIM_ANO")
    )


SNAPSHOT_COLUMNS = (
    "TICKER",
    "CNPJ_CIA",
    "RAZAO_CVM",
    "CATEGORIA",
    "ANO_REFERENCIA",
    "DATA_COTACAO",
    "PRECO_ATUAL",
    "MARKET_CAP_ATUAL",
    "P_L_ATUAL",
    "P_VP_ATUAL",
    "P_RECEITA",
    "EARNINGS_YIELD",
    "EV_EBITDA",
    "EV_RECEITA",
    "LPA",
    "VPA",
    "ROE",
    "ROA",
    "ROIC",
    "MARGEM_LIQUIDA",
    "MARGEM_EBITDA",
    "DIVIDA_LIQUIDA",
    "PATRIMONIO_LIQUIDO",
    "RECEITA_LIQUIDA",
    "LUCRO_LIQUIDO",
    "EBITDA",
)


def current_snapshot(history: DataFrame, latest: DataFrame, as_of: Column) -> DataFrame:
    """Latest fiscal year per ticker valued at the latest close.

    Without a close the year-end price stands in, dated ``as_of``. The history
    row is picked with a top-1 window per ticker.
    """
    w = Window.partitionBy("TICKER").orderBy(c("ANO").desc(), c("CNPJ_CIA").asc())
    last = history.withColumn("_rank", F.row_number().over(w)).filter(c("_rank") == 1).drop("_rank")
    joined = last.join(latest, "TICKER", "left").withColumns(
        {
            "PRECO_ATUAL": F.coalesce(c("PRECO_ATUAL"), c("PRECO_FIM_ANO")),
            "DATA_COTACAO": F.coalesce(c("DATA_COTACAO"), as_of.cast("date")),
            "ANO_REFERENCIA": c("ANO"),
        }
    )
    valued = value_at(
        joined.drop("MARKET_CAP", "P_L", "P_VP", "P_RECEITA", "EARNINGS_YIELD", "EV_EBITDA", "EV_RECEITA"),
        "PRECO_ATUAL",
        cap_name="MARKET_CAP_ATUAL",
    )
    return valued.withColumnsRenamed({"P_L": "P_L_ATUAL", "P_VP": "P_VP_ATUAL"}).select(
        *[c(n) if n != "PRECO_ATUAL" else round_half_even(c(n), 2).alias(n) for n in SNAPSHOT_COLUMNS]
    )
