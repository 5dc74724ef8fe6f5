"""Daily quotes: cleaning, coverage, yearly prices, latest close, checks.

Quotes arrive as fetched from a market-data vendor: one row per symbol, day
and fetch, with repeated rows and later corrections. They are the largest
input, so every job here aggregates them before joining anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.arith import exact_mean, round_half_even

c = F.col
_FIELDS = ("ABERTURA", "MAXIMA", "MINIMA", "FECHAMENTO", "FECHAMENTO_AJUSTADO", "VOLUME")
QUOTE_COLUMNS = ("TICKER", "DATA") + _FIELDS


def _not_nan(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def quote_ingest(quotes: DataFrame) -> DataFrame:
    """One clean row per ticker and trading day from the latest fetch.

    The latest fetch of a (ticker, day) wins; the day is dropped when that
    fetch has no close. NaN fields become null, a missing adjusted close takes
    the close and a missing volume becomes 0. Each field is picked with
    ``max_by`` on the fetch time, a fixed-width hash aggregate that combines
    map-side before the one shuffle on (ticker, day).
    """
    keyed = quotes.select(
        F.regexp_replace("SYMBOL", r"\.SA$", "").alias("TICKER"),
        F.to_date("DATA").alias("DATA"),
        "fetched_at",
        *_FIELDS,
    )
    latest = keyed.groupBy("TICKER", "DATA").agg(*[F.max_by(f, "fetched_at").alias(f) for f in _FIELDS])
    close = _not_nan(c("FECHAMENTO"))
    return latest.filter(close.isNotNull()).select(
        "TICKER",
        "DATA",
        _not_nan(c("ABERTURA")).alias("ABERTURA"),
        _not_nan(c("MAXIMA")).alias("MAXIMA"),
        _not_nan(c("MINIMA")).alias("MINIMA"),
        c("FECHAMENTO"),
        F.coalesce(_not_nan(c("FECHAMENTO_AJUSTADO")), c("FECHAMENTO")).alias("FECHAMENTO_AJUSTADO"),
        F.coalesce(_not_nan(c("VOLUME")), F.lit(0.0)).alias("VOLUME"),
    )


def quote_coverage(tickers: DataFrame, clean: DataFrame) -> DataFrame:
    """Mapped tickers with no clean quote at all.

    The quotes are first reduced to their distinct tickers (a hash aggregate
    that combines map-side), so the anti join never shuffles quote rows.
    """
    requested = tickers.select("TICKER").distinct()
    quoted = clean.select("TICKER").distinct()
    return requested.join(quoted, "TICKER", "left_anti")


def requested_quotes(tickers: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean quotes of mapped tickers only (semi join on the ticker)."""
    return clean.join(tickers.select("TICKER").distinct(), "TICKER", "left_semi")


def yearly_prices(clean: DataFrame, last_quote: bool = False) -> DataFrame:
    """Year-end close, mean close and mean volume per ticker and calendar year.

    A hash aggregate: the year-end close is ``max_by`` on the day, and means
    use exact sums so they do not depend on row order. With ``last_quote`` the
    year's last quoted day and its unrounded close follow.
    """
    return (
        clean.groupBy("TICKER", F.year("DATA").alias("ANO"))
        .agg(
            F.max_by("FECHAMENTO", "DATA").alias("_close"),
            exact_mean(c("FECHAMENTO")).alias("_mean"),
            exact_mean(c("VOLUME")).alias("_volume"),
            F.max("DATA").alias("_day"),
        )
        .select(
            "TICKER",
            "ANO",
            round_half_even(c("_close"), 2).alias("PRECO_FIM_ANO"),
            round_half_even(c("_mean"), 2).alias("PRECO_MEDIO_ANO"),
            round_half_even(c("_volume"), 0).alias("VOLUME_MEDIO"),
            *((c("_day").alias("LAST_DATA"), c("_close").alias("LAST_CLOSE")) if last_quote else ()),
        )
    )


def missed_sessions(clean: DataFrame) -> DataFrame:
    """Unbroken runs of trading sessions on which a ticker has no quote, from its first quote on.

    A session is a day on which any ticker was quoted. Sessions are numbered
    once, one row per day; a run is then the gap between two neighbouring
    quotes of a ticker, so no missed day is ever listed on its own.
    """
    calendar = Window.orderBy("DATA")
    sessions = clean.select("DATA").distinct().select(
        "DATA", F.row_number().over(calendar).alias("_n"), F.lead("DATA").over(calendar).alias("_next"), F.lag("DATA").over(calendar).alias("_before")
    )
    last = sessions.agg(F.max(F.struct("_n", "DATA"))).scalar()
    by_day = Window.partitionBy("TICKER").orderBy("DATA")
    after = F.lead(F.struct("_n", "_before")).over(by_day)
    quoted = clean.select("TICKER", "DATA").join(sessions, "DATA").select("TICKER", "_n", c("_next").alias("INICIO"), after.alias("_after"))
    end = F.coalesce(c("_after")["_before"], last["DATA"])
    missed = F.coalesce(c("_after")["_n"], last["_n"] + 1) - c("_n") - 1
    return quoted.select("TICKER", "INICIO", end.alias("FIM"), missed.cast("long").alias("N_PREGOES")).filter(c("N_PREGOES") > 0)


def price_risk(clean: DataFrame) -> DataFrame:
    """Yearly volatility, market beta and deepest fall per ticker, from positive adjusted closes.

    The market's return of a day is the mean over all tickers that have one.
    Days are aggregated before they meet the returns again.
    """
    by_day = Window.partitionBy("TICKER").orderBy("DATA")
    year = Window.partitionBy("TICKER", "ANO").orderBy("DATA")
    a = c("FECHAMENTO_AJUSTADO")
    daily = clean.filter(a > 0).select("TICKER", "DATA", F.year("DATA").alias("ANO"), (a / F.lag(a).over(by_day) - 1).alias("_r"), a.alias("_a"))
    falls = daily.withColumn("_fall", c("_a") / F.max("_a").over(year) - 1)
    market = daily.groupBy("DATA").agg(F.avg("_r").alias("_m"))
    paired = F.when(c("_r").isNotNull(), c("_m"))
    variance = F.var_samp(paired)
    return (
        falls.join(market, "DATA")
        .groupBy("TICKER", "ANO")
        .agg(
            F.count("_r").alias("N_RETORNOS"),
            (F.stddev_samp("_r") * F.sqrt(F.lit(252.0))).alias("VOLATILIDADE"),
            F.when(variance != 0, F.covar_samp("_r", paired) / variance).alias("BETA"),
            F.min("_fall").alias("QUEDA_MAXIMA"),
        )
        .filter(c("N_RETORNOS") >= 2)
    )


def latest_close(clean: DataFrame) -> DataFrame:
    """Latest clean close and its day per ticker."""
    return clean.groupBy("TICKER").agg(
        F.max("DATA").alias("DATA_COTACAO"), F.max_by("FECHAMENTO", "DATA").alias("PRECO_ATUAL")
    )


# Quote checks, in reporting order.
ANOMALY_CHECKS = ("HIGH_BELOW_LOW", "CLOSE_ABOVE_HIGH", "CLOSE_BELOW_LOW", "NON_POSITIVE_CLOSE")


def quote_anomalies(clean: DataFrame) -> DataFrame:
    """Clean quotes whose high, low and close disagree or whose close is not positive."""
    conds = (
        c("MAXIMA") < c("MINIMA"),
        c("FECHAMENTO") > c("MAXIMA"),
        c("FECHAMENTO") < c("MINIMA"),
        c("FECHAMENTO") <= 0,
    )
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in zip(ANOMALY_CHECKS, conds)]))
    return clean.select("TICKER", "DATA", flags.alias("PROBLEMAS")).filter(F.size("PROBLEMAS") > 0)


def annual_returns(clean: DataFrame) -> DataFrame:
    """Calendar-year return from adjusted closes, for years following a quoted year."""
    yearly = clean.groupBy("TICKER", F.year("DATA").alias("ANO")).agg(
        F.max_by("FECHAMENTO_AJUSTADO", "DATA").alias("_adj")
    )
    w = Window.partitionBy("TICKER").orderBy("ANO")
    return (
        yearly.select(
            "TICKER", "ANO", "_adj", F.lag("ANO").over(w).alias("_prev_year"), F.lag("_adj").over(w).alias("_prev_adj")
        )
        .filter(c("_prev_year") == c("ANO") - 1)
        .select(
            "TICKER",
            "ANO",
            F.when(c("_prev_adj") > 0, c("_adj") / c("_prev_adj") - 1).alias("RETORNO"),
        )
    )


def approx_distinct_tickers(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct tickers quoted per calendar year (HyperLogLog++ sketches)."""
    return clean.groupBy(F.year("DATA").alias("ANO")).agg(
        F.approx_count_distinct("TICKER", rsd).alias("N_TICKERS")
    )
