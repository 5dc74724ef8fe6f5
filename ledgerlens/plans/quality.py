"""Jobs of the data-quality report and the panel and coverage audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import prices, quality, valuation
from ledgerlens.plans.workspace import Workspace
from ledgerlens.sources.storage import materialise, new_location, shared_dir


def _ticker_checks(w: Workspace, limits: quality.Limits = quality.Limits()) -> DataFrame:
    return quality.with_flags(quality.year_stats(w.priced_history), w.current_year, limits)


def build_report(w: Workspace, limits: quality.Limits = quality.Limits()) -> DataFrame:
    """The per-ticker quality report of a workspace."""
    history = w.priced_history
    latest = Window.partitionBy("TICKER").orderBy(F.col("ANO").desc(), F.col("CNPJ_CIA").asc())
    last_rows = history.select(
        "TICKER", "CATEGORIA", "RAZAO_CVM", "PRECO_FIM_ANO", F.row_number().over(latest).alias("_r")
    ).filter(F.col("_r") == 1)
    quoted = w.clean_quotes.select("TICKER").distinct()
    return quality.quality_report(
        _ticker_checks(w, limits),
        last_rows.select("TICKER", "CATEGORIA", "RAZAO_CVM"),
        quoted,
        last_rows.select("TICKER", "PRECO_FIM_ANO"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as ';'-separated CSV with a header."""
    df.write.mode("overwrite").option("sep", ";").option("header", True).csv(path)


def history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker filing and pricing statistics."""
    return quality.history_stats(Workspace(spark, root).priced_history).select(
        "TICKER", "PRIMEIRO_ANO", "ULTIMO_ANO_CVM", "ANOS_CVM_TOTAL", "ULTIMO_ANO_YAHOO", "ANOS_COM_PRECO_YAHOO"
    )


def missing_years(spark: SparkSession, root: str) -> DataFrame:
    """Years missing between each ticker's first and last year."""
    return quality.missing_years(Workspace(spark, root).priced_history)


def quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """One row per raised flag and ticker."""
    return quality.quality_flags(_ticker_checks(Workspace(spark, root)))


def quality_report(
    spark: SparkSession, root: str, limits: quality.Limits = quality.Limits(), as_of: date | None = None
) -> DataFrame:
    """The per-ticker quality report as of a day, also written as ';' CSV in report order."""
    w = Workspace(spark, root, persist=("priced_history",), as_of=as_of)
    report = materialise(build_report(w, limits), "quality_report")
    write_csv(quality.report_order(report), new_location(spark, "quality_report_csv"))
    return report


def severity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and percents of the report per severity."""
    return quality.severity_summary(build_report(Workspace(spark, root)))


def quality_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The severity mix the quality report would have had after each fiscal year."""
    return quality.severity_by_year(Workspace(spark, root, persist=("priced_history",)).priced_history)


def flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tickers per raised flag."""
    return quality.flag_counts(quality.quality_flags(_ticker_checks(Workspace(spark, root))))


def high_severity_tickers(spark: SparkSession, root: str) -> DataFrame:
    """The first ten HIGH tickers in ticker order."""
    return quality.high_severity_tickers(build_report(Workspace(spark, root)))


def panel_audit(spark: SparkSession, root: str) -> DataFrame:
    """Year jumps, ROE outliers and zero-revenue share of the ticker panel."""
    return quality.panel_audit(Workspace(spark, root).history)


def coverage_figures(spark: SparkSession, root: str) -> DataFrame:
    """History and quote-store coverage in one row."""
    w = Workspace(spark, root)
    return quality.coverage_figures(w.valued_history, w.clean_quotes)


def run_metrics(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """The business figures of a whole run, also added with its time to the log of all runs."""
    w = Workspace(spark, root, persist=("clean_quotes", "priced_history"))
    snapshot = valuation.latest_fiscal_year(w.priced_history).join(prices.latest_close(w.clean_quotes), "TICKER", "left")
    figures = quality.run_metrics(
        w.valued_history,
        snapshot,
        prices.requested_quotes(w.tickers, w.clean_quotes),
        quality.panel_audit(w.priced_history),
        quality.severity_summary(build_report(w)),
    )
    done = materialise(figures, "run_metrics")
    log_path = log_path or f"{shared_dir(spark)}/ledgerlens/run_metrics_log"
    done.withColumn("EXECUTADO_EM", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log_path)
    return done
