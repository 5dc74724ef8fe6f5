"""Lazy, shared building blocks of the jobs over one data folder.

A :class:`Workspace` builds each intermediate table at most once per job. With
``persist`` (True, or the names of the tables to keep) the tables that several
consumers read (facts, clean quotes, the priced and valued history) are
written once to the shared folder and read back, which cuts the lineage and
keeps Spark from recomputing them per consumer.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.operators import accounts, filings, prices, ratios, shares
from ledgerlens.plans import history
from ledgerlens.sources.storage import materialise
from ledgerlens.sources.tables import Landed


class Workspace:
    """Derived tables of the landed data under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        persist: bool | tuple[str, ...] = False,
        given: dict[str, DataFrame] | None = None,
        as_of: date | None = None,
        tax_rate: float = rules.TAX_RATE,
    ):
        """``given`` supplies tables already built, by attribute name (e.g. ``facts``).

        ``as_of`` is the run's day; without it, the quotes are searched for the
        latest fetch.
        """
        self.spark = spark
        self.landed = Landed(spark, root)
        self.persist = persist
        self.tax_rate = tax_rate
        if as_of is not None:
            self.__dict__["as_of"] = F.lit(as_of)
        for name, df in (given or {}).items():
            self.__dict__[name] = df

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        keep = self.persist is True or (not isinstance(self.persist, bool) and name in self.persist)
        return materialise(df, name) if keep else df

    @cached_property
    def typed_lines(self) -> DataFrame:
        return filings.typed_lines(self.landed.statement_lines, self.landed.statement_files)

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Typed lines with the landing time of their member."""
        return filings.typed_lines(self.landed.statement_lines, self.landed.dated_files, keep=("landed_at",))

    @cached_property
    def winners(self) -> DataFrame:
        return filings.filing_winners(self.typed_lines)

    @cached_property
    def facts(self) -> DataFrame:
        facts = self.winners.select("CNPJ_CIA", "ANO", "DOC_TYPE", "CD_CONTA", "DS_CONTA", "VL_CONTA")
        return self._shared(facts, "facts")

    @cached_property
    def sectors(self) -> DataFrame:
        return accounts.sector_registry(self.landed.company_registry)

    @cached_property
    def tickers(self) -> DataFrame:
        return accounts.ticker_map(self.landed.ticker_map)

    @cached_property
    def chart(self) -> DataFrame:
        return self.landed.account_chart

    @cached_property
    def shares(self) -> DataFrame:
        return shares.share_counts(self.landed.capital_filings)

    @cached_property
    def facts_with_category(self) -> DataFrame:
        return accounts.with_category(self.facts, self.sectors)

    @cached_property
    def pivot(self) -> DataFrame:
        return accounts.company_account_sums(self.facts, self.sectors, self.chart)

    @cached_property
    def base(self) -> DataFrame:
        return ratios.ratio_base(self.pivot, self.shares)

    @cached_property
    def company(self) -> DataFrame:
        return ratios.single_year_ratios(self.base, self.tax_rate)

    @cached_property
    def company_trends(self) -> DataFrame:
        return history.company_trends(self.company, self.tax_rate)

    @cached_property
    def clean_quotes(self) -> DataFrame:
        return self._shared(prices.quote_ingest(self.landed.quote_rows), "clean_quotes")

    @cached_property
    def yearly_prices(self) -> DataFrame:
        return prices.yearly_prices(self.clean_quotes)

    @cached_property
    def history(self) -> DataFrame:
        return history.indicator_history(self.company_trends, self.tickers)

    @cached_property
    def priced_history(self) -> DataFrame:
        return self._shared(history.with_yearly_prices(self.history, self.yearly_prices), "priced_history")

    @cached_property
    def valued_history(self) -> DataFrame:
        return self._shared(history.with_valuation(self.priced_history), "valued_history")

    @cached_property
    def as_of(self) -> Column:
        """The as-of date of a run: the day of the latest quote fetch, today without quotes."""
        return self.landed.quote_rows.agg(F.coalesce(F.to_date(F.max("fetched_at")), F.current_date())).scalar()

    @property
    def current_year(self) -> Column:
        return F.year(self.as_of)
