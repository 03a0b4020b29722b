"""Assembles all warehouse relations from a set of input tables."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import answers, marts, staging
from spendloom.sources.tables import Tables, open_tables

_AD_TABLES = ("meta_ads_daily", "google_ads_daily")


class Star:
    """Staging relations, marts and the four standard reports as lazy DataFrames.

    Marts already in ``tables`` are read directly unless ``rebuild`` is set. Otherwise they are
    derived from the raw tables, and Spark computes only the columns and rows that are used.
    """

    def __init__(self, tables: Tables, rebuild: bool = False):
        self.tables = tables
        self._stored: Tables = {} if rebuild else tables
        self._has_fact = "fct_ad_performance_daily" in self._stored
        self.has_wide = "mart_campaign_performance" in self._stored

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Star":
        """Open a warehouse or a folder of raw tables named ``<table>.parquet``."""
        return cls(open_tables(spark, folder))

    @cached_property
    def meta(self) -> DataFrame:
        return staging.stage_meta_ads(
            self.tables["meta_ads_daily"], self.tables["fx_rates"]
        )

    @cached_property
    def google(self) -> DataFrame:
        return staging.stage_google_ads(self.tables["google_ads_daily"])

    @cached_property
    def _google_figures(self) -> DataFrame:
        return staging.stage_google_metrics(self.tables["google_ads_daily"])

    @cached_property
    def visits(self) -> DataFrame:
        return staging.store_visits(self.tables["store_visits"])

    @cached_property
    def campaigns(self) -> DataFrame:
        return staging.campaign_metadata(self.tables["campaign_metadata"])

    @cached_property
    def names(self) -> DataFrame:
        """The canonical name of every campaign in the ad data, with or without metadata."""
        meta, google = (self.tables[name] for name in _AD_TABLES)
        return marts.resolve_canonical_names(staging.get_name_candidates(meta, google))

    @cached_property
    def dimension(self) -> DataFrame:
        if "dim_campaign" in self._stored:
            return self._stored["dim_campaign"]
        return marts.build_campaign_dimension(self.campaigns, self.names)

    @cached_property
    def listings(self) -> DataFrame:
        """The dimension rows, for callers that need only the campaign metadata columns."""
        return self.dimension if "dim_campaign" in self._stored else self.campaigns

    @cached_property
    def ad_fact(self) -> DataFrame:
        if self._has_fact:
            return self._stored["fct_ad_performance_daily"].drop("landed_on")
        return marts.ad_fact(self.meta, self.google)

    @cached_property
    def ad_days(self) -> DataFrame:
        """A cheaper version of the ad fact, for callers that do not need conversion value."""
        return (
            self.ad_fact
            if self._has_fact
            else marts.ad_fact(self.meta, self._google_figures)
        )

    @cached_property
    def ad_rows(self) -> DataFrame:
        """The cheapest input with the same totals as :attr:`ad_days`, for coarser rollups."""
        return (
            self.ad_fact
            if self._has_fact
            else marts.ad_rows(self.meta, self._google_figures)
        )

    @cached_property
    def valued_ad_rows(self) -> DataFrame:
        """Like :attr:`ad_rows`, but including conversion value."""
        return self.ad_fact if self._has_fact else marts.ad_rows(self.meta, self.google)

    @cached_property
    def visit_fact(self) -> DataFrame:
        if "fct_store_visits_daily" in self._stored:
            return self._stored["fct_store_visits_daily"]
        return marts.visit_fact(self.visits, self.tables["dma_region_map"])

    @cached_property
    def wide(self) -> DataFrame:
        if self.has_wide:
            return self._stored["mart_campaign_performance"]
        return marts.build_wide_table(self.ad_fact, self.dimension)

    def wide_by(self, *columns: str) -> DataFrame:
        """Return the cheapest input with the wide table's totals by campaign and ``columns``."""
        if self.has_wide:
            return self.wide
        needs_derived_cols = not {"campaign_name", "has_budget"}.isdisjoint(columns)
        dimension = self.dimension if needs_derived_cols else self.listings
        ads_df = self.ad_days if "date_day" in columns else self.ad_rows
        return marts.compute_wide_totals(ads_df, dimension, columns)

    def last_ad_day(self) -> date | None:
        """Return the ad fact's latest date without building the fact."""
        if self._has_fact:
            return self.ad_fact.selectExpr("max(date_day)").first()[0]
        meta, google = (self.tables[name].select("report_date") for name in _AD_TABLES)
        return meta.union(google).selectExpr("max(report_date)").first()[0]

    def most_fact_rows(self) -> int:
        """Return an upper bound on the ad fact's row count without building the fact."""
        if self._has_fact:
            return self.ad_fact.count()
        meta, google = (self.tables[name].select("report_date") for name in _AD_TABLES)
        return meta.union(google).count()

    def blended_cpa(self) -> DataFrame:
        return answers.blended_cpa(self.wide_by("brand", "month_start"))

    def top_spend_growth(self) -> DataFrame:
        growth = answers.compute_spend_growth(
            answers.aggregate_campaign_weeks(self.ad_rows)
        )
        return answers.enrich_top_growth(
            answers.select_top_growth(growth), self.dimension
        )

    def spend_vs_visits(self) -> DataFrame:
        spend = self.wide_by("region", "week_start", "platform")
        return answers.spend_vs_visits(spend, self.visit_fact)

    def budget_flags(self) -> DataFrame:
        canonical_names = None if "dim_campaign" in self._stored else self.names
        return answers.budget_flags(self.listings, self.ad_rows, canonical_names)
