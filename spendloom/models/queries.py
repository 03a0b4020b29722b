"""Entry points that fit each model on a warehouse or a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.models import (
    bootstrap,
    conversions,
    marketing_mix,
    overrun,
    reallocation,
    response,
    segments,
    visit_baseline,
    visit_forecast,
)
from spendloom.models.observations import market_days_with_region
from spendloom.plans.star import Star
from spendloom.sources.tables import open_tables


def _load_spend_and_visits(star: Star) -> tuple[DataFrame, DataFrame]:
    market_days = market_days_with_region(star.visits, star.tables["dma_region_map"])
    return star.wide_by("region", "date_day", "platform"), market_days


def campaign_spend_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each campaign's elasticity of daily conversions with respect to daily spend."""
    return response.fit_spend_elasticity(Star.open(spark, folder).ad_days)


def market_visit_response(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each market's daily visits on regional spend and a weekend indicator."""
    return response.fit_visit_response(
        *_load_spend_and_visits(Star.open(spark, folder))
    )


def cpa_bootstrap_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% confidence interval for each platform's monthly cost per acquisition."""
    return bootstrap.bootstrap_cpa_intervals(Star.open(spark, folder).ad_rows)


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate each platform's spend across campaigns to maximise expected conversions."""
    return reallocation.reallocate_spend(Star.open(spark, folder).ad_rows)


def visit_baseline_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate expected visits per market-day as a baseline for anomaly detection."""
    return visit_baseline.fit_baseline(Star.open(spark, folder).visits)


def store_visit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return two weeks of forecast and actual visits for every market."""
    return visit_forecast.forecast_visits(Star.open(spark, folder).visits)


def expected_conversions_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual conversions per campaign-day for the last 28 days."""
    return conversions.predict_conversions(open_tables(spark, folder)["meta_ads_daily"])


def budget_overrun_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent campaign's probability of ending over budget from its first week."""
    star = Star.open(spark, folder)
    return overrun.predict_overrun_risk(star.ad_days, star.listings)


def campaign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster campaigns into five segments by spend distribution across platforms and time."""
    return segments.segment_campaigns(Star.open(spark, folder).ad_days)


def marketing_mix_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each platform's contribution to regional visits, with carryover and saturation."""
    days = marketing_mix.build_daily_region_series(
        *_load_spend_and_visits(Star.open(spark, folder))
    )
    return marketing_mix.estimate_platform_contributions(days)
