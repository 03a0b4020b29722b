"""Entry points for running each report against a warehouse or a folder of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import staging
from spendloom.plans.star import Star
from spendloom.reports import (
    ads,
    assumptions,
    budgets,
    dashboards,
    flights,
    markets,
    names,
    sketches,
    trends,
)
from spendloom.session import unless_configured
from spendloom.sources.tables import open_tables
from spendloom.storage.scratch import scratch_table


def cpa_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Blended cost per acquisition by month."""
    return dashboards.cpa_by(
        Star.open(spark, folder).wide_by("month_start"), ["month_start"]
    )


def cpa_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product line's monthly cost per acquisition with the month's blended CPA."""
    wide_df = Star.open(spark, folder).wide_by("product_line", "month_start")
    return dashboards.compare_cpa_to_monthly_average(wide_df, "product_line")


def cpa_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the monthly change in blended cost per acquisition by product line and driver."""
    wide_df = Star.open(spark, folder).wide_by("product_line", "month_start")
    return dashboards.cpa_change_breakdown(wide_df, "product_line")


def spend_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's spend per platform and in total."""
    wide_df = Star.open(spark, folder).wide_by("platform", "campaign_name")
    return dashboards.spend_by_campaign(wide_df)


def ctr_roas_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click-through rate, unit costs and return on ad spend per campaign and platform."""
    return dashboards.build_campaign_scorecard(Star.open(spark, folder).valued_ad_rows)


def performance_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for every combination of brand, product line, platform and month."""
    return dashboards.performance_cube(
        Star.open(spark, folder).wide_by(*dashboards.CUBE_DIMENSIONS)
    )


def placement_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly spend by objective, placement and channel type."""
    star = Star.open(spark, folder)
    return dashboards.compute_channel_mix(star.meta, star.google)


def wow_growth_calendar_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all campaigns by spend growth between complete, consecutive weeks."""
    return trends.rank_calendar_week_growth(Star.open(spark, folder).ad_rows)


def rolling_campaign_cpa(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's trailing 7-day and 28-day spend, conversions and CPA."""
    return trends.compute_rolling_cpa(Star.open(spark, folder).ad_days)


def campaign_spend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a campaign's spend on a platform exceeded three times its baseline."""
    return trends.detect_spend_spikes(Star.open(spark, folder).ad_days)


def platform_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Compare Meta and Google performance per campaign and week."""
    return trends.compare_platforms(Star.open(spark, folder).ad_rows)


def spend_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's daily adstock, with past spend decaying by 20% per day."""
    return trends.spend_carryover(Star.open(spark, folder).ad_days)


def budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's daily cumulative spend with its budget and an even pacing plan."""
    star = Star.open(spark, folder)
    return budgets.compute_pacing(star.ad_days, star.listings)


def budget_runway(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return active campaigns' projected spend and actual or projected budget exhaustion date."""
    star = Star.open(spark, folder)
    return budgets.project_runway(
        star.ad_rows, star.listings, as_of or budgets.infer_reporting_date(star.ad_rows)
    )


def budget_basis_review(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether campaigns still overspend if budgets apply per platform or per month."""
    star = Star.open(spark, folder)
    return budgets.compare_budget_bases(star.ad_rows, star.listings)


def spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all campaigns by lifetime spend, with cumulative share and tier."""
    return budgets.compute_spend_concentration(Star.open(spark, folder).ad_rows)


def out_of_flight_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Find spend before or after a campaign's planned flight dates."""
    star = Star.open(spark, folder)
    return flights.out_of_flight_spend(star.ad_days, star.listings)


def dark_campaigns_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count scheduled campaigns and those with actual spend, per day."""
    star = Star.open(spark, folder)
    return flights.count_dark_campaigns(star.ad_days, star.listings)


def spend_visit_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of weekly spend and visits, and the spend-per-visit trend, by region."""
    return markets.spend_visit_correlation(Star.open(spark, folder).spend_vs_visits())


def visits_by_attribution_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's weekly visits by attribution window."""
    star = Star.open(spark, folder)
    return markets.visits_by_window(star.visits, star.tables["dma_region_map"])


def national_spend_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate national campaigns' weekly spend to regions by their share of visits."""
    star = Star.open(spark, folder)
    return markets.allocate_national_spend(star.ad_rows, star.listings, star.visit_fact)


def top_ads_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three ads by conversions in each campaign."""
    return ads.get_top_ads(Star.open(spark, folder).meta)


def ad_fatigue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click-through rate by ad age, per launch month and placement."""
    return ads.compute_fatigue_curve(Star.open(spark, folder).meta)


def currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spend by billing currency, showing how much is only assumed to be USD."""
    tables = open_tables(spark, folder)
    return assumptions.currency_exposure(tables["meta_ads_daily"], tables["fx_rates"])


def daily_fx_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Convert spend at daily rather than fixed exchange rates."""
    tables = open_tables(spark, folder)
    return assumptions.convert_spend_at_daily_rates(
        tables["meta_ads_daily"], tables["fx_rates_daily"], tables["fx_rates"]
    )


def utc_aligned_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much spend shifts between days when Pacific-time rows are aligned to UTC."""
    tables = open_tables(spark, folder)
    return assumptions.utc_aligned_spend(tables["meta_ads_daily"], tables["fx_rates"])


def _load_reported_names(spark: SparkSession, folder: str) -> DataFrame:
    tables = open_tables(spark, folder)
    return staging.get_reported_names(
        tables["meta_ads_daily"], tables["google_ads_daily"]
    )


def campaign_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each campaign's names, per platform."""
    return names.build_name_history(_load_reported_names(spark, folder))


def campaign_relaunch_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster campaigns into families by the names they have shared."""
    return names.cluster_relaunched_campaigns(_load_reported_names(spark, folder))


def approx_active_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active ads per placement and period from materialized daily sketches."""
    with unless_configured(spark, sketches.SKETCH_AGGREGATION_CONF):
        daily_sketches = scratch_table(
            sketches.build_daily_ad_sketches(Star.open(spark, folder).meta)
        )
    return sketches.active_ads(daily_sketches)


def approx_cpc_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of cost per click by month and placement."""
    return sketches.compute_cpc_percentiles(Star.open(spark, folder).meta)


def approx_dominant_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Find campaigns that account for at least 1% of a month's ad rows."""
    return sketches.find_dominant_campaigns(Star.open(spark, folder).meta)
