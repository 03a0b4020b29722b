"""Entry points for the staging relations, marts and standard reports over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.joins import fits_broadcast
from spendloom.plans import answers, marts
from spendloom.plans.star import Star
from spendloom.storage.scratch import checkpoint


def stg_meta_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Return Meta ad rows with spend in USD, uppercased labels and null conversions set to 0."""
    return Star.open(spark, folder).meta


def stg_google_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Return Google Ads rows deduplicated by campaign and day, with micros converted to dollars."""
    return Star.open(spark, folder).google


def stg_store_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return store visits per market and day, cast to the declared schema."""
    return Star.open(spark, folder).visits


def stg_campaign_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaign metadata cast to the declared schema, with missing budgets left null."""
    return Star.open(spark, folder).campaigns


def dim_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaign metadata with each campaign's most recent name."""
    return Star.open(spark, folder).dimension


def fct_ad_performance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return additive ad measures per day, platform and campaign."""
    return Star.open(spark, folder).ad_fact


def fct_store_visits_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return store visits with each market's region."""
    return Star.open(spark, folder).visit_fact


def mart_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide table: the ad fact with campaign attributes, month and week."""
    star = Star.open(spark, folder)
    if "mart_campaign_performance" in star.tables:
        return star.wide
    dimension = checkpoint(star.dimension)
    return marts.build_wide_table(star.ad_fact, dimension, fits_broadcast(dimension))


def blended_cpa_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost per acquisition across both platforms, by brand and month."""
    return Star.open(spark, folder).blended_cpa()


def top_wow_spend_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten campaign-weeks with the highest spend growth in the last four weeks."""
    star = Star.open(spark, folder)
    campaign_weeks = checkpoint(answers.aggregate_campaign_weeks(star.ad_rows))
    top_growth = answers.select_top_growth(
        answers.compute_spend_growth(campaign_weeks)
    ).toArrow()
    # An ID filter is pushed down to the scans, so names are resolved only for the top campaigns.
    id_filter = F.col("campaign_id").isin(
        top_growth["campaign_id"].drop_null().to_pylist()
    )
    return answers.enrich_top_growth(
        spark.createDataFrame(top_growth), star.dimension.where(id_filter)
    )


def spend_vs_store_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly spend with store visits by region, counting national campaigns in each."""
    return Star.open(spark, folder).spend_vs_visits()


def budget_overspend_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's lifetime spend with its budget, if it has one."""
    return Star.open(spark, folder).budget_flags()
