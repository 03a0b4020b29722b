"""Live tables that combine several feeds. Ad and visit arguments are streams of raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import as_decimal, to_cents, micros_to_dollars
from spendloom.functions.dates import week_start
from spendloom.functions.measures import sum_measures
from spendloom.plans import answers, marts, staging
from spendloom.reports.budgets import get_campaign_plans, compute_cumulative_spend
from spendloom.streaming.live_tables import DerivedTable, LiveTable


def _union_spend_streams(
    meta: DataFrame, google: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Union Meta's additive ``spend_usd`` with Google's ``copy`` structs, deduplicated later."""
    meta_spend_df = staging.stage_meta_ads(meta, fx_rates).selectExpr(
        *marts.FACT_GRAIN, "spend_usd"
    )
    google_spend_df = google.selectExpr(
        "report_date AS date_day",
        "'google' AS platform",
        "campaign_id",
        "struct(impressions, cost_micros) AS copy",
    )
    return marts.drop_null_keys(
        meta_spend_df.unionByName(google_spend_df, allowMissingColumns=True)
    )


def _aggregate_running_spend(
    df: DataFrame, key: Sequence[str], *extra_aggs
) -> DataFrame:
    """Aggregate :func:`_union_spend_streams`: sum Meta spend and keep the top-ranked Google row."""
    return (
        df.groupBy(*key)
        .agg(*sum_measures("spend_usd"), F.max("copy").alias("copy"), *extra_aggs)
        .withColumn(
            "spend_usd", F.coalesce("spend_usd", micros_to_dollars("copy.cost_micros"))
        )
        .drop("copy")
    )


def budget_alerts(
    meta: DataFrame,
    google: DataFrame,
    fx_rates: DataFrame,
    campaigns: DataFrame,
    thresholds: Sequence[int] = (50, 80, 100),
) -> LiveTable:
    """Track the first day on which a campaign's cumulative spend exceeded each budget threshold.

    Late rows and credits can change an alert's date or retract it.
    """
    # Percent times dollars gives cents. Flooring is safe because spend is compared in whole cents.
    limit_cents = F.floor(
        as_decimal("budget_usd") * F.col("threshold_pct").cast("decimal(5, 0)")
    )
    limits_df = (
        get_campaign_plans(campaigns)
        .where("budget_usd > 0")
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds))))
        .withColumn("limit_cents", limit_cents.cast("bigint"))
    )

    def compute_alerts(fact_df: DataFrame) -> DataFrame:
        return (
            compute_cumulative_spend(fact_df)
            .join(limits_df, "campaign_id")
            .where(to_cents("cumulative_spend_usd") > F.col("limit_cents"))
            .groupBy("campaign_id", "threshold_pct", "budget_usd")
            .agg(
                F.expr("min(date_day) AS crossed_on"),
                F.expr(
                    "min_by(cumulative_spend_usd, date_day) AS cumulative_spend_usd"
                ),
            )
        )

    fact_df = _aggregate_running_spend(
        _union_spend_streams(meta, google, fx_rates), marts.FACT_GRAIN
    )
    return DerivedTable(
        fact_df,
        marts.FACT_GRAIN,
        ["campaign_id"],
        compute_alerts,
        partition_by=["campaign_id"],
    )


def latest_names(meta: DataFrame, google: DataFrame) -> LiveTable:
    """Track each campaign's latest reported name and its count of distinct names."""
    key = ("campaign_id", "campaign_name")
    last_seen_df = (
        staging.get_reported_names(meta, google)
        .dropna()
        .groupBy(*key)
        .agg(F.expr("max(report_date) AS name_date"))
    )

    def select_latest_name(names_df: DataFrame) -> DataFrame:
        return names_df.groupBy("campaign_id").agg(
            F.expr(
                "max(struct(name_date, campaign_name)).campaign_name AS campaign_name"
            ),
            F.expr("max(name_date) AS name_date"),
            F.expr("count(*) AS names_seen"),
        )

    return DerivedTable(last_seen_df, key, ["campaign_id"], select_latest_name)


def spend_vs_visits(
    meta: DataFrame,
    google: DataFrame,
    visits: DataFrame,
    fx_rates: DataFrame,
    campaigns: DataFrame,
    dma_region_map: DataFrame,
    regions: answers.RegionScope = answers.SALES_REGIONS,
) -> LiveTable:
    """Maintain ``answers.spend_vs_visits`` regardless of the three feeds' arrival order.

    The feeds share one aggregation rather than a stream-stream join, so no raw rows are held in
    state. The ``id`` column holds a campaign ID, or a DMA code when ``platform`` is null.
    """
    dma_visits_df = staging.store_visits(visits).selectExpr(
        "date_day", "dma_code AS id", "attributed_visits"
    )
    combined_df = (
        _union_spend_streams(meta, google, fx_rates)
        .withColumnRenamed("campaign_id", "id")
        .unionByName(dma_visits_df, allowMissingColumns=True)
    )
    key = ("date_day", "platform", "id")
    daily_df = _aggregate_running_spend(
        combined_df, key, F.sum("attributed_visits").alias("attributed_visits")
    )

    def aggregate_weekly(daily_df: DataFrame) -> DataFrame:
        ads_df = daily_df.where("platform IS NOT NULL").withColumnRenamed(
            "id", "campaign_id"
        )
        markets_df = daily_df.where("platform IS NULL").withColumnRenamed(
            "id", "dma_code"
        )
        spend_df = marts.compute_wide_totals(
            ads_df, campaigns, ("region", "week_start", "platform")
        )
        return answers.spend_vs_visits(
            spend_df, markets_df.join(dma_region_map, "dma_code"), regions
        )

    return DerivedTable(
        daily_df.select("*", week_start()),
        key,
        ["week_start"],
        aggregate_weekly,
        partition_by=["id"],
    )
