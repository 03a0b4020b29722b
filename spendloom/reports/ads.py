"""Ad-level reports, at a finer grain than the daily fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import safe_divide, sum_dollars
from spendloom.functions.dates import month_start, week_start
from spendloom.functions.measures import sum_measures
from spendloom.operators.ranking import top_n_per_group
from spendloom.plans.marts import drop_null_keys
from spendloom.storage.scratch import checkpoint

_AD_KEY = ("campaign_id", "ad_id")
_CTR_METRICS = ("impressions", "clicks")


def get_top_ads(meta: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each campaign's top ads by conversions, breaking ties by lower spend."""
    ad_totals = checkpoint(
        meta.dropna(subset=_AD_KEY)
        .groupBy(*_AD_KEY)
        .agg(
            *sum_measures("conversions"),
            sum_dollars("zeroifnull(spend_usd)").alias("spend_usd"),
        )
    )
    campaigns = ad_totals.groupBy("campaign_id").agg(
        *sum_measures("conversions", prefix="campaign_")
    )
    order_by = [F.desc("conversions"), "spend_usd", "ad_id"]
    return (
        top_n_per_group(ad_totals, ["campaign_id"], order_by, top_n, "ad_rank")
        .join(campaigns, "campaign_id")
        .select(
            "campaign_id",
            "ad_rank",
            "ad_id",
            "conversions",
            "spend_usd",
            safe_divide("spend_usd", "conversions").alias("cpa_usd"),
            safe_divide("conversions", "campaign_conversions").alias(
                "conversion_share"
            ),
        )
    )


def _ad_days_with_launch(meta: DataFrame) -> DataFrame:
    """Sum impressions and clicks per ad, placement and day, and add the ad's ``launch`` date.

    Daily metrics are packed into weekly arrays. This shuffles a seventh of the rows and prevents
    duplicates of one ad from skewing the task that computes its launch date.
    """

    def weekday_struct_sql(weekday: int) -> str:
        sums = (
            f"sum(if(weekday = {weekday}, {name}, NULL)) AS {name}"
            for name in _CTR_METRICS
        )
        return f"struct({', '.join(sums)})"

    return (
        meta.withColumn("weekday", F.weekday("date_day"))
        .groupBy(*_AD_KEY, "placement", week_start())
        .agg(
            F.expr("min(date_day) AS first_day"),
            F.expr(f"array({', '.join(map(weekday_struct_sql, range(7)))}) AS days"),
        )
        .withColumn("launch", F.min("first_day").over(Window.partitionBy(*_AD_KEY)))
        .selectExpr("*", "posexplode(days) AS (weekday, day)")
        .where("day.impressions IS NOT NULL")
        .selectExpr(
            *_AD_KEY,
            "placement",
            "launch",
            "date_add(week_start, weekday) AS date_day",
            "day.*",
        )
    )


def compute_fatigue_curve(meta: DataFrame) -> DataFrame:
    """Compute click-through rate by weeks since ad launch, per launch month and placement.

    ``ctr_index`` is each week's CTR relative to the first week.
    """
    sums = sum_measures(*_CTR_METRICS)
    group_keys = ("launch_month", "placement", "age_weeks")
    cohort_window = Window.partitionBy("launch_month", "placement")
    served_ads = drop_null_keys(meta).where(
        "ad_id IS NOT NULL AND clicks IS NOT NULL AND impressions > 0"
    )
    return (
        _ad_days_with_launch(served_ads)
        .withColumns(
            {
                "launch_month": month_start("launch"),
                "placement": F.lower("placement"),
                "age_weeks": F.expr("int(datediff(date_day, launch) DIV 7)"),
            }
        )
        .groupBy(*_AD_KEY, *group_keys)
        .agg(*sums)
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS ads"), *sums)
        .withColumn("ctr", safe_divide("clicks", "impressions"))
        .withColumn(
            "first_ctr",
            F.max(F.expr("if(age_weeks = 0, ctr, NULL)")).over(cohort_window),
        )
        .withColumn("ctr_index", safe_divide("ctr", "first_ctr"))
        .drop("first_ctr")
    )
