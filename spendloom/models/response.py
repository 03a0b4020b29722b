"""Per-campaign and per-market regressions, solved in closed form from aggregated moments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import is_weekend
from spendloom.functions.measures import sum_measures
from spendloom.functions.regression import correlation, slope
from spendloom.plans.answers import add_regional_spend
from spendloom.plans.marts import drop_null_keys
from spendloom.storage.scratch import checkpoint, scratch_table


def fit_spend_elasticity(fact: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit ``ln(conversions) = intercept + elasticity * ln(spend)`` for each campaign.

    Uses only days with positive spend and conversions. An elasticity below 1 means diminishing
    returns.
    """
    return (
        drop_null_keys(fact)
        .groupBy("date_day", "campaign_id")
        .agg(*sum_measures("spend_usd", "conversions"))
        .where("spend_usd > 0 AND conversions > 0")
        .selectExpr("campaign_id", "ln(conversions) AS y", "ln(spend_usd) AS x")
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS days"),
            (F.avg("y") - slope("y", "x") * F.avg("x")).alias("intercept"),
            slope("y", "x").alias("elasticity"),
            F.pow(correlation("y", "x"), 2).alias("r_squared"),
        )
        .where(f"days >= {min_days}")
    )


def fit_visit_response(
    wide: DataFrame, market_days: DataFrame, min_days: int = 28
) -> DataFrame:
    """Regress each market's daily visits on regional spend and a weekend indicator.

    ``market_days`` is the output of ``market_days_with_region``. Because the second regressor is
    binary, the spend coefficient is the pooled within-group slope for weekdays and weekends. It
    is identifiable only if both groups are present and spend varies within at least one.
    """
    market_days = checkpoint(market_days)
    region_days = market_days.select("region", "date_day").distinct()
    spend = add_regional_spend(wide, region_days, "date_day").selectExpr(
        "region", "date_day", "zeroifnull(spend_usd) / 1000 AS x"
    )
    moments_by_day_type = (
        market_days.join(scratch_table(spend), ["region", "date_day"])
        .groupBy("dma_code", "region", is_weekend().alias("weekend"))
        .agg(
            F.expr("count(*) AS days"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(visits) AS mean_y"),
            F.expr("regr_sxx(visits, x) AS sxx"),
            F.expr("regr_sxy(visits, x) AS sxy"),
            F.expr("regr_syy(visits, x) AS syy"),
            F.expr("min(x) < max(x) AS x_varies"),
            F.expr("min(visits) AS least_y"),
            F.expr("max(visits) AS greatest_y"),
        )
    )
    pooled = moments_by_day_type.groupBy("dma_code", "region").agg(
        F.expr("sum(days) AS days"),
        F.expr(
            "if(count(*) = 2 AND any(x_varies), try_divide(sum(sxy), sum(sxx)), NULL) AS slope"
        ),
        F.expr("min_by(mean_x, weekend) AS weekday_x"),
        F.expr("min_by(mean_y, weekend) AS weekday_y"),
        F.expr("sum(if(weekend, mean_x, -mean_x)) AS gap_x"),
        F.expr("sum(if(weekend, mean_y, -mean_y)) AS gap_y"),
        F.expr("min(days) * max(days) / sum(days) AS gap_weight"),
        F.expr("sum(sxy) AS sxy"),
        F.expr("if(min(least_y) < max(greatest_y), sum(syy), NULL) AS syy"),
    )
    ss_between = "gap_weight * gap_y * gap_y"
    return pooled.where(f"days >= {min_days}").selectExpr(
        "dma_code",
        "region",
        "days",
        "weekday_y - slope * weekday_x AS intercept",
        "slope AS visits_per_1000_usd",
        "gap_y - slope * gap_x AS weekend_lift",
        f"try_divide({ss_between} + slope * sxy, {ss_between} + syy) AS r_squared",
    )
