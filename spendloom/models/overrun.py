"""Predict from a campaign's first week whether it will end over budget."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_dollars
from spendloom.functions.dates import weekday_bitmask
from spendloom.reports.budgets import get_campaign_plans
from spendloom.storage.scratch import checkpoint

_FLIGHT_DAYS = "(datediff(flight_end, flight_start) + 1)"
_PROJECTED = f"spend_before + first_week_spend * {_FLIGHT_DAYS} / 7"

# The first feature is the log ratio of projected spend (at first-week pacing) to budget, clipped
# to a factor of about twenty so that campaigns that never started do not dominate the fit.
_FEATURES = (
    f"least(3, ln(greatest(0.05, ({_PROJECTED}) / budget_usd)))",
    f"ln({_FLIGHT_DAYS})",
    "first_week_days / 7",
)

# Two synthetic four-week campaigns, one overpacing and one underpacing, act as a weak prior. They
# keep the fit defined on small or single-class training sets and have little effect on large ones.
_PRIOR_ROWS_SQL = "VALUES (array(1D, ln(28), 1D), 1D), (array(-1D, ln(28), 1D), 0D)"


def predict_overrun_risk(
    fact: DataFrame, campaigns: DataFrame, recent_days: int = 42
) -> DataFrame:
    """Return the outcome and predicted ``risk`` of campaigns ending in the last ``recent_days``.

    Covers budgeted flights of at least two weeks within the fact table's date range. A logistic
    regression is trained on campaigns that ended earlier, using only plan and first-week features.
    """
    flight_day = "datediff(date_day, flight_start)"
    plans = get_campaign_plans(campaigns)
    campaign_stats = checkpoint(
        fact.where("date_day IS NOT NULL")
        .join(plans, "campaign_id", "full")
        .groupBy(*plans.columns)
        .agg(
            F.expr("min(date_day) AS first_day"),
            F.expr("max(date_day) AS last_day"),
            sum_dollars("spend_usd").alias("spend_usd"),
            sum_dollars("spend_usd", f"{flight_day} < 0").alias("spend_before"),
            sum_dollars("spend_usd", f"{flight_day} BETWEEN 0 AND 6").alias(
                "first_week_spend"
            ),
            F.bit_count(weekday_bitmask(where=f"{flight_day} BETWEEN 0 AND 6")).alias(
                "first_week_days"
            ),
        )
        .fillna(0, ["spend_usd", "spend_before", "first_week_spend"])
    )
    date_range = campaign_stats.agg(F.min("first_day"), F.max("last_day")).first()
    first_day, last_day = (F.lit(bound).cast("date") for bound in date_range)
    eligible = (
        campaign_stats.where(f"budget_usd > 0 AND {_FLIGHT_DAYS} >= 14")
        .where((F.col("flight_start") >= first_day) & (F.col("flight_end") <= last_day))
        .selectExpr("*", "spend_usd > budget_usd AS over_budget")
    )
    is_recent = F.datediff(last_day, "flight_end") < recent_days
    risk = 1 / (1 + F.exp(-_fit_log_odds(eligible.where(~is_recent))))
    return eligible.where(is_recent).select(
        "campaign_id", "budget_usd", "over_budget", risk.alias("risk")
    )


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit a logistic regression and return its linear predictor as a column expression."""
    features = [F.expr(feature) for feature in _FEATURES]
    label = F.expr("double(over_budget) AS label")
    examples = (
        training.select(F.array(*features).alias("features"), label)
        .union(training.sparkSession.sql(_PRIOR_ROWS_SQL))
        .withColumn("features", array_to_vector("features"))
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))
