"""Predict expected conversions as a benchmark for recent campaign-days.

The model is multiplicative: clicks, times the conversion rate of the ad's segment (objective and
placement), times the campaign's lift over those rates. Both factors are shrunk towards their
parent level (a gamma-Poisson posterior mean), so rare and unseen values fall back gracefully.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.measures import sum_measures
from spendloom.operators.joins import lookup_join
from spendloom.plans.marts import drop_null_keys
from spendloom.storage.scratch import checkpoint

# Prior strength for each factor, as a pseudo-count of conversions.
PRIOR_CONVERSIONS = 10

_SEGMENT_SQL = "upper(nvl(objective, '') || '|' || nvl(placement, '')) AS kind"


def _smoothed_lift_sql(actual: str, expected: str) -> str:
    return f"(sum({actual}) + {PRIOR_CONVERSIONS}) / (sum({expected}) + {PRIOR_CONVERSIONS})"


def predict_conversions(meta_raw: DataFrame, test_days: int = 28) -> DataFrame:
    """Return actual and predicted conversions per campaign-day for the last ``test_days`` days.

    The model is trained on earlier rows only. ``baseline_conversions`` uses the overall conversion
    rate of the training set. Rows without clicks or without reported conversions are excluded.
    """
    valid_df = drop_null_keys(
        meta_raw.where("clicks > 0 AND conversions >= 0").selectExpr(
            "campaign_id",
            "report_date AS date_day",
            _SEGMENT_SQL,
            "clicks",
            "conversions",
        )
    )
    last_training_day = valid_df.select(
        F.date_sub(F.max("date_day"), test_days)
    ).first()[0]
    is_training = F.col("date_day") <= F.lit(last_training_day).cast("date")
    sums = sum_measures("clicks", "conversions")
    training = checkpoint(
        valid_df.where(is_training).groupBy("campaign_id", "kind").agg(*sums)
    )
    clicks, conversions = training.agg(*sums).first()
    rate = f"{conversions / clicks if clicks else 0.0!r}D"

    segment_lifts = checkpoint(
        training.groupBy("kind").agg(
            F.expr(f"{_smoothed_lift_sql('conversions', f'clicks * {rate}')} AS lift")
        )
    )
    campaign_lifts = (
        lookup_join(training, segment_lifts, "kind")
        .groupBy("campaign_id")
        .agg(
            F.expr(
                f"{_smoothed_lift_sql('conversions', f'clicks * {rate} * lift')} AS campaign_lift"
            )
        )
    )
    return (
        lookup_join(valid_df.where(~is_training), segment_lifts, "kind")
        .groupBy("campaign_id", "date_day")
        .agg(*sums, F.expr(f"sum(clicks * {rate} * nvl(lift, 1)) AS expected"))
        .join(campaign_lifts, "campaign_id", "left")
        .selectExpr(
            "campaign_id",
            "date_day",
            "clicks",
            "conversions",
            f"clicks * {rate} AS baseline_conversions",
            "expected * nvl(campaign_lift, 1) AS predicted_conversions",
        )
    )
