"""Cluster campaigns into segments with similar spend distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_cents
from spendloom.functions.dates import is_weekend
from spendloom.plans.marts import drop_null_keys
from spendloom.storage.scratch import checkpoint

# Each share in SHARE_CONDITIONS is the fraction of a campaign's spend on rows matching its condition.
MAX_ITERATIONS = 200
SHARE_CONDITIONS = {
    "meta_share": "platform = 'meta'",
    "weekend_share": "weekend",
    "early_share": "datediff(date_day, first_day) < datediff(last_day, date_day)",
}


def compute_spend_shares(fact: DataFrame, min_days: int = 14) -> DataFrame:
    """Compute the spend shares defined in :data:`SHARE_CONDITIONS` for each campaign.

    Only campaigns with positive spend on at least ``min_days`` dates are included.
    """
    campaign_window = Window.partitionBy("campaign_id")
    total_spend = sum_cents("spend_usd")
    shares = [
        (sum_cents(f"if({condition}, spend_usd, 0)") / total_spend).alias(name)
        for name, condition in SHARE_CONDITIONS.items()
    ]
    return (
        drop_null_keys(fact)
        .where("spend_usd > 0")
        .withColumns(
            {
                "weekend": is_weekend(),
                "first_day": F.min("date_day").over(campaign_window),
                "last_day": F.max("date_day").over(campaign_window),
            }
        )
        .groupBy("campaign_id")
        .agg(F.expr("count(DISTINCT date_day) AS days"), *shares)
        .where(f"days >= {min_days}")
        .drop("days")
    )


def segment_campaigns(fact: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return the output of :func:`compute_spend_shares` with a k-means ``segment`` label.

    Segments are numbered from 0 in order of their centroid's ``meta_share`` to keep labels stable
    across runs.
    """
    campaigns = checkpoint(compute_spend_shares(fact))
    if len(campaigns.select(*SHARE_CONDITIONS).distinct().take(2)) < 2:
        return campaigns.withColumn("segment", F.lit(0))
    features = campaigns.select(
        array_to_vector(F.array(*SHARE_CONDITIONS)).alias("features")
    )
    model = KMeans(k=n_segments, seed=1, maxIter=MAX_ITERATIONS, tol=1e-3).fit(features)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} passes")
    distances = [
        " + ".join(
            f"power({name} - {share!r}D, 2)"
            for name, share in zip(SHARE_CONDITIONS, centroid)
        )
        for centroid in sorted(centroid.tolist() for centroid in model.clusterCenters())
    ]
    return campaigns.selectExpr(
        "*", f"array({', '.join(distances)}) AS distances"
    ).selectExpr(
        *campaigns.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )
