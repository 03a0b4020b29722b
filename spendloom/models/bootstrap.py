"""Bootstrap confidence intervals for monthly cost per acquisition (CPA)."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, sum_dollars
from spendloom.functions.dates import month_start
from spendloom.functions.measures import sum_measures
from spendloom.plans.marts import drop_null_keys
from spendloom.session import get_shuffle_partitions

_GROUP_KEYS = ("platform", "month_start")
_HASH_RANGE = 2**32


def _poisson_variate_sql(uniform: str) -> str:
    """Return SQL mapping a uniform integer in ``[0, _HASH_RANGE)`` to a Poisson(1) variate."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(10))
    branches = (
        f"WHEN {uniform} < {int(p * _HASH_RANGE)} THEN {n}" for n, p in enumerate(cdf)
    )
    return f"CASE {' '.join(branches)} ELSE 10 END"


def bootstrap_cpa_intervals(
    fact: DataFrame, resamples: int = 600, min_converting: int = 30
) -> DataFrame:
    """Compute monthly CPA per platform with a 95% bootstrap interval over campaigns.

    Uses the Poisson bootstrap: each campaign gets a Poisson(1) weight in each resample, so tasks
    need no coordination and shuffle only their partial sums per resample. Draws are hash-based,
    which makes the result deterministic. The interval is null if fewer than ``min_converting``
    campaigns have conversions.
    """
    campaign_months = (
        drop_null_keys(fact)
        .fillna(0, ["spend_usd", "conversions"])
        .groupBy("platform", month_start(), "campaign_id")
        .agg(*sum_measures("spend_usd", "conversions"))
    )
    cpa = F.try_divide(
        sum_dollars("times * spend_usd"), sum_amounts("times * conversions")
    )
    # Repartition explicitly because the data is small but resampling is CPU-intensive. Resample 0
    # weights every row by 1, which gives the point estimate in the same pass.
    resampled = (
        campaign_months.repartition(
            get_shuffle_partitions(fact.sparkSession), "campaign_id"
        )
        .selectExpr("*", f"explode(sequence(0, {resamples})) AS resample")
        .selectExpr(
            "*", f"pmod(xxhash64(campaign_id, resample), {_HASH_RANGE}) AS draw"
        )
        .selectExpr(
            "*", f"if(resample = 0, 1, {_poisson_variate_sql('draw')}) AS times"
        )
        .groupBy(*_GROUP_KEYS, "resample")
        .agg(
            F.expr("count(*) AS campaigns"),
            F.expr("count_if(conversions > 0) AS converting"),
            cpa.alias("cpa"),
        )
    )
    bounds_sql = "percentile(cpa, array(0.025, 0.975)) FILTER (WHERE resample > 0)"
    return (
        resampled.groupBy(*_GROUP_KEYS, "campaigns")
        .agg(
            F.expr("min_by(cpa, resample) AS cpa_usd"),
            F.expr(
                f"if(max(converting) >= {min_converting}, {bounds_sql}, NULL) AS bounds"
            ),
        )
        .selectExpr(
            "* EXCEPT (bounds)", "bounds[0] AS cpa_low", "bounds[1] AS cpa_high"
        )
    )
