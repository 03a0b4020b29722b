"""Forecast each market's store visits from its recent level and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.literals import array_literal_sql
from spendloom.models.observations import aggregate_market_days
from spendloom.storage.scratch import checkpoint

# Half-life of the exponential decay weights used to estimate a market's level.
HALF_LIFE_DAYS = 42
# Prior strength of the seasonality pooled across markets, in pseudo-observations per weekday.
SEASONALITY_PRIOR_DAYS = 12


def forecast_visits(
    visits: DataFrame, horizon: int = 14, min_history: int = 28
) -> DataFrame:
    """Return forecast and actual visits for the last ``horizon`` days, trained on earlier days only.

    ``baseline_visits`` is the market's unweighted historical mean, used as a naive benchmark.
    """
    market_days = checkpoint(aggregate_market_days(visits))
    first_test_day = market_days.select(
        F.date_sub(F.max("date_day"), horizon - 1)
    ).first()[0]
    start = F.lit(first_test_day).cast("date")
    history = market_days.where(F.col("date_day") < start).withColumns(
        {"weekday": F.weekday("date_day"), "age": F.datediff(start, "date_day")}
    )
    seasonality = _pooled_seasonality_sql(history)
    # The floor prevents all weights from underflowing to 0 for a long-inactive market.
    weight = f"greatest(power(0.5, age / {HALF_LIFE_DAYS}), 1e-30)"
    weekday_conditions = [f"weekday = {day}" for day in range(7)]
    markets = history.groupBy("dma_code").agg(
        F.expr("count(*) AS days"),
        F.expr("avg(visits) AS baseline_visits"),
        F.expr(f"try_divide(sum(visits), sum({seasonality}[weekday])) AS usual_level"),
        F.expr(
            f"try_divide(sum({weight} * visits), sum({weight} * {seasonality}[weekday])) AS level"
        ),
        F.array(
            *(F.expr(f"sum(if({cond}, visits, 0))") for cond in weekday_conditions)
        ).alias("sums"),
        F.array(*(F.expr(f"count_if({cond})") for cond in weekday_conditions)).alias(
            "counts"
        ),
    )
    market_seasonality = (
        f"(try_divide(sums[weekday], usual_level) + {SEASONALITY_PRIOR_DAYS} * {seasonality}[weekday])"
        f" / (counts[weekday] + {SEASONALITY_PRIOR_DAYS})"
    )
    return (
        markets.where(f"days >= {min_history}")
        .withColumn(
            "date_day", F.explode(F.sequence(start, F.date_add(start, horizon - 1)))
        )
        .withColumn("weekday", F.weekday("date_day"))
        .join(
            market_days.where(F.col("date_day") >= start),
            ["dma_code", "date_day"],
            "left",
        )
        .selectExpr(
            "dma_code",
            "date_day",
            "visits AS actual_visits",
            "baseline_visits",
            f"greatest(0, level * {market_seasonality}) AS forecast_visits",
        )
    )


def _pooled_seasonality_sql(history: DataFrame) -> str:
    """Return a SQL array of day-of-week seasonal indices, pooled across markets.

    Each index is that weekday's mean visits divided by the average of the weekday means.
    """
    means = dict(history.groupBy("weekday").avg("visits").collect())
    overall = sum(means.values()) / len(means) if means else 0
    seasonality = [
        means.get(day, overall) / overall if overall > 0 else 1.0 for day in range(7)
    ]
    return array_literal_sql(seasonality)
