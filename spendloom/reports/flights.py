"""Actual spend versus planned flights. A null start or end date is treated as unbounded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_dollars
from spendloom.functions.measures import sum_measures
from spendloom.operators.timelines import merge_intervals
from spendloom.plans.marts import drop_null_keys

_FLIGHT_START_SQL = "nvl(campaign_start_date, DATE '0001-01-01')"
_FLIGHT_END_SQL = "nvl(campaign_end_date, DATE '9999-12-31')"
_IN_FLIGHT_SQL = (
    "exists(flights, flight -> date_day BETWEEN flight.first_day AND flight.last_day)"
)


def _get_flight_intervals(campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign and start date, with the latest end date."""
    return (
        campaigns.where("campaign_id IS NOT NULL")
        .groupBy("campaign_id", F.expr(f"{_FLIGHT_START_SQL} AS first_day"))
        .agg(F.expr(f"max({_FLIGHT_END_SQL}) AS last_day"))
    )


def get_planned_flights(campaigns: DataFrame) -> DataFrame:
    """Merge each campaign's flights into disjoint intervals from ``first_day`` to ``last_day``."""
    intervals = _get_flight_intervals(campaigns).where("first_day <= last_day")
    return merge_intervals(intervals, ["campaign_id"], "first_day", "last_day")


def _with_in_flight(campaign_days: DataFrame, flights: DataFrame) -> DataFrame:
    # Disjoint intervals cannot outnumber calendar days, so one array per campaign is safe.
    schedules = flights.groupBy("campaign_id").agg(
        F.expr("collect_list(struct(first_day, last_day)) AS flights")
    )
    return campaign_days.join(schedules, "campaign_id", "left").selectExpr(
        *campaign_days.columns, f"{_IN_FLIGHT_SQL} IS TRUE AS in_flight"
    )


def _daily_positive_spend(fact: DataFrame) -> DataFrame:
    """Sum positive spend per campaign and day. The sum is null if no row has positive spend."""
    return fact.groupBy("date_day", "campaign_id").agg(
        sum_dollars("spend_usd", "spend_usd > 0").alias("spend_usd")
    )


def out_of_flight_spend(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Find known campaigns' unscheduled spend: 'early' before their first start, else 'late'."""
    daily_spend = _daily_positive_spend(drop_null_keys(fact)).where(
        "spend_usd IS NOT NULL"
    )
    starts = campaigns.groupBy("campaign_id").agg(
        F.expr(f"min({_FLIGHT_START_SQL}) AS earliest_start")
    )
    return (
        _with_in_flight(daily_spend, get_planned_flights(campaigns))
        .where("NOT in_flight")
        .join(starts, "campaign_id")
        .groupBy(
            "campaign_id",
            F.expr("if(date_day < earliest_start, 'early', 'late') AS side"),
        )
        .agg(
            F.expr("count(*) AS days"),
            F.expr("min(date_day) AS first_day"),
            F.expr("max(date_day) AS last_day"),
            *sum_measures("spend_usd"),
        )
    )


def count_dark_campaigns(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count scheduled, spending, dark (scheduled but not spending) and unscheduled (spending but
    not scheduled) campaigns for each date in the fact table.

    The scheduled count is a running sum of flight starts (+1) and ends (-1), which avoids
    exploding flights into one row per day.
    """
    flights = get_planned_flights(campaigns)
    has_spend = "campaign_id IS NOT NULL AND spend_usd IS NOT NULL"
    activity = _with_in_flight(
        _daily_positive_spend(fact.where("date_day IS NOT NULL")), flights
    ).selectExpr(
        "date_day",
        f"int({has_spend}) AS spending",
        f"int({has_spend} AND in_flight) AS on_plan",
    )
    schedule_deltas = flights.selectExpr(
        "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (date_day, change)"
    )
    daily_counts = (
        activity.unionByName(schedule_deltas, allowMissingColumns=True)
        .groupBy("date_day")
        .agg(*(F.sum(name).alias(name) for name in ("spending", "on_plan", "change")))
    )
    # The unpartitioned window is safe because its input has only one row per date.
    scheduled = F.zeroifnull(F.sum("change").over(Window.orderBy("date_day")))
    return (
        daily_counts.withColumn("scheduled", scheduled)
        .where("spending IS NOT NULL")
        .selectExpr(
            "date_day",
            "scheduled",
            "spending",
            "scheduled - on_plan AS dark",
            "spending - on_plan AS unscheduled",
        )
    )
