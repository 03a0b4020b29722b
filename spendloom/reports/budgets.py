"""Budget tracking and spend concentration reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import as_decimal, sum_cents
from spendloom.functions.dates import month_start
from spendloom.operators.ranking import add_global_rank
from spendloom.plans.marts import drop_null_keys


def get_campaign_plans(campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign with its maximum budget, earliest start and latest end.

    Joining this instead of the sheet prevents duplicate metadata rows from inflating spend.
    """
    return (
        campaigns.where("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            F.expr("max(budget_usd) AS budget_usd"),
            F.expr("min(campaign_start_date) AS flight_start"),
            F.expr("max(campaign_end_date) AS flight_end"),
        )
    )


def compute_cumulative_spend(fact: DataFrame) -> DataFrame:
    """Compute daily and cumulative spend for each campaign-day in ``fact``, treating nulls as 0."""
    running_window = Window.partitionBy("campaign_id").orderBy("date_day")
    return (
        drop_null_keys(fact)
        .groupBy("date_day", "campaign_id")
        .agg(sum_cents("zeroifnull(spend_usd)").alias("cents"))
        .withColumn("cents_so_far", F.sum("cents").over(running_window))
        .selectExpr(
            "campaign_id",
            "date_day",
            "cents / 100 AS spend_usd",
            "cents_so_far / 100 AS cumulative_spend_usd",
        )
    )


def compute_pacing(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare each day's cumulative spend with the budget spread evenly over the flight.

    Only includes campaigns with a positive budget and a flight that ends on or after its start.
    """
    plans = get_campaign_plans(campaigns).where(
        "budget_usd > 0 AND flight_start <= flight_end"
    )
    elapsed = "(datediff(date_day, flight_start) + 1) / (datediff(flight_end, flight_start) + 1)"
    return (
        compute_cumulative_spend(fact)
        .join(plans, "campaign_id")
        .selectExpr(
            "*", f"budget_usd * least(1, greatest(0, {elapsed})) AS planned_spend_usd"
        )
        .selectExpr(
            "campaign_id",
            "date_day",
            "spend_usd",
            "cumulative_spend_usd",
            "planned_spend_usd",
            "try_divide(cumulative_spend_usd, planned_spend_usd) AS pace",
            "cumulative_spend_usd > budget_usd AS over_budget",
        )
    )


def infer_reporting_date(fact: DataFrame, max_gap_days: int = 7) -> date | None:
    """Infer the fact table's latest reporting date, ignoring outlier dates.

    A gap of more than ``max_gap_days`` between dates starts a new period. Returns the last date of
    the period with the most rows.
    """
    periods: list[tuple[int, date]] = []
    for day, row_count in sorted(
        drop_null_keys(fact).groupBy("date_day").count().collect()
    ):
        same_period = periods and (day - periods[-1][1]).days <= max_gap_days
        periods.append((row_count + (periods.pop()[0] if same_period else 0), day))
    return max(periods)[1] if periods else None


def project_runway(
    fact: DataFrame, campaigns: DataFrame, as_of_date: date | None, burn_days: int = 7
) -> DataFrame:
    """Project budget runway from the burn rate over the ``burn_days`` ending on ``as_of_date``.

    Only includes budgeted campaigns in flight on that date. ``status`` is 'exhausted' if spend is
    already over budget, 'runs_out' if it is projected to be within the flight, otherwise 'lasts'.
    ``runs_out_on`` is the first actual or projected day over budget.
    """
    as_of = F.lit(as_of_date).cast("date")
    active_campaigns = (
        get_campaign_plans(campaigns)
        .withColumn("as_of", as_of)
        .where("budget_usd > 0 AND as_of BETWEEN flight_start AND flight_end")
    )
    daily_spend = compute_cumulative_spend(fact.where(F.col("date_day") <= as_of))
    scaled_balance = (as_decimal("budget_usd") * 100 - F.col("cents")) * burn_days
    return (
        active_campaigns.join(daily_spend, "campaign_id", "left")
        .groupBy(*active_campaigns.columns)
        .agg(
            sum_cents("spend_usd").alias("cents"),
            sum_cents("spend_usd", f"datediff(as_of, date_day) < {burn_days}").alias(
                "recent"
            ),
            F.expr(
                "min(date_day) FILTER (WHERE cumulative_spend_usd > budget_usd) AS crossed_on"
            ),
        )
        .withColumns(
            {"cents": F.zeroifnull("cents"), "recent": F.expr("greatest(recent, 0)")}
        )
        .withColumns(
            {"room": scaled_balance, "days_left": F.datediff("flight_end", "as_of")}
        )
        .selectExpr("*", "room DIV nullif(recent, 0) AS days_covered")
        .selectExpr(
            "campaign_id",
            "as_of",
            "flight_end",
            "budget_usd",
            "cents / 100 AS spend_usd",
            f"recent / {100 * burn_days} AS daily_burn_usd",
            f"(cents + days_left * recent / {burn_days}) / 100 AS projected_spend_usd",
            """CASE WHEN room < 0 THEN 'exhausted' WHEN days_covered < days_left THEN 'runs_out'
                    ELSE 'lasts' END AS status""",
            """CASE WHEN room < 0 THEN crossed_on
                    WHEN days_covered < days_left THEN as_of + int(days_covered + 1)
               END AS runs_out_on""",
        )
    )


def compare_budget_bases(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Check whether each budget is exceeded as a lifetime, per-platform or monthly limit."""
    spend = "zeroifnull(spend_usd)"
    spend_by_basis = (
        drop_null_keys(fact)
        .groupBy("campaign_id", month_start())
        .agg(
            sum_cents(spend).alias("cents"),
            sum_cents(spend, "platform = 'meta'").alias("meta_cents"),
            sum_cents(spend, "platform = 'google'").alias("google_cents"),
        )
        .groupBy("campaign_id")
        .agg(
            F.expr("sum(cents) / 100 AS lifetime_spend_usd"),
            F.expr(
                "greatest(sum(meta_cents), sum(google_cents)) / 100 AS top_platform_spend_usd"
            ),
            F.expr("max(cents) / 100 AS top_month_spend_usd"),
        )
    )
    return (
        get_campaign_plans(campaigns)
        .where("budget_usd IS NOT NULL")
        .select("campaign_id", "budget_usd")
        .join(spend_by_basis, "campaign_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "lifetime_spend_usd > budget_usd AS over_lifetime",
            "top_platform_spend_usd > budget_usd AS over_per_platform",
            "top_month_spend_usd > budget_usd AS over_monthly",
        )
    )


def compute_spend_concentration(
    fact: DataFrame, tier_a_pct: int = 80, tier_b_pct: int = 95
) -> DataFrame:
    """Rank campaigns with positive lifetime spend, adding cumulative share and ABC tier.

    A campaign gets the first tier whose threshold exceeds the share of higher-ranked campaigns.
    """
    lifetime = (
        fact.where("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(sum_cents("spend_usd").alias("cents"))
        .where("cents > 0")
    )
    ranked = add_global_rank(
        lifetime, [F.desc("cents"), "campaign_id"], "spend_rank", amount="cents"
    )
    return ranked.selectExpr(
        "campaign_id",
        "cents / 100 AS spend_usd",
        "spend_rank",
        "running_cents / total_cents AS cumulative_share",
        f"""CASE WHEN 100BD * (running_cents - cents) < {tier_a_pct}BD * total_cents THEN 'A'
                 WHEN 100BD * (running_cents - cents) < {tier_b_pct}BD * total_cents THEN 'B'
                 ELSE 'C' END AS tier""",
    )
