"""Reallocate each platform's spend across its campaigns to maximise conversions.

Conversions are assumed to grow with the square root of spend. At the optimum, each campaign's
spend is multiplied by ``level * (conversions / spend)^2``, clipped to its bounds, where ``level``
is the per-platform scalar that preserves total spend. It is solved by Newton's method with one
aggregation per iteration, so campaigns are never sorted or collected to the driver.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_cents
from spendloom.functions.measures import sum_measures
from spendloom.storage.scratch import checkpoint

_TOLERANCE = 1e-12


@dataclass
class _LevelSearch:
    """Root-finding state for one platform: the current level and a bracket around the solution."""

    level: float
    too_low: float
    too_high: float

    def advance(self, unclipped_spend: float, remaining_budget: float) -> bool:
        """Take a Newton step, falling back to geometric bisection if it leaves the bracket.

        ``unclipped_spend`` is the proposed spend of campaigns within their bounds, and
        ``remaining_budget`` is the platform total minus the spend of clipped campaigns.

        Returns whether the search had already converged.
        """
        is_bracket_closed = math.isclose(
            self.too_low, self.too_high, rel_tol=_TOLERANCE
        )
        if is_bracket_closed or math.isclose(
            unclipped_spend, remaining_budget, rel_tol=_TOLERANCE
        ):
            return True
        if unclipped_spend < remaining_budget:
            self.too_low = self.level
        else:
            self.too_high = self.level
        newton_level = (
            self.level * remaining_budget / unclipped_spend if unclipped_spend else 0
        )
        is_in_bracket = self.too_low < newton_level < self.too_high
        self.level = (
            newton_level if is_in_bracket else math.sqrt(self.too_low * self.too_high)
        )
        return False


def reallocate_spend(
    fact: DataFrame, min_factor: float = 0.5, max_factor: float = 2.0
) -> DataFrame:
    """Return the optimal spend and expected conversions for each campaign.

    Only campaigns with positive spend and conversions are included. Proposed spend stays between
    ``min_factor`` and ``max_factor`` times current spend, and each platform's total is preserved.
    """
    if not 0 < min_factor <= 1 <= max_factor:
        raise ValueError(
            "the limits must be positive and allow a campaign to keep its spend"
        )
    campaigns = checkpoint(
        fact.where("campaign_id IS NOT NULL")
        .groupBy("platform", "campaign_id")
        .agg(*sum_measures("spend_usd", "conversions"))
        .where("spend_usd > 0 AND conversions > 0")
        .selectExpr("*", "power(conversions / spend_usd, 2) AS merit")
    )
    clipped_factor = f"least({max_factor}D, greatest({min_factor}D, wanted))"
    return _with_spend_factors(
        campaigns, _solve_levels(campaigns, min_factor, max_factor)
    ).selectExpr(
        "* EXCEPT (merit, wanted)",
        f"spend_usd * {clipped_factor} AS proposed_spend_usd",
        f"conversions * sqrt({clipped_factor}) AS expected_conversions",
    )


def _with_spend_factors(
    campaigns: DataFrame, searches: Mapping[str, _LevelSearch]
) -> DataFrame:
    """Add a ``wanted`` column holding each campaign's spend multiplier before clipping."""
    level = F.lit(None).cast("double")
    for platform, search in searches.items():
        level = F.when(F.col("platform") == platform, search.level).otherwise(level)
    return campaigns.withColumn("wanted", level * F.col("merit"))


def _solve_levels(
    campaigns: DataFrame, min_factor: float, max_factor: float
) -> dict[str, _LevelSearch]:
    initial_states = campaigns.groupBy("platform").agg(
        F.expr("sum(spend_usd) / sum(spend_usd * merit)"),
        F.expr(f"{min_factor}D / max(merit)"),
        F.expr(f"{max_factor}D / min(merit)"),
    )
    searches = {
        platform: _LevelSearch(*state) for platform, *state in initial_states.collect()
    }
    is_unclipped = f"wanted BETWEEN {min_factor}D AND {max_factor}D"
    agg_exprs = (
        F.expr(f"sum(if({is_unclipped}, 100 * spend_usd * wanted, 0))"),
        sum_cents("spend_usd")
        - min_factor * sum_cents(f"if(wanted < {min_factor}D, spend_usd, 0)")
        - max_factor * sum_cents(f"if(wanted > {max_factor}D, spend_usd, 0)"),
    )
    while True:
        platform_totals = (
            _with_spend_factors(campaigns, searches)
            .groupBy("platform")
            .agg(*agg_exprs)
            .collect()
        )
        converged = [
            searches[platform].advance(*totals) for platform, *totals in platform_totals
        ]
        if all(converged):
            return searches
