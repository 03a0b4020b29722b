"""The six standard data quality checks on the marts, and the quality gate that enforces them."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spendloom.operators.duplicates import find_duplicate_keys
from spendloom.plans.marts import FACT_GRAIN, FACT_KEY
from spendloom.plans.star import Star

ROWS_PER_TASK = 500_000


class QualityError(Exception):
    """Raised when data fails a quality gate. ``failed`` lists the failed checks."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"data quality checks failed: {', '.join(failed)}")
        self.failed = list(failed)


@dataclass(frozen=True)
class Check:
    """A data quality check. ``violations`` is a SQL aggregate that counts failures in ``rows``.

    Checks that share the same ``rows`` function are evaluated in a single pass.
    """

    number: int
    name: str
    rows: Callable[[Star], DataFrame]
    violations: str


def _aggregate_fact_groups(star: Star, by_key: bool) -> DataFrame:
    """Group the fact by its grain and, if ``by_key`` is set, by surrogate key in the same pass.

    Surrogate key groups contribute only ``bad_keys``, with no campaign ID, row count or credits.
    A null key is counted in its grain group's ``bad_keys`` as two violations: one for being null
    and one for not uniquely identifying its row.

    Almost every group is a single row, so map-side aggregation would only waste memory. The rows
    are repartitioned first, with a partition count that scales with the size of the fact.
    """
    fact = star.ad_days
    parallelism = fact.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(star.most_fact_rows() / ROWS_PER_TASK))
    grouping_flag_expr = (
        f"explode(if({FACT_KEY} IS NULL, array(true), array(true, false)))"
    )
    return (
        fact.withColumn("is_cell", F.expr(grouping_flag_expr if by_key else "true"))
        .selectExpr(
            *(f"if(is_cell, {name}, NULL) AS {name}" for name in FACT_GRAIN),
            f"if(is_cell, NULL, {FACT_KEY}) AS key",
            "is_cell AND spend_usd < 0 AS is_credit",
            f"{FACT_KEY} IS NULL AS lacks_key",
        )
        .repartition(num_partitions, "campaign_id", *(["key"] if by_key else []))
        .groupBy(*FACT_GRAIN, "key")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("count_if(is_credit) AS credits"),
            F.expr("count_if(lacks_key) AS null_keys"),
        )
        .selectExpr(
            "campaign_id",
            "if(key IS NULL, members, 0) AS fact_rows",
            "credits",
            "if(key IS NULL, 2 * null_keys, members - 1) AS bad_keys",
        )
    )


def _campaign_stats(star: Star, by_key: bool = True) -> DataFrame:
    """Compute fact statistics and the dimension row count for each campaign ID, including null."""
    dimension_ids = star.listings.selectExpr("campaign_id", "true AS listed")
    return (
        _aggregate_fact_groups(star, by_key)
        .unionByName(dimension_ids, allowMissingColumns=True)
        .groupBy("campaign_id")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("count_if(fact_rows > 1) AS repeated_cells"),
            F.expr("sum(credits) AS credits"),
            F.expr("sum(bad_keys) AS bad_keys"),
            F.expr("count(listed) AS listings"),
        )
        .selectExpr("*", "campaign_id IS NOT NULL AND listings > 0 AS is_known")
    )


_campaign_stats_without_keys = partial(_campaign_stats, by_key=False)


def _find_duplicate_google_days(star: Star) -> DataFrame:
    return find_duplicate_keys(star.google, ["date_day", "campaign_id"])


FACT_GRAIN_CHECK = Check(1, "fact_grain", _campaign_stats, "sum(repeated_cells)")
FACT_IN_DIMENSION_CHECK = Check(
    4, "fact_in_dimension", _campaign_stats, "sum(if(is_known, 0, fact_rows))"
)

ALL_CHECKS = (
    FACT_GRAIN_CHECK,
    Check(2, "surrogate_key", _campaign_stats, "sum(bad_keys)"),
    Check(3, "dimension_key", _campaign_stats, "sum(listings) - count_if(is_known)"),
    FACT_IN_DIMENSION_CHECK,
    Check(5, "google_dedup", _find_duplicate_google_days, "count(*)"),
    Check(6, "negative_spend", _campaign_stats, "sum(credits)"),
)

# Default checks for daily runs. Credits (negative spend) and duplicate dimension keys do not block.
STRUCTURAL_CHECKS = tuple(
    replace(check, rows=_campaign_stats_without_keys)
    for check in (FACT_GRAIN_CHECK, FACT_IN_DIMENSION_CHECK)
)


def build_check_report(star: Star, checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Return one row per check with its exact violation count. All checks run even if some fail."""

    def evaluate_checks(source_fn: Callable[[Star], DataFrame]) -> DataFrame:
        result_exprs = (
            f"struct({check.number} AS check_no, '{check.name}' AS check_name,"
            f" zeroifnull({check.violations}) AS violations)"
            for check in checks
            if check.rows is source_fn
        )
        result_df = source_fn(star).selectExpr(
            f"array({', '.join(result_exprs)}) AS results"
        )
        return result_df.selectExpr("inline(results)")

    result_dfs = map(evaluate_checks, dict.fromkeys(check.rows for check in checks))
    return (
        reduce(DataFrame.unionByName, result_dfs)
        .selectExpr("*", "violations = 0 AS passed")
        .agg(
            F.expr("collect_list(struct(*)) AS results"),
            F.expr("every(passed) AS all_passed"),
        )
        .selectExpr("inline(sort_array(results))", "all_passed")
    )


def enforce_checks(results: Iterable[Row]) -> None:
    """Raise :class:`QualityError` listing the failed checks in a report, if there are any."""
    failed = [result.check_name for result in results if not result.passed]
    if failed:
        raise QualityError(failed)
