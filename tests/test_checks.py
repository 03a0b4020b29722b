"""Test that each data quality check detects its own violations and the gates report them."""

import pytest

from spendloom.plans.star import Star
from spendloom.quality import checks, volumes
from spendloom.sources.seeds import build_default_seeds, validate_seed
from tests.support import day, create_df, create_raw_dfs

FACT_SCHEMA = """
ad_performance_sk STRING, date_day DATE, platform STRING, campaign_id LONG, spend_usd DOUBLE
"""


def violations(spark, fact_rows=(), listed=(), google_rows=()) -> dict[str, int]:
    """Add the given rows to valid marts and return the violation count for each failed check."""
    fact_df = create_df(
        spark, FACT_SCHEMA, [("k", day(0), "meta", 1, None), *fact_rows]
    )
    dimension_df = create_df(spark, "campaign_id LONG", zip([1, *listed]))
    star = Star({"fct_ad_performance_daily": fact_df, "dim_campaign": dimension_df})
    star.google = create_df(
        spark, "date_day DATE, campaign_id LONG", [(None, 1), *google_rows]
    )
    results = checks.build_check_report(star).collect()
    assert [result.check_no for result in results] == [1, 2, 3, 4, 5, 6]
    failed = {
        result.check_name: result.violations for result in results if not result.passed
    }
    assert {result.all_passed for result in results} == {not failed}
    return failed


@pytest.mark.parametrize(
    ("damage", "expected"),
    [
        ({}, {}),
        ({"fact_rows": [("j", day(0), "meta", 1, 0.0)]}, {"fact_grain": 1}),
        ({"fact_rows": [("k", day(1), "meta", 1, 0.0)]}, {"surrogate_key": 1}),
        ({"fact_rows": [(None, None, "meta", 1, 0.0)]}, {"surrogate_key": 2}),
        ({"listed": [1, 1, None]}, {"dimension_key": 3}),
        ({"fact_rows": [("j", day(0), "meta", 2, 0.0)]}, {"fact_in_dimension": 1}),
        ({"google_rows": [(None, 1), (None, 1)]}, {"google_dedup": 1}),
        ({"fact_rows": [("j", day(1), "meta", 1, -0.01)]}, {"negative_spend": 1}),
        (
            {"fact_rows": [("j", day(0), "meta", None, 0.0)], "listed": [None]},
            {"dimension_key": 1, "fact_in_dimension": 1},
        ),
    ],
)
def test_checks_count_their_own_violations(spark, damage, expected):
    assert violations(spark, **damage) == expected


def test_quality_gate_reports_all_failed_checks(spark):
    orphan_credit = {"report_date": day(0), "campaign_id": 1, "spend_usd": -1.0}
    report = checks.build_check_report(
        Star(create_raw_dfs(spark, meta_ads_daily=[orphan_credit]))
    )
    with pytest.raises(checks.QualityError) as exc_info:
        checks.enforce_checks(report.collect())
    assert exc_info.value.failed == ["fact_in_dimension", "negative_spend"]


@pytest.mark.parametrize(
    ("last_count", "status"), [(1, "low"), (2, None), (6, None), (7, "high")]
)
def test_volume_gate_checks_latest_day(spark, last_count, status):
    counts = [*[4] * 7, last_count]
    rows = [
        {"report_date": day(n)} for n, count in enumerate(counts) for _ in range(count)
    ]
    anomalies = volumes.row_count_anomalies(create_raw_dfs(spark, store_visits=rows))
    if status:
        with pytest.raises(
            checks.QualityError, match=f"store_visits is {status} on {day(7)}"
        ):
            volumes.enforce_latest_volumes(anomalies)
    else:
        volumes.enforce_latest_volumes(anomalies)


def test_seed_with_duplicate_keys_is_rejected(spark):
    for name, seed_df in build_default_seeds(spark).items():
        validate_seed(name, seed_df)
        with pytest.raises(ValueError, match=name):
            validate_seed(name, seed_df.union(seed_df.limit(1)))
