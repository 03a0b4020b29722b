"""Test that sketch estimates match exact results within their documented error bounds."""

import math

import pytest

from spendloom.reports import queries
from tests.support import day, query_reference_rows, write_raw_tables

EXACT_ACTIVE_ADS_SQL = """
SELECT lower(placement), period,
       if(period != 'all', date_trunc(replace(period, 'all', 'day'), date_day)::DATE, NULL),
       count(DISTINCT ad_id)
FROM stg_meta_ads, unnest(['day', 'week', 'month', 'all']) AS periods(period)
WHERE date_day IS NOT NULL AND ad_id IS NOT NULL AND impressions > 0
GROUP BY ALL
"""

SORTED_CLICK_COSTS_SQL = """
SELECT date_trunc('month', date_day)::DATE, lower(placement), list_sort(list(spend_usd / clicks))
FROM stg_meta_ads
WHERE date_day IS NOT NULL AND clicks > 0 AND spend_local > 0
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a dataset with enough ads in one placement to force sketches into estimation mode."""
    metrics = {"impressions": 1, "clicks": 3}
    rows = (
        {
            **metrics,
            "report_date": day(n % 9),
            "ad_id": str(n % 70_001),
            "spend_usd": n * n % 9973,
        }
        for n in range(150_000)
    )
    return write_raw_tables(tmp_path_factory.mktemp("crowded"), meta_ads_daily=rows)


@pytest.fixture(params=["odd", "empty", "sample", "crowded"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_ad_estimates_are_within_five_percent(spark, folder):
    expected = {
        row[:3]: row[3]
        for row in query_reference_rows(folder, "stg_meta_ads", EXACT_ACTIVE_ADS_SQL)
    }
    actual = {
        row[:3]: row.active_ads
        for row in queries.approx_active_ads(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    cpcs_by_group = {
        row[:2]: row[2]
        for row in query_reference_rows(folder, "stg_meta_ads", SORTED_CLICK_COSTS_SQL)
    }
    actual = queries.approx_cpc_percentiles(spark, folder).collect()
    assert len(actual) == len(cpcs_by_group)
    for month, placement, count, *estimates in actual:
        sorted_cpcs = cpcs_by_group[month, placement]
        assert count == len(sorted_cpcs)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert sorted_cpcs[min_rank - 1] <= estimate <= sorted_cpcs[max_rank - 1]
