"""Test the cleaning rules and the four business queries against hand-calculated results."""

from datetime import date, datetime

import pytest
from pyspark.errors import ArithmeticException

from spendloom.functions.dates import to_utc_date
from spendloom.plans import answers
from spendloom.plans.star import Star
from spendloom.sources.seeds import build_default_seeds
from tests.support import (
    make_ad_row,
    assert_same_rows,
    day,
    create_df,
    create_raw_dfs,
    to_tuples,
)


def make_star(spark, **rows_by_table) -> Star:
    return Star(
        {**create_raw_dfs(spark, **rows_by_table), **build_default_seeds(spark)}
    )


def make_week_of_ad_rows(campaign_id: int, week: int, daily_spend: float) -> list[dict]:
    return [
        make_ad_row(campaign_id, 7 * week + weekday, spend_usd=daily_spend)
        for weekday in range(7)
    ]


def test_fx_rate_applies_to_spend_but_not_conversion_value(spark):
    currencies = [None, "cad", "GBP", "GBP ", "EUR"]
    rows = [
        make_ad_row(1, currency=currency, spend_usd=1.5, conversion_value_usd=9.0)
        for currency in currencies
    ]
    staged_df = make_star(spark, meta_ads_daily=rows).meta
    actual_df = staged_df.select(
        "reported_currency", "spend_usd", "conversion_value_usd", "conversions"
    )
    expected_spend = {"USD": 1.5, "CAD": 1.1, "GBP": 1.91, "GBP ": 1.5, "EUR": 1.5}
    assert_same_rows(actual_df, [(*item, 9.0, 0.0) for item in expected_spend.items()])


def test_uppercasing_follows_unicode_rules(spark):
    staged_df = make_star(
        spark, meta_ads_daily=[make_ad_row(1, objective="straße i")]
    ).meta
    assert staged_df.first().objective == "STRASSE I"


def test_dropped_duplicates_do_not_affect_spend_or_campaign_name(spark):
    duplicates = [
        make_ad_row(
            1, 1, impressions=5, cost_micros=5_000_000, campaign_name="cheaper"
        ),
        make_ad_row(1, 1, impressions=5, cost_micros=7_675_000, campaign_name="best"),
        make_ad_row(
            1, 1, cost_micros=9_000_000, conversions=3.0, campaign_name="unmeasured"
        ),
    ]
    star = make_star(
        spark,
        google_ads_daily=duplicates,
        meta_ads_daily=[
            make_ad_row(1, 0, campaign_name="older"),
            make_ad_row(1, 1, campaign_name="also"),
        ],
        campaign_metadata=[{"campaign_id": 1}],
    )
    assert to_tuples(star.google.select("spend_usd", "conversions")) == [(7.68, None)]
    assert star.dimension.first().campaign_name == "best"


def test_sum_raises_on_bigint_overflow(spark):
    star = make_star(
        spark,
        meta_ads_daily=[make_ad_row(1, clicks=2**63 - 1), make_ad_row(1, clicks=1)],
    )
    with pytest.raises(ArithmeticException):
        star.ad_fact.collect()


def test_blended_cpa_is_ratio_of_sums(spark):
    star = make_star(
        spark,
        meta_ads_daily=[
            make_ad_row(1, spend_usd=10.0, conversions=1.0),
            make_ad_row(2, spend_usd=5.0),
        ],
        google_ads_daily=[make_ad_row(1, cost_micros=10**7, conversions=2.0)],
        campaign_metadata=[{"campaign_id": 1, "brand": "Alder"}],
    )
    month = date(2025, 1, 1)
    expected = [(None, month, 5.0, 0.0, None), ("Alder", month, 20.0, 3.0, 6.67)]
    assert to_tuples(star.blended_cpa()) == expected


def test_partial_week_counts_toward_recent_limit_unless_whole_weeks_is_set(spark):
    rows = [
        *make_week_of_ad_rows(1, 0, 10),
        *make_week_of_ad_rows(1, 1, 15),
        *(make_ad_row(n, 14) for n in range(7)),
    ]
    weekly_df = answers.aggregate_campaign_weeks(
        make_star(spark, meta_ads_daily=rows).ad_rows
    )
    assert answers.compute_spend_growth(weekly_df, recent=1).isEmpty()
    actual_df = answers.compute_spend_growth(weekly_df, recent=1, whole_weeks=True)
    assert to_tuples(actual_df) == [(1, day(7), 70.0, 105.0, 50.0)]


def test_growth_spans_missing_weeks_unless_adjacent_only_is_set(spark):
    rows = [*make_week_of_ad_rows(1, 0, 10), *make_week_of_ad_rows(1, 2, 5)]
    weekly_df = answers.aggregate_campaign_weeks(
        make_star(spark, meta_ads_daily=rows).ad_rows
    )
    assert to_tuples(answers.compute_spend_growth(weekly_df)) == [
        (1, day(14), 70.0, 35.0, -50.0)
    ]
    assert answers.compute_spend_growth(weekly_df, adjacent_only=True).isEmpty()


def test_every_region_includes_national_spend_and_excludes_unmapped_dmas(spark):
    visits_by_dma = {501: 40, 803: 0, 999: 1000}
    star = make_star(
        spark,
        meta_ads_daily=[
            make_ad_row(1, spend_usd=100.0),
            make_ad_row(2, spend_usd=20.0),
            make_ad_row(3, spend_usd=3.0),
        ],
        campaign_metadata=[
            {"campaign_id": campaign_id, "region": region}
            for campaign_id, region in enumerate(["National", "East", "east"], start=1)
        ],
        store_visits=[
            {"report_date": day(6), "dma_code": code, "attributed_visits": count}
            for code, count in visits_by_dma.items()
        ],
    )
    expected = [("East", day(0), 120.0, 40, 3.0), ("West", day(0), 100.0, 0, None)]
    assert to_tuples(star.spend_vs_visits()) == expected


def test_budget_flags_sort_by_overspend_and_preserve_null_budgets(spark):
    budgets = {1: None, 2: 0.3, 3: 0.0, 4: 0.2, 5: 9.0}
    star = make_star(
        spark,
        meta_ads_daily=[
            make_ad_row(n, spend_usd=spend) for n in range(1, 5) for spend in (0.1, 0.2)
        ],
        campaign_metadata=[
            {"campaign_id": n, "budget_usd": budget} for n, budget in budgets.items()
        ],
    )
    assert [(row[0], *row[5:]) for row in to_tuples(star.budget_flags())] == [
        (3, 0.3, 0.3, None, "OVER_BUDGET"),
        (4, 0.3, 0.1, 150.0, "OVER_BUDGET"),
        (2, 0.3, 0.0, 100.0, "WITHIN_BUDGET"),
        (5, 0.0, -9.0, 0.0, "WITHIN_BUDGET"),
        (1, 0.3, None, None, "NO_BUDGET_ON_RECORD"),
    ]


def test_to_utc_date_handles_daylight_saving_time(spark):
    expected_dates = {
        datetime(2025, 3, 8, 15, 59, 59, 999999): date(2025, 3, 8),
        datetime(2025, 3, 8, 16): date(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30): date(2025, 3, 9),
        datetime(2025, 3, 9, 16): date(2025, 3, 9),
        datetime(2025, 3, 9, 17): date(2025, 3, 10),
        datetime(1969, 12, 30, 15, 59, 59, 500000): date(1969, 12, 30),
    }
    df = create_df(spark, "stamp TIMESTAMP_NTZ", zip(expected_dates))
    assert (
        dict(to_tuples(df.select("stamp", to_utc_date("stamp", "America/Los_Angeles"))))
        == expected_dates
    )
