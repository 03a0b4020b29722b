"""Test each report on small inputs against hand-calculated results based on its requirements."""

from datetime import date, datetime
from math import log

from spendloom.catalog import QUERIES
from tests.support import (
    make_ad_row,
    assert_same_rows,
    day,
    make_campaign_row,
    make_visit_row,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MICROS_PER_DOLLAR = 10**6
RATES = [{"currency": "CAD", "usd_per_unit": 0.5}]
MARKETS = [{"dma_code": 1, "region": "East"}, {"dma_code": 2, "region": "West"}]

# Campaign 1 has duplicate metadata rows and runs on both platforms; campaign 2 has no metadata.
TWO_CAMPAIGNS = {
    "campaign_metadata": [make_campaign_row(1, brand="Alder", product_line="Garden")]
    * 2,
    "meta_ads_daily": [
        make_ad_row(
            1,
            spend_usd=10.0,
            conversions=1.0,
            campaign_name="x",
            objective="a",
            placement="Feed",
        ),
        make_ad_row(
            2, spend_usd=30.0, impressions=200, clicks=10, conversion_value_usd=45.0
        ),
    ],
    "google_ads_daily": [
        make_ad_row(
            1,
            1,
            cost_micros=10 * MICROS_PER_DOLLAR,
            conversions=4.0,
            campaign_name="new",
        )
    ],
}


def test_cpa_is_ratio_of_sums_including_duplicate_metadata_rows(report):
    assert_same_rows(
        report("cpa_by_month", **TWO_CAMPAIGNS), [(JANUARY, 70.0, 10.0, 7.0)]
    )
    expected = [
        ("Garden", JANUARY, 40.0, 10.0, 4.0, 7.0),
        (None, JANUARY, 30.0, 0.0, None, 7.0),
    ]
    assert_same_rows(report("cpa_by_product_line", **TWO_CAMPAIGNS), expected)


def test_renamed_campaign_has_one_row_per_platform_filter(report):
    expected = [
        ("meta", 1, "new", 20.0),
        ("google", 1, "new", 20.0),
        ("all", 1, "new", 40.0),
    ]
    expected += [("meta", 2, None, 30.0), ("all", 2, None, 30.0)]
    assert_same_rows(report("spend_by_campaign", **TWO_CAMPAIGNS), expected)


def test_computes_ctr_and_roas_by_campaign(report):
    actual_df = report("ctr_roas_by_campaign", **TWO_CAMPAIGNS).where("campaign_id = 2")
    assert_same_rows(
        actual_df, [(2, "meta", 200, 10, 30.0, 0.0, 45.0, 0.05, 3.0, None, 1.5)]
    )


def test_cube_distinguishes_subtotal_from_null_brand(report):
    actual_df = report("performance_cube", **TWO_CAMPAIGNS).where(
        "rolled_up IN (7, 15)"
    )
    expected = [(7, "Alder", 1, 40.0), (7, None, 1, 30.0), (15, None, 2, 70.0)]
    assert_same_rows(
        actual_df.select("rolled_up", "brand", "campaigns", "spend_usd"), expected
    )


def test_channel_shares_span_both_platforms(report):
    expected = [
        (JANUARY, "meta", "A", "feed", 10.0, 1.0, 10.0, 0.2),
        (JANUARY, "meta", None, None, 30.0, 0.0, None, 0.6),
        (JANUARY, "google", None, None, 10.0, 4.0, 2.5, 0.2),
    ]
    assert_same_rows(report("placement_channel_mix", **TWO_CAMPAIGNS), expected)


def test_platforms_side_by_side(report):
    expected = [(1, day(0), 0, 1, 1, 10.0, 10.0, 10.0, 2.5)]
    expected += [(2, day(0), 0, 1, 0, 30.0, None, None, None)]
    assert_same_rows(report("platform_side_by_side", **TWO_CAMPAIGNS), expected)


def test_cpa_change_decomposes_into_rate_and_mix_effects(report):
    # Blended CPA rises from 15 to 25: product line b's CPA increases by 10 while its
    # conversion share grows from 1/2 to 3/4.
    metrics = [
        (1, 0, 10.0, 1.0),
        (2, 0, 20.0, 1.0),
        (1, 30, 10.0, 1.0),
        (2, 30, 90.0, 3.0),
    ]
    actual_df = report(
        "cpa_change_breakdown",
        campaign_metadata=[
            make_campaign_row(1, product_line="a"),
            make_campaign_row(2, product_line="b"),
        ],
        meta_ads_daily=[
            make_ad_row(c, offset, spend_usd=spend, conversions=n)
            for c, offset, spend, n in metrics
        ],
    )
    assert_same_rows(
        actual_df, [(FEBRUARY, "a", -2.5, 0.0, -2.5), (FEBRUARY, "b", 12.5, 6.25, 6.25)]
    )


def test_calendar_week_growth_requires_complete_previous_week(report):
    weeks = [(1, 0, 1.0), (1, 1, 1.5), (2, 0, 1.0), (2, 2, 9.0)]
    rows = [
        make_ad_row(c, 7 * week + n, spend_usd=spend)
        for c, week, spend in weeks
        for n in range(7)
    ]
    actual_df = report("wow_growth_calendar_weeks", meta_ads_daily=rows)
    assert_same_rows(actual_df, [(1, day(7), 7.0, 10.5, 50.0, 1)])


def test_rolling_windows_use_calendar_days(report):
    spends = {0: 9.0, 1: 2.0, 7: 4.0}
    rows = [
        make_ad_row(1, offset, spend_usd=spend, conversions=1.0)
        for offset, spend in spends.items()
    ]
    actual_df = report("rolling_campaign_cpa", meta_ads_daily=rows).where(
        f"date_day = '{day(7)}'"
    )
    assert_same_rows(actual_df, [(1, day(7), 6.0, 2.0, 3.0, 15.0, 3.0, 5.0)])


def test_spike_requires_minimum_history_and_spend_above_3x_baseline(report):
    spends = {1: [10.0] * 7 + [35.0], 2: [10.0] * 7 + [30.0], 3: [10.0] * 6 + [99.0]}
    rows = [
        make_ad_row(c, offset, spend_usd=spend)
        for c in spends
        for offset, spend in enumerate(spends[c])
    ]
    actual_df = report("campaign_spend_spikes", meta_ads_daily=rows)
    assert_same_rows(actual_df, [(day(7), "meta", 1, 35.0, 10.0, 3.5)])


def test_adstock_decays_on_days_without_spend(report):
    rows = [
        make_ad_row(1, 0, spend_usd=100.0),
        make_ad_row(1, 1, spend_usd=-5.0),
        make_ad_row(1, 2, spend_usd=36.0),
    ]
    expected = [
        (1, day(0), 100.0, 100.0),
        (1, day(1), 0.0, 80.0),
        (1, day(2), 36.0, 100.0),
    ]
    expected += [(1, day(2 + n), 0.0, 100 * 0.8**n) for n in range(1, 29)]
    assert_same_rows(report("spend_carryover", meta_ads_daily=rows), expected)


def test_pacing_compares_cumulative_spend_to_linear_target(report):
    rows = [make_ad_row(1, offset, spend_usd=40.0) for offset in (-1, 1, 9)]
    campaigns = [make_campaign_row(1, (0, 3), 100.0)]
    actual_df = report(
        "budget_pacing", meta_ads_daily=rows, campaign_metadata=campaigns
    )
    expected = [(-1, 40.0, 0.0, None, False), (1, 80.0, 50.0, 1.6, False)]
    expected += [(9, 120.0, 100.0, 1.2, True)]
    assert_same_rows(
        actual_df, [(1, day(offset), 40.0, *metrics) for offset, *metrics in expected]
    )


def test_runway_reports_actual_and_projected_exhaustion_despite_outlier_dates(
    report, spark, tmp_path
):
    rows = [
        make_ad_row(campaign_id, offset, spend_usd=10.0)
        for campaign_id in (1, 2, 3)
        for offset in range(7)
    ]
    rows += [make_ad_row(None, 9, spend_usd=1.0), make_ad_row(3, 400, spend_usd=999.0)]
    campaigns = [
        make_campaign_row(c, (0, 13), budget)
        for c, budget in [(1, 30.0), (2, 100.0), (3, 140.0)]
    ]
    actual_df = report(
        "budget_runway", meta_ads_daily=rows, campaign_metadata=campaigns
    )
    expected = [(1, "exhausted", day(3)), (2, "runs_out", day(10)), (3, "lasts", None)]
    columns = ("campaign_id", "status", "runs_out_on", "as_of", "projected_spend_usd")
    assert_same_rows(
        actual_df.select(*columns), [(*row, day(6), 140.0) for row in expected]
    )
    earlier_df = QUERIES["budget_runway"](spark, str(tmp_path), as_of=day(2)).where(
        "campaign_id = 1"
    )
    assert_same_rows(earlier_df.select("status", "runs_out_on"), [("runs_out", day(3))])


def test_overspend_is_evaluated_for_each_budget_basis(report):
    actual_df = report(
        "budget_basis_review",
        campaign_metadata=[make_campaign_row(1, budget_usd=50.0)],
        meta_ads_daily=[
            make_ad_row(1, 0, spend_usd=30.0),
            make_ad_row(1, 30, spend_usd=30.0),
        ],
        google_ads_daily=[make_ad_row(1, 0, cost_micros=20 * MICROS_PER_DOLLAR)],
    )
    assert_same_rows(actual_df, [(1, 50.0, 80.0, 60.0, 50.0, True, True, False)])


def test_abc_tiers_use_cumulative_share_of_larger_campaigns(report):
    rows = [
        make_ad_row(c, spend_usd=spend)
        for c, spend in enumerate([5.0, 80.0, 15.0, -3.0])
    ]
    expected = [(1, 80.0, 1, 0.8, "A"), (2, 15.0, 2, 0.95, "B"), (0, 5.0, 3, 1.0, "C")]
    assert_same_rows(report("spend_concentration", meta_ads_daily=rows), expected)


def test_detects_out_of_flight_spend_and_dark_campaigns(report):
    tables = {
        "campaign_metadata": [
            make_campaign_row(1, (1, 1)),
            make_campaign_row(1, (3, 3)),
            make_campaign_row(2, (1, 2)),
        ],
        "meta_ads_daily": [
            make_ad_row(1, offset, spend_usd=2.0) for offset in (0, 1, 2, 4)
        ],
    }
    expected_out_of_flight = [
        (1, "early", 1, day(0), day(0), 2.0),
        (1, "late", 2, day(2), day(4), 4.0),
    ]
    assert_same_rows(report("out_of_flight_spend", **tables), expected_out_of_flight)
    expected_counts = {
        0: (0, 1, 0, 1),
        1: (2, 1, 1, 0),
        2: (1, 1, 1, 1),
        4: (0, 1, 0, 1),
    }
    actual_df = report("dark_campaigns_by_day", **tables)
    assert_same_rows(
        actual_df, [(day(n), *expected_counts[n]) for n in expected_counts]
    )


def test_correlation_is_negative_when_spend_rises_and_visits_fall(report):
    actual_df = report(
        "spend_visit_correlation",
        dma_region_map=MARKETS,
        campaign_metadata=[make_campaign_row(1, region="East")],
        meta_ads_daily=[
            make_ad_row(1, 0, spend_usd=10.0),
            make_ad_row(1, 14, spend_usd=25.0),
        ],
        store_visits=[make_visit_row(1, 0, 10), make_visit_row(1, 14, 5)],
    )
    assert_same_rows(actual_df, [("East", 2, -1.0, 2.0)])


def test_attribution_windows_are_aggregated_separately(report):
    windows = [(0, 5, 7), (0, 2, 28), (1, 1, None), (2, None, 7)]
    rows = [
        make_visit_row(3, offset, visits, attribution_window_days=days)
        for offset, visits, days in windows
    ]
    actual_df = report("visits_by_attribution_window", store_visits=rows)
    assert_same_rows(actual_df, [(3, day(0), None, 5, 0, 2, 1, 2, True)])


def test_national_spend_is_allocated_by_visit_share_without_rounding_loss(report):
    actual_df = report(
        "national_spend_allocation",
        dma_region_map=MARKETS,
        campaign_metadata=[make_campaign_row(1, region="National")],
        meta_ads_daily=[
            make_ad_row(1, offset, spend_usd=usd)
            for offset, usd in [(0, 1.0), (7, -0.03), (14, 2.0)]
        ],
        store_visits=[
            make_visit_row(1, 0, 1),
            make_visit_row(2, 0, 2),
            make_visit_row(1, 7, 4),
            make_visit_row(2, 7, 4),
        ],
    )
    allocations = [
        (0, "East", 0.33),
        (0, "West", 0.67),
        (7, "East", -0.02),
        (7, "West", -0.01),
    ]
    assert_same_rows(
        actual_df,
        [(1, day(offset), *rest) for offset, *rest in [*allocations, (14, None, 2.0)]],
    )


def test_ad_ranking_breaks_conversion_ties_by_lowest_spend(report):
    ads = [("a", 2.0, 8.0), ("b", 2.0, 4.0), ("c", 5.0, 5.0), ("d", 1.0, 0.0)]
    rows = [
        make_ad_row(1, ad_id=ad_id, conversions=conversions, spend_usd=spend)
        for ad_id, conversions, spend in ads
    ]
    actual_df = report("top_ads_per_campaign", meta_ads_daily=rows)
    expected = [(1, "c", 1.0, 0.5), (2, "b", 2.0, 0.2), (3, "a", 4.0, 0.2)]
    assert_same_rows(
        actual_df.select("ad_rank", "ad_id", "cpa_usd", "conversion_share"), expected
    )


def test_fatigue_is_measured_from_each_ad_launch_date(report):
    ad_clicks = [("a", 0, 10), ("b", 7, 30), ("a", 7, 5)]
    rows = [
        make_ad_row(1, offset, ad_id=ad_id, impressions=100, clicks=clicks)
        for ad_id, offset, clicks in ad_clicks
    ]
    expected = [
        (JANUARY, None, 0, 2, 200, 40, 0.2, 1.0),
        (JANUARY, None, 1, 1, 100, 5, 0.05, 0.25),
    ]
    assert_same_rows(report("ad_fatigue_curve", meta_ads_daily=rows), expected)


def test_currency_exposure_reports_fx_rate_source(report):
    rows = [
        make_ad_row(1, currency=currency, spend_usd=0.05)
        for currency in (None, "cad", "CAD", "CAD ")
    ]
    actual_df = report("currency_exposure", meta_ads_daily=rows, fx_rates=RATES).drop(
        "month_start"
    )
    expected = [
        ("USD", "defaulted", 1, 1, 0.05, 0.05),
        ("CAD", "listed", 2, 1, 0.1, 0.06),
    ]
    assert_same_rows(actual_df, [*expected, ("CAD ", "unlisted", 1, 1, 0.05, 0.05)])


def test_daily_fx_rate_is_forward_filled_for_seven_days_and_never_backfilled(report):
    daily_rates = [{"currency": "CAD", "rate_date": day(0), "usd_per_unit": 0.8}]
    daily_rates += [{"currency": "CAD", "rate_date": day(6)}]
    rows = [
        make_ad_row(1, offset, currency="CAD", spend_usd=10.0) for offset in (-1, 7, 8)
    ]
    rows += [make_ad_row(1, spend_usd=10.0)]
    actual_df = report(
        "daily_fx_spend",
        meta_ads_daily=rows,
        fx_rates=RATES,
        fx_rates_daily=daily_rates,
    )
    expected = [(day(-1), "fixed", None, 5.0), (day(7), "daily", day(0), 8.0)]
    expected += [(day(8), "fixed", None, 5.0), (day(0), "none", None, 10.0)]
    assert_same_rows(
        actual_df.select("date_day", "rate_source", "rate_date", "spend_usd"), expected
    )


def test_pacific_evening_spend_shifts_to_next_utc_date(report):
    timestamps = [datetime(2025, 1, 6, 15, 59), datetime(2025, 1, 6, 16), None]
    rows = [
        make_ad_row(1, timestamp_pst=timestamp, spend_usd=1.0)
        for timestamp in timestamps
    ]
    expected = [(1, day(0), 3.0, 2.0, 0), (1, day(1), 0.0, 1.0, 1)]
    assert_same_rows(report("utc_aligned_spend", meta_ads_daily=rows), expected)


def test_tracks_name_history_and_groups_campaigns_by_shared_names(report):
    name_records = [
        (1, 0, "a"),
        (1, 5, "a"),
        (1, 6, "b"),
        (1, 9, "a"),
        (2, 0, " B"),
        (2, 1, "c"),
    ]
    rows = [
        make_ad_row(c, offset, campaign_name=name)
        for c, offset, name in [*name_records, (3, 0, "C"), (4, 0, " ")]
    ]
    history_df = report("campaign_name_history", meta_ads_daily=rows).where(
        "campaign_id = 1"
    )
    versions = [
        (1, "a", day(0), day(5)),
        (2, "b", day(6), day(8)),
        (3, "a", day(9), None),
    ]
    assert_same_rows(
        history_df, [("meta", 1, *version, version[0] == 3) for version in versions]
    )
    families_df = report("campaign_relaunch_families", meta_ads_daily=rows)
    assert_same_rows(families_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)])


def test_elasticity_of_square_root_response(report):
    rows = [
        make_ad_row(1, n, spend_usd=float(n * n), conversions=3.0 * n)
        for n in range(1, 15)
    ]
    actual_df = report("campaign_spend_elasticity", meta_ads_daily=rows)
    assert_same_rows(actual_df, [(1, 14, log(3), 0.5, 1.0)])
