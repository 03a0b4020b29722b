"""Test each audit on a small input, with expected results hand-computed from its requirements."""

from datetime import date

from tests.support import (
    make_ad_row,
    assert_same_rows,
    day,
    make_campaign_row,
    make_visit_row,
)

MARKETS = [
    {"dma_code": 1, "dma_name": "Ashby", "region": "East"},
    {"dma_code": 2, "region": "West"},
]


def test_conflicting_budgets_are_formatted_as_distinct_values(report):
    metadata = [
        make_campaign_row(1, budget_usd=99.995, brand="a"),
        make_campaign_row(1, budget_usd=100.0),
    ]
    actual = report(
        "sheet_conflicts",
        campaign_metadata=metadata + [make_campaign_row(2, brand="b")] * 2,
    )
    assert_same_rows(actual, [(1, 2, "budget_usd", "99.995000", "100.000000")])


def test_label_variants_are_compared_with_most_common_spelling(report):
    metadata = [
        make_campaign_row(n, region=name)
        for n, name in enumerate(["East", "East", " east", "West"])
    ]
    actual = report("sheet_label_variants", campaign_metadata=metadata)
    assert_same_rows(actual, [("region", " east", 1, "East", 2)])


def test_spend_in_region_week_without_visits_is_reported_as_excluded(report):
    spend_by_region = {
        "National": 40.0,
        "East": 30.0,
        "West": 20.0,
        "Central": 6.0,
        None: 4.0,
    }
    actual = report(
        "regional_spend_coverage",
        dma_region_map=MARKETS,
        store_visits=[make_visit_row(2, 0, 5)],
        campaign_metadata=[
            make_campaign_row(n, region=region)
            for n, region in enumerate(spend_by_region)
        ],
        meta_ads_daily=[
            make_ad_row(n, offset, spend_usd=spend)
            for n, spend in enumerate(spend_by_region.values())
            for offset in (0, 7)
        ],
    )
    breakdown = (40.0, 50.0, 6.0, 4.0)
    expected = [
        (day(0), *breakdown, 30.0, 100.0, 0.4),
        (day(7), *breakdown, 90.0, 100.0, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_restatement_is_compared_with_previous_version(report):
    versions = [(1, 1, 12.0), (1, 3, 12.0), (2, 1, 5.0), (2, 3, 4.5)]
    actual = report(
        "restatement_impact",
        meta_ads_daily=[make_ad_row(1, spend_usd=10.0, conversions=1.0)],
        meta_ads_deliveries=[
            make_ad_row(c, landed_on=day(offset), spend_usd=usd)
            for c, offset, usd in versions
        ],
    )
    assert_same_rows(
        actual, [("meta", 1, 1, 1, 1, 2.0, -1.0), ("meta", 3, 0, 2, 1, -0.5, 0.0)]
    )


def test_daily_row_counts_are_compared_with_trailing_week_baseline(report):
    rows = [
        make_visit_row(1, offset, 1)
        for offset, count in enumerate([2] * 7 + [3, 0, 3])
        for _ in range(count)
    ]
    actual = report("row_count_anomalies", store_visits=rows).where(
        "baseline IS NOT NULL"
    )
    expected = [
        (day(7), 3, 2.0, "ok"),
        (day(8), 0, 15 / 7, "low"),
        (day(9), 3, 13 / 7, "high"),
    ]
    assert_same_rows(actual.drop("table_name"), expected)


def test_visit_gaps_include_null_visits_but_not_zero_visits(report):
    rows = [
        make_visit_row(1, 0, 5),
        make_visit_row(1, 1, None),
        make_visit_row(1, 3, 0),
        make_visit_row(2, 5, 1),
    ]
    expected = [(1, day(1), day(2), 2, False), (1, day(4), day(5), 2, True)]
    assert_same_rows(report("missing_visit_days", store_visits=rows), expected)


def test_campaign_coverage_flags_missing_metadata_duplicates_and_inactivity(report):
    actual = report(
        "campaign_coverage_gaps",
        campaign_metadata=[make_campaign_row(n) for n in (2, 2, 3, 4)],
        meta_ads_daily=[make_ad_row(n, n, spend_usd=5.0) for n in (1, 2, 4)],
    )
    expected = [(1, "no_metadata", 0, 1, 5.0), (2, "repeated_metadata", 2, 1, 5.0)]
    expected = [(*row, day(row[0]), day(row[0])) for row in expected]
    assert_same_rows(actual, [*expected, (3, "no_activity", 1, 0, 0.0, None, None)])


def test_markets_are_reconciled_with_crosswalk(report):
    rows = [
        make_visit_row(1, 0, 2, dma_name="Ashby"),
        make_visit_row(1, 0, 3, dma_name="ASHBY"),
        make_visit_row(9, 0, None),
    ]
    expected = [
        (1, "East", "mapped", 2, 5, 1, 1),
        (2, "West", "unmeasured", 0, 0, 0, 0),
    ]
    actual = report("market_feed_audit", store_visits=rows, dma_region_map=MARKETS)
    assert_same_rows(actual, [*expected, (9, None, "unmapped", 1, 0, 0, 0)])


def test_duplicates_are_reported_for_both_platforms(report):
    google_duplicates = [make_ad_row(1, impressions=5, cost_micros=7)] * 2 + [
        make_ad_row(1, impressions=9, cost_micros=2)
    ]
    actual = report(
        "google_duplicate_audit", google_ads_daily=[*google_duplicates, make_ad_row(2)]
    )
    assert_same_rows(actual, [(1, day(0), 3, 2, True, False, 2, 14)])
    meta_duplicates = [
        make_ad_row(1, objective=name, impressions=n)
        for name, n in [("a", 5), ("A", 5), ("a", 9)]
    ]
    actual = report(
        "meta_duplicate_audit", meta_ads_daily=[*meta_duplicates, make_ad_row(1)]
    )
    assert_same_rows(actual, [(day(0), 1, None, None, "A", None, 3, 2, 10)])


def test_reconciliation_reports_spend_delta_per_layer(report):
    actual = report(
        "spend_reconciliation",
        fx_rates=[{"currency": "CAD", "usd_per_unit": 0.5}],
        campaign_metadata=[make_campaign_row(1)] * 3,
        meta_ads_daily=[make_ad_row(1, currency="CAD", spend_usd=10.0)] * 2
        + [make_ad_row(2, spend_usd=1.0)],
    )
    layers = [("raw", 3, 21.0, None), ("staging", 3, 11.0, -10.0)]
    layers += [("fact", 2, 11.0, 0.0), ("mart", 4, 31.0, 20.0)]
    assert_same_rows(actual, [("meta", date(2025, 1, 1), *layer) for layer in layers])


def test_schema_drift_reports_new_fields_and_type_changes(report):
    payloads = [
        '{"metrics":{"clicks":1}}',
        '{"metrics":{"clicks":"1"},"tags":[{"a":1}]}',
        "[]",
    ]
    lines = [
        {"file_id": n, "feed": "google", "line_text": text}
        for n, text in enumerate(payloads)
    ]
    expected = [("metrics", "object", 2, 2, True), ("tags", "array", 1, 1, False)]
    expected += [
        ("metrics.clicks", json_type, 1, 1, True) for json_type in ("number", "string")
    ]
    assert_same_rows(report("json_schema_drift", landing_lines=lines), expected)
