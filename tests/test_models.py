"""Tests for the models against brute-force solutions, optimality conditions and holdout data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from spendloom.models import bootstrap, marketing_mix, overrun, queries
from tests.support import (
    assert_same_rows,
    day,
    query_reference_rows,
    create_df,
    read_raw_rows,
    run_sql,
    get_sample_dir,
    write_raw_tables,
)

CAMPAIGN_MONTHS_SQL = """
SELECT platform, month_start, sum(ifnull(spend_usd, 0))::DOUBLE, sum(ifnull(conversions, 0))::DOUBLE
FROM exact_fact WHERE date_day IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY platform, month_start, campaign_id
"""

CONVERTING_CAMPAIGNS_SQL = """
SELECT platform, campaign_id, sum(spend_usd)::DOUBLE AS spend, sum(conversions)::DOUBLE AS won
FROM exact_fact WHERE campaign_id IS NOT NULL GROUP BY ALL HAVING spend > 0 AND won > 0
"""

MARKET_DAYS_SQL = """
SELECT dma_code, region, date_day, sum(attributed_visits)::BIGINT
FROM fct_store_visits_daily
WHERE dma_code IS NOT NULL AND date_day IS NOT NULL AND attributed_visits IS NOT NULL GROUP BY ALL
"""

REGION_DAY_SPEND_SQL = """
SELECT region, date_day, ifnull(sum(spend_usd), 0) FROM exact_wide
WHERE region IN ('National', 'East', 'West') GROUP BY ALL
"""

CLICKED_DAYS_SQL = """
SELECT campaign_id, report_date, sum(clicks)::BIGINT, sum(conversions) FROM priced_meta_rows
WHERE campaign_id IS NOT NULL AND report_date IS NOT NULL AND clicks > 0 AND conversions >= 0
GROUP BY ALL
"""

RECENT_OUTCOMES_SQL = """
SELECT campaign_id, budget, ifnull(spend, 0) > budget::DECIMAL(28, 6)
FROM (SELECT campaign_id, max(budget_usd) AS budget, min(campaign_start_date) AS starts,
             max(campaign_end_date) AS ends
      FROM campaign_metadata WHERE campaign_id IS NOT NULL GROUP BY ALL)
NATURAL LEFT JOIN (SELECT campaign_id, sum(spend_usd) AS spend FROM exact_fact
                   WHERE date_day IS NOT NULL GROUP BY ALL)
WHERE budget > 0 AND ends - starts >= 13 AND starts >= (SELECT min(date_day) FROM exact_fact)
      AND (SELECT max(date_day) FROM exact_fact) - ends BETWEEN 0 AND 41
"""

SPEND_SHARES_SQL = """
SELECT campaign_id, sum(if(platform = 'meta', spend_usd, 0)) / sum(spend_usd),
       sum(if(isodow(date_day) > 5, spend_usd, 0)) / sum(spend_usd),
       sum(if(date_day - first_day < last_day - date_day, spend_usd, 0)) / sum(spend_usd)
FROM (SELECT *, min(date_day) OVER campaign AS first_day, max(date_day) OVER campaign AS last_day
      FROM exact_fact WHERE date_day IS NOT NULL AND campaign_id IS NOT NULL AND spend_usd > 0
      WINDOW campaign AS (PARTITION BY campaign_id))
GROUP BY ALL HAVING count(DISTINCT date_day) >= 14
"""

MEASURED_REGIONS_SQL = """
SELECT DISTINCT region, unnest(['meta', 'google'])
FROM store_visits JOIN dma_region_map USING (dma_code)
WHERE report_date IS NOT NULL AND attributed_visits IS NOT NULL
"""

REGION_DAYS_SCHEMA = """
region STRING, date_day DATE, visits DOUBLE, meta_spend_usd DOUBLE, google_spend_usd DOUBLE
"""


def query_market_days(folder: str) -> list[tuple]:
    return query_reference_rows(folder, "fct_store_visits_daily", MARKET_DAYS_SQL)


def sum_absolute_errors(rows, predicted: str, actual: str) -> float:
    return sum(
        abs(row[predicted] - row[actual]) for row in rows if row[actual] is not None
    )


def test_cpa_intervals_match_numpy_bootstrap(spark, folder):
    campaign_totals = defaultdict(list)
    for platform, month, *metrics in query_reference_rows(
        folder, "exact_fact", CAMPAIGN_MONTHS_SQL
    ):
        campaign_totals[platform, month].append(metrics)
    actual = queries.cpa_bootstrap_intervals(spark, folder).collect()
    assert len(actual) == len(campaign_totals)
    rng = np.random.default_rng(1)
    for row in actual:
        spend, conversions = np.array(
            sorted(campaign_totals[row.platform, row.month_start])
        ).T
        assert row.campaigns == len(spend)
        assert row.cpa_usd == pytest.approx(spend.sum() / conversions.sum())
        if (conversions > 0).sum() < 30:
            assert row.cpa_low is None and row.cpa_high is None
            continue
        draws = rng.integers(len(spend), size=(5000, len(spend)))
        resampled_cpa = spend[draws].sum(axis=1) / conversions[draws].sum(axis=1)
        assert 0.003 < (resampled_cpa < row.cpa_low).mean() < 0.08
        assert 0.92 < (resampled_cpa < row.cpa_high).mean() < 0.997


def test_reallocation_matches_bisection_optimum(spark, folder):
    campaigns = query_reference_rows(folder, "exact_fact", CONVERTING_CAMPAIGNS_SQL)
    expected = []
    for platform in {row[0] for row in campaigns}:
        platform_rows = [row for row in campaigns if row[0] == platform]
        spend, conversions = np.array([row[2:] for row in platform_rows]).T
        low, high = 1e-30, 1e30
        for _ in range(200):
            shadow_price = np.sqrt(low * high)
            proposed = np.clip(
                conversions**2 / (4 * shadow_price**2 * spend), spend / 2, 2 * spend
            )
            low, high = (
                (shadow_price, high)
                if proposed.sum() > spend.sum()
                else (low, shadow_price)
            )
        projected_conversions = conversions * np.sqrt(proposed / spend)
        expected += [
            (*row, *optimum)
            for row, *optimum in zip(platform_rows, proposed, projected_conversions)
        ]
    assert_same_rows(
        queries.budget_reallocation(spark, folder), expected, tolerance=1e-9
    )


def test_reallocation_handles_single_campaign_and_all_campaigns_at_bounds(
    spark, tmp_path
):
    meta = [
        {"campaign_id": 1, "spend_usd": 100.0, "conversions": 1000.0},
        {"campaign_id": 2, "spend_usd": 200.0, "conversions": 1.0},
    ]
    google = [{"campaign_id": 3, "cost_micros": 7 * 10**6, "conversions": 3.0}]
    folder = write_raw_tables(tmp_path, meta_ads_daily=meta, google_ads_daily=google)
    actual = queries.budget_reallocation(spark, folder).select(
        "campaign_id", "proposed_spend_usd"
    )
    assert_same_rows(actual, [(1, 200.0), (2, 100.0), (3, 7.0)])


def assert_baseline_adds_up(spark, folder: str) -> None:
    fit = queries.visit_baseline_fit(spark, folder).toArrow()
    expected = [
        (dma, date_day, visits)
        for dma, _, date_day, visits in query_market_days(folder)
        if visits > 0
    ]
    assert_same_rows(fit.select(["dma_code", "date_day", "visits"]), expected)
    fit_pdf = fit.to_pandas()
    assert np.allclose(fit_pdf.visit_index * fit_pdf.expected_visits, fit_pdf.visits)
    for margin in ("dma_code", "date_day"):
        sums = fit_pdf.groupby(margin)[["visits", "expected_visits"]].sum()
        assert np.allclose(sums.expected_visits, sums.visits, rtol=1e-9)
    design = pd.get_dummies(fit_pdf[["dma_code", "date_day"]].astype(str)).to_numpy(
        float
    )
    log_expected = np.log(fit_pdf.expected_visits.to_numpy())
    assert np.allclose(design @ np.linalg.lstsq(design, log_expected)[0], log_expected)


def test_baseline_is_multiplicative_and_matches_marginal_totals(spark, folder):
    assert_baseline_adds_up(spark, folder)


def test_baseline_converges_with_sparse_market_overlap_and_outlier_dates(
    spark, tmp_path
):
    cells = [
        (dma, day(dma + step), 5 + 9 * step + dma)
        for dma in range(8)
        for step in (0, 1)
    ]
    cells += [(50, date.max, 3), (51, date(1900, 1, 1), 4)]
    rows = [
        dict(zip(("dma_code", "report_date", "attributed_visits"), cell))
        for cell in cells
    ]
    assert_baseline_adds_up(spark, write_raw_tables(tmp_path, store_visits=rows))


def test_market_response_matches_ordinary_least_squares(spark, folder):
    spend = {
        row[:2]: row[2]
        for row in query_reference_rows(folder, "exact_wide", REGION_DAY_SPEND_SQL)
    }
    markets, expected = defaultdict(list), []
    for dma, region, date_day, visits in query_market_days(folder):
        market_spend = spend.get(("National", date_day), 0) + spend.get(
            (region, date_day), 0
        )
        markets[dma, region].append(
            (1, float(market_spend) / 1000, date_day.weekday() >= 5, visits)
        )
    for (dma, region), observations in markets.items():
        if region and len(observations) >= 28:
            design, visits = np.hsplit(np.array(observations, float), [3])
            coefficients, (residual_ss,), *_ = np.linalg.lstsq(design, visits.ravel())
            r_squared = 1 - residual_ss / (visits.var() * len(visits))
            expected.append((dma, region, len(visits), *coefficients, r_squared))
    assert_same_rows(
        queries.market_visit_response(spark, folder), expected, tolerance=1e-8
    )


def test_market_response_is_null_when_spend_is_collinear_with_weekend_flag(
    spark, tmp_path
):
    days = [
        {"report_date": day(offset), "campaign_id": 1, "dma_code": 1}
        for offset in range(28)
    ]
    folder = write_raw_tables(
        tmp_path,
        meta_ads_daily=[
            {**row, "spend_usd": 0.1 + (n % 7 > 4)} for n, row in enumerate(days)
        ],
        store_visits=[{**row, "attributed_visits": n} for n, row in enumerate(days)],
        campaign_metadata=[{"campaign_id": 1, "region": "National"}],
        dma_region_map=[{"dma_code": 1, "dma_name": "One", "region": "East"}],
    )
    assert_same_rows(
        queries.market_visit_response(spark, folder), [(1, "East", 28, *[None] * 4)]
    )


def test_forecast_covers_two_weeks_for_markets_with_enough_history(spark, folder):
    observed = {
        (dma, date_day): visits
        for dma, _, date_day, visits in query_market_days(folder)
    }
    last_day = max((date_day for _, date_day in observed), default=day(0))
    holdout_dates = [last_day - timedelta(days=offset) for offset in range(14)]
    expected = []
    for dma in {dma for dma, _ in observed}:
        history = [
            visits
            for (row_dma, date_day), visits in observed.items()
            if row_dma == dma and date_day < holdout_dates[-1]
        ]
        if len(history) >= 28:
            expected += [
                (dma, date_day, observed.get((dma, date_day)), np.mean(history))
                for date_day in holdout_dates
            ]
    actual = queries.store_visit_forecast(spark, folder).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row.forecast_visits < np.inf for row in actual)


def test_forecast_beats_mean_baseline_without_leakage(spark, sample, tmp_path):
    predictions = queries.store_visit_forecast(spark, sample).collect()
    baseline_error = sum_absolute_errors(
        predictions, "baseline_visits", "actual_visits"
    )
    assert (
        sum_absolute_errors(predictions, "forecast_visits", "actual_visits")
        < 0.9 * baseline_error
    )

    holdout_dates = {row.date_day for row in predictions}
    masked_rows = (
        {**row, "attributed_visits": 1} if row["report_date"] in holdout_dates else row
        for row in read_raw_rows(sample, "store_visits")
    )
    refit_df = queries.store_visit_forecast(
        spark, write_raw_tables(tmp_path, store_visits=masked_rows)
    )
    assert_same_rows(
        refit_df.drop("actual_visits"), [(*row[:2], *row[3:]) for row in predictions]
    )


def test_expected_conversions_cover_last_four_weeks(spark, folder):
    days = query_reference_rows(folder, "priced_meta_rows", CLICKED_DAYS_SQL)
    last_training_day = max((row[1] for row in days), default=day(0)) - timedelta(
        days=28
    )
    training = [row for row in days if row[1] <= last_training_day]
    conversion_rate = sum(row[3] for row in training) / max(
        1, sum(row[2] for row in training)
    )
    actual = queries.expected_conversions_model(spark, folder).collect()
    expected = [
        (*row, row[2] * conversion_rate) for row in days if row[1] > last_training_day
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(0 <= row.predicted_conversions < np.inf for row in actual)


def test_expected_conversions_beat_global_rate_baseline_without_leakage(
    spark, sample, tmp_path
):
    predictions = queries.expected_conversions_model(spark, sample).collect()
    baseline_error = sum_absolute_errors(
        predictions, "baseline_conversions", "conversions"
    )
    assert (
        sum_absolute_errors(predictions, "predicted_conversions", "conversions")
        < 0.85 * baseline_error
    )

    holdout_dates = {row.date_day for row in predictions}
    masked_rows = (
        (
            {**row, "conversions": row["conversions"] and 1.0}
            if row["report_date"] in holdout_dates
            else row
        )
        for row in read_raw_rows(sample, "meta_ads_daily")
    )
    refit_df = queries.expected_conversions_model(
        spark, write_raw_tables(tmp_path, meta_ads_daily=masked_rows)
    )
    assert_same_rows(
        refit_df.drop("conversions"), [(*row[:3], *row[4:]) for row in predictions]
    )


def test_overrun_risk_covers_recently_ended_campaigns(spark, folder):
    actual = queries.budget_overrun_risk(spark, folder).collect()
    expected = query_reference_rows(folder, "exact_fact", RECENT_OUTCOMES_SQL)
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row.risk <= 1 for row in actual)


def test_overrun_risk_has_high_holdout_auc(spark):
    predictions = queries.budget_overrun_risk(spark, get_sample_dir("sf0.1")).collect()
    positive_scores = [row.risk for row in predictions if row.over_budget]
    negative_scores = [row.risk for row in predictions if not row.over_budget]
    assert min(len(positive_scores), len(negative_scores)) >= 30
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.8


def test_segments_match_reference_shares_and_form_compact_clusters(spark, folder):
    actual = queries.campaign_segments(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        query_reference_rows(folder, "exact_fact", SPEND_SHARES_SQL),
    )
    points = np.array([row[1:4] for row in actual])
    labels = np.array([row.segment for row in actual])
    assert set(labels) <= set(range(5))
    if len(actual) >= 100:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        assert distances.min(axis=1).sum() < 0.5 * points.var(axis=0).sum() * len(
            points
        )


def test_identical_campaigns_form_one_segment(spark, tmp_path):
    days = [{"report_date": day(offset), "spend_usd": 1.0} for offset in range(14)]
    rows = [{**row, "campaign_id": campaign} for row in days for campaign in (1, 2)]
    actual = queries.campaign_segments(
        spark, write_raw_tables(tmp_path, meta_ads_daily=rows)
    )
    assert_same_rows(actual, [(campaign, 1.0, 2 / 7, 0.5, 0) for campaign in (1, 2)])


def test_marketing_mix_recovers_simulated_response(spark):
    rng, num_days = np.random.default_rng(1), 210
    meta, google = rng.gamma(2, 500, size=(2, num_days // 5)).repeat(5, axis=1)
    adstock = pd.Series(meta).ewm(alpha=0.4, adjust=False).mean().to_numpy()
    effect = 800 * adstock / (adstock + meta.mean())
    visits = (
        1000 + 200 * (np.arange(num_days) % 7 > 4) + effect + rng.normal(0, 5, num_days)
    )
    rows = [
        (region, day(n), None if n % 17 == 3 else visits[n], meta[n], google[n])
        for region, day_count in {"East": num_days, "Too new": 30}.items()
        for n in range(day_count)
    ]
    daily_df = create_df(spark, REGION_DAYS_SCHEMA, rows)
    actual = marketing_mix.estimate_platform_contributions(daily_df).orderBy(
        "region", "platform"
    )
    east_google, east_meta, _, new_region_meta = actual.collect()
    assert (east_meta.status, new_region_meta.status, new_region_meta.days) == (
        "fitted",
        "too_few_days",
        28,
    )
    assert new_region_meta.spend_usd == pytest.approx(
        meta[:30].sum() - meta[3] - meta[20]
    )
    assert {new_region_meta[name] for name in marketing_mix.ESTIMATE_COLUMNS} == {None}
    assert east_meta.carryover_rate == pytest.approx(0.6)
    assert east_meta.visit_share == pytest.approx(effect.sum() / visits.sum(), rel=0.05)
    assert east_meta.holdout_error < 0.2 * east_meta.seasonal_holdout_error
    assert east_google.visit_share < 0.01


def test_marketing_mix_reports_wide_intervals_for_collinear_spend(spark):
    rng = np.random.default_rng(2)
    spend = rng.gamma(2, 500, size=140)
    visits = 1000 + 800 * spend / (spend + spend.mean()) + rng.normal(0, 20, len(spend))
    rows = [
        (region, day(n), visits[n], spend[n], factor * spend[n])
        for region, factor in {"Both": 1, "One": 0}.items()
        for n in range(len(spend))
    ]
    fitted = marketing_mix.estimate_platform_contributions(
        create_df(spark, REGION_DAYS_SCHEMA, rows)
    )
    *collinear, zero_spend, single_platform = fitted.orderBy(
        "region", "platform"
    ).collect()
    assert all(row.visit_share_high - row.visit_share_low > 0.15 for row in collinear)
    assert single_platform.visit_share_high - single_platform.visit_share_low < 0.05
    assert zero_spend.contributed_visits == 0 and zero_spend.carryover_rate is None


def test_marketing_mix_returns_one_row_per_measured_region_and_platform(spark, folder):
    actual = queries.marketing_mix_model(spark, folder).collect()
    assert_same_rows([row[:2] for row in actual], run_sql(folder, MEASURED_REGIONS_SQL))
    fitted = [row for row in actual if row.days >= marketing_mix.MIN_DAYS]
    assert all(
        row.contributed_visits >= 0 and 0 <= row.r_squared <= 1 for row in fitted
    )


def test_daily_region_series_scales_up_visits_for_missing_markets(spark):
    visit_rows = [(1, day(0), 10), (1, day(1), 20), (1, day(3), 30)]
    visit_rows += [(2, day(0), 40), (2, day(3), 120)]
    markets_df = create_df(
        spark, "dma_code BIGINT, date_day DATE, visits BIGINT", visit_rows
    )
    spend_rows = [("National", day(0), "meta", 5.0), ("East", day(0), "meta", 2.0)]
    spend_rows += [("East", day(2), "google", 3.0), ("West", day(1), "meta", 99.0)]
    wide_df = create_df(
        spark,
        "region STRING, date_day DATE, platform STRING, spend_usd DOUBLE",
        spend_rows,
    )
    actual = marketing_mix.build_daily_region_series(
        wide_df, markets_df.selectExpr("*", "'East' AS region")
    )
    expected = [
        (50.0, 7.0, 0.0),
        (100.0, 0.0, 0.0),
        (None, 0.0, 3.0),
        (150.0, 0.0, 0.0),
    ]
    assert_same_rows(
        actual, [("East", day(n), *metrics) for n, metrics in enumerate(expected)]
    )


def test_bootstrap_resamples_campaigns_independently_at_scale(spark):
    fact_df = spark.range(10_000).selectExpr(
        "id AS campaign_id",
        f"DATE '{day(0)}' AS date_day",
        "'meta' AS platform",
        "double(id % 2 * 20) AS spend_usd",
        "1D AS conversions",
    )
    actual = bootstrap.bootstrap_cpa_intervals(fact_df).first()
    assert (actual.campaigns, actual.cpa_usd) == (10_000, 10)
    assert actual.cpa_high - actual.cpa_low == pytest.approx(
        2 * 1.96 * 10 / 100, rel=0.15
    )


@pytest.mark.parametrize("ended", [0, 3])
def test_overrun_risk_uses_only_first_week_spend_with_little_or_no_training_data(
    spark, ended
):
    recent = {10: (1.0, 0.0), 11: (1.0, 500.0), 12: (90.0, 0.0)}
    spends = dict.fromkeys(range(ended), (200.0, 0.0)) | recent
    start_offsets = {campaign: 100 * (campaign in recent) for campaign in spends}
    plans_df = create_df(
        spark,
        "campaign_id BIGINT, campaign_start_date DATE, campaign_end_date DATE, budget_usd DOUBLE",
        [
            (campaign, day(start), day(start + 13), 100.0)
            for campaign, start in start_offsets.items()
        ],
    )
    rows = [
        (c, day(start_offsets[c] + offset), usd)
        for c in spends
        for offset, usd in zip((0, 13), spends[c])
    ]
    fact_df = create_df(
        spark, "campaign_id BIGINT, date_day DATE, spend_usd DOUBLE", rows
    )
    low_spender, late_spender, early_spender = (
        overrun.predict_overrun_risk(fact_df, plans_df).orderBy("campaign_id").collect()
    )
    assert (
        late_spender.over_budget
        and 0 < low_spender.risk == late_spender.risk < early_spender.risk < 1
    )
