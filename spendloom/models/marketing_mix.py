"""Marketing mix model estimating each platform's contribution to regional store visits.

Daily visits are modelled as a baseline with weekday, trend and yearly terms, plus a saturating
response to each platform's adstock (spend with carryover). Spark aggregates the feeds to one row
per region and date. Each region's series is bounded by the date range and fitted in a single task.

Spend tends to be collinear across platforms, so very different attributions fit almost equally
well and the single best fit is mostly noise. The model therefore weights every candidate by its
likelihood and reports the posterior mean with a credible interval.
"""

import sys
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.timelines import forward_fill
from spendloom.plans.answers import add_regional_spend

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLATFORMS = ("meta", "google")
HOLDOUT_DAYS = 14
MIN_DAYS = 56

# Candidate response shapes as (daily carryover rate, half-saturation point) pairs. The
# half-saturation point is expressed as a multiple of mean daily spend.
RESPONSE_SHAPE_GRID = np.array(
    list(product((0, 0.2, 0.35, 0.5, 0.6, 0.7, 0.8, 0.9), (0.25, 1, 4, 16)))
)
# Candidate shares of total visits. The grid is denser near 0, so the prior favours small shares.
SHARE_GRID = np.linspace(0, 1, 61) ** 2

ESTIMATE_COLUMNS = (
    *("carryover_rate", "half_saturation_usd", "contributed_visits"),
    *("visit_share", "visit_share_low", "visit_share_high"),
    *("r_squared", "holdout_error", "seasonal_holdout_error"),
)
RESULT_SCHEMA = (
    "region STRING, platform STRING, status STRING, days BIGINT, spend_usd DOUBLE, "
    + (", ".join(f"{name} DOUBLE" for name in ESTIMATE_COLUMNS))
)


def build_daily_region_series(wide: DataFrame, market_days: DataFrame) -> DataFrame:
    """Return ``visits`` and spend per platform for every date in each region's observed range.

    Visits from ``market_days_with_region`` are scaled up to account for markets missing on that
    date, based on their mean visits, so that a gap in the feed is not mistaken for a drop in
    traffic. Visits are null on dates with no observed markets.
    """
    market_window = Window.partitionBy("dma_code")
    market_stats = {
        "usual": F.avg("visits").over(market_window),
        "days": F.count("*").over(market_window),
    }
    observed = (
        market_days.withColumns(market_stats)
        .groupBy("region", "date_day")
        .agg(
            F.expr("try_divide(sum(visits), sum(usual)) AS busyness"),
            F.expr("sum(usual / days) AS part_of_size"),
        )
        .withColumn("size", F.sum("part_of_size").over(Window.partitionBy("region")))
    )
    date_spine = forward_fill(observed, ["region"], "date_day").selectExpr(
        "region", "as_of AS date_day", "if(age = 0, busyness * size, NULL) AS visits"
    )
    spend_cols = [f"{platform}_spend_usd" for platform in PLATFORMS]
    days = add_regional_spend(wide, date_spine, "date_day").select(
        *date_spine.columns, *spend_cols
    )
    return days.fillna(0, spend_cols)


def estimate_platform_contributions(days: DataFrame) -> DataFrame:
    """Estimate the response curve and contributed visits per region and platform.

    ``days`` is the output of :func:`build_daily_region_series`.

    ``visit_share_low`` and ``visit_share_high`` bound a 90% credible interval. ``holdout_error``
    is the out-of-sample absolute error relative to actual visits (WAPE) over the last two observed
    weeks, and ``seasonal_holdout_error`` is the same metric for a model without spend. Trust the
    attribution only if the former is lower. The effect of a platform with constant spend is not
    identifiable, so it gets a zero share and no shape parameters. ``status`` is 'fitted', or
    'too_few_days' for a region with under eight observed weeks, which reports days and spend but
    no estimates.
    """
    # Repartition explicitly because each region is small but expensive to fit.
    partitioned = days.repartition(
        days.sparkSession.sparkContext.defaultParallelism, "region"
    )
    fitted = partitioned.groupBy("region").applyInPandas(_fit_region, RESULT_SCHEMA)
    return fitted.selectExpr(
        "*", "try_divide(spend_usd, contributed_visits) AS cost_per_visit_usd"
    )


@dataclass(frozen=True)
class _EffectPosterior:
    """Posterior distribution of one platform's effect.

    ``chances`` holds probabilities indexed by response shape and visit share. ``visits`` holds the
    posterior mean of the platform's daily contributed visits.
    """

    chances: np.ndarray
    visits: np.ndarray

    def share_at(self, quantile: float) -> float:
        return SHARE_GRID[self.chances.sum(axis=0).cumsum().searchsorted(quantile)]

    def shape(self) -> np.ndarray:
        return (
            self.chances.sum(axis=1) @ RESPONSE_SHAPE_GRID
            if self.visits.any()
            else np.full(2, np.nan)
        )


def _fit_region(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date_day")
    is_observed = days["visits"].notna().to_numpy()
    visits = days["visits"].to_numpy()[is_observed]
    spends = [
        days[f"{platform}_spend_usd"].to_numpy().clip(min=0) for platform in PLATFORMS
    ]
    can_fit = len(visits) >= MIN_DAYS
    estimates = (
        _compute_platform_estimates(visits, spends, is_observed)
        if can_fit
        else [{} for _ in PLATFORMS]
    )
    return pd.DataFrame(estimates, columns=ESTIMATE_COLUMNS, dtype=float).assign(
        region=days["region"].iloc[0],
        platform=PLATFORMS,
        status="fitted" if can_fit else "too_few_days",
        days=len(visits),
        spend_usd=[spend[is_observed].sum() for spend in spends],
    )


def _compute_platform_estimates(
    visits: np.ndarray, spends: list[np.ndarray], is_observed: np.ndarray
) -> list[dict]:
    """Compute the ``ESTIMATE_COLUMNS`` values for each platform.

    ``spends`` covers all days, while ``visits`` covers observed days only.
    """
    regressors = _build_seasonal_regressors(np.flatnonzero(is_observed))
    responses = [_compute_spend_responses(spend)[is_observed] for spend in spends]
    n_train = len(visits) - HOLDOUT_DAYS

    def compute_holdout_error(effects: list[_EffectPosterior]) -> float:
        residuals = _compute_seasonal_residuals(
            visits - sum(effect.visits for effect in effects), regressors, n_train
        )
        return _share_of_total(np.abs(residuals[n_train:]), visits[n_train:])

    effects = _fit_effect_posteriors(visits, regressors, responses, len(visits))
    residuals = _compute_seasonal_residuals(
        visits - sum(effect.visits for effect in effects), regressors, len(visits)
    )
    fit_metrics = {
        "r_squared": 1 - _share_of_total(residuals**2, (visits - visits.mean()) ** 2),
        "holdout_error": compute_holdout_error(
            _fit_effect_posteriors(visits, regressors, responses, n_train)
        ),
        "seasonal_holdout_error": compute_holdout_error([]),
    }
    return [
        {
            **fit_metrics,
            "carryover_rate": effect.shape()[0],
            "half_saturation_usd": effect.shape()[1] * spend.mean(),
            "contributed_visits": effect.visits.sum(),
            "visit_share": _share_of_total(effect.visits, visits),
            "visit_share_low": effect.share_at(0.05),
            "visit_share_high": effect.share_at(0.95),
        }
        for spend, effect in zip(spends, effects)
    ]


def _share_of_total(part: np.ndarray, total: np.ndarray) -> float:
    return part.sum() / total.sum() if total.sum() else np.nan


def _build_seasonal_regressors(day_index: np.ndarray) -> np.ndarray:
    """Build a design matrix of weekday indicators, a linear trend and yearly Fourier terms."""
    angle = 2 * np.pi * day_index / 365.25
    return np.column_stack(
        [np.eye(7)[day_index % 7], angle, np.sin(angle), np.cos(angle)]
    )


def _compute_seasonal_residuals(
    values: np.ndarray, regressors: np.ndarray, n_train: int
) -> np.ndarray:
    """Fit the seasonal regressors on the first ``n_train`` values and return all residuals."""
    return (
        values - regressors @ np.linalg.lstsq(regressors[:n_train], values[:n_train])[0]
    )


def _compute_spend_responses(spend: np.ndarray) -> np.ndarray:
    """Return the daily saturated adstock in ``[0, 1)``, with one column per response shape."""
    series = pd.Series(spend)
    adstock = np.array(
        [
            series.ewm(alpha=1 - rate, adjust=False).mean()
            for rate in RESPONSE_SHAPE_GRID[:, 0]
        ]
    ).T
    return adstock / (adstock + RESPONSE_SHAPE_GRID[:, 1] * (spend.mean() or 1))


def _fit_effect_posteriors(
    visits: np.ndarray,
    regressors: np.ndarray,
    responses: list[np.ndarray],
    n_train: int,
) -> list[_EffectPosterior]:
    """Fit the effect posteriors of both platforms on the first ``n_train`` days."""

    def deseasonalize(values: np.ndarray) -> np.ndarray:
        return _compute_seasonal_residuals(values, regressors, n_train)[:n_train]

    def scale_to_total_visits(response: np.ndarray) -> np.ndarray:
        has_variation = np.abs(deseasonalize(response)).max() > 1e-9
        return response * (
            visits[:n_train].sum() / response[:n_train].sum(axis=0)
            if has_variation
            else 0
        )

    scaled = [scale_to_total_visits(response) for response in responses]
    target, x1, x2 = map(deseasonalize, (visits, *scaled))
    # Expand each candidate pair's squared error into dot products. Axes: shape, share, shape, share.
    platform_terms = [
        np.outer((x**2).sum(axis=0), SHARE_GRID**2)
        - 2 * np.outer(target @ x, SHARE_GRID)
        for x in (x1, x2)
    ]
    sse = np.einsum("ab,i,j->aibj", 2 * x1.T @ x2, SHARE_GRID, SHARE_GRID)
    sse += np.add.outer(platform_terms[0] + target @ target, platform_terms[1])
    sse += np.where(np.add.outer(SHARE_GRID, SHARE_GRID) > 1, np.inf, 0)[:, None, :]

    a, i, b, j = np.unravel_index(sse.argmin(), sse.shape)
    variance = _estimate_error_variance(
        target - SHARE_GRID[i] * x1[:, a] - SHARE_GRID[j] * x2[:, b]
    )
    weights = np.exp((sse.min() - sse) / (2 * variance))
    marginals = (
        weights.sum(axis=other_axes) / weights.sum() for other_axes in ((2, 3), (0, 1))
    )
    return [
        _EffectPosterior(probs, response @ probs @ SHARE_GRID)
        for probs, response in zip(marginals, scaled)
    ]


def _estimate_error_variance(residuals: np.ndarray) -> float:
    """Estimate the residual variance, inflated to account for lag-1 autocorrelation."""
    variance = max((residuals**2).mean(), 1e-12)
    autocorrelation = np.clip(
        (residuals[1:] * residuals[:-1]).mean() / variance, 0, 0.95
    )
    return variance * (1 + autocorrelation) / (1 - autocorrelation)
