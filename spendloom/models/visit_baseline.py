"""Model expected store visits as a market level times a day effect, allowing for missing days.

Uses iterative proportional fitting. Market levels stay distributed; only the day effects, one
value per date, are collected to the driver between iterations.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.literals import array_literal_sql
from spendloom.models.observations import aggregate_market_days
from spendloom.storage.scratch import checkpoint

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 2000
_ANDERSON_HISTORY_SIZE = 50


def fit_baseline(visits: DataFrame) -> DataFrame:
    """Compute ``expected_visits`` and ``visit_index`` for each market-day with positive visits.

    Expected visits sum to the actual totals for every market and every date.
    """
    epoch_days = visits.selectExpr("unix_date(date_day) AS number").dropna().distinct()
    dates = sorted(row.number for row in epoch_days.collect())
    date_index_sql = f"int(array_position({array_literal_sql(dates, 'INT')}, unix_date(date_day)) - 1)"
    market_days = aggregate_market_days(visits).where("visits > 0")
    # Store each market's days in one array, bounded by the date range, so that iterations do not
    # need to shuffle by market.
    markets = checkpoint(
        market_days.withColumn("slot", F.expr(date_index_sql))
        .groupBy("dma_code")
        .agg(
            F.expr("sum(visits) AS total"),
            F.expr("collect_list(struct(slot, date_day, visits)) AS days"),
        )
    )
    daily_visits = sorted(
        markets.selectExpr("inline(days)").groupBy("slot").sum("visits").collect()
    )
    if not daily_visits:
        return market_days.selectExpr(
            "*", "double(visits) AS expected_visits", "1D AS visit_index"
        )
    date_indices, day_totals = np.array(daily_visits).T

    def apply_effects(log_effects: np.ndarray) -> DataFrame:
        effects = np.zeros(len(dates))
        effects[date_indices] = np.exp(log_effects)
        return _with_factors(markets, effects)

    def update_effects(log_effects: np.ndarray) -> np.ndarray:
        levels = sorted(
            apply_effects(log_effects).groupBy("slot").sum("level").collect()
        )
        return np.log(day_totals / np.array([level for _, level in levels]))

    return (
        apply_effects(_solve_fixed_point(update_effects, np.zeros(len(date_indices))))
        .selectExpr(
            "dma_code", "date_day", "visits", "level * effect AS expected_visits"
        )
        .selectExpr("*", "visits / expected_visits AS visit_index")
    )


def _with_factors(markets: DataFrame, effects: np.ndarray) -> DataFrame:
    """Explode markets into market-days with the day ``effect`` and the market ``level``.

    The level is scaled so that the market's expected visits sum to its actual total.
    """
    effects_sql = array_literal_sql(effects.tolist())
    exposure_sql = f"aggregate(days, 0D, (sum, day) -> sum + {effects_sql}[day.slot])"
    return (
        markets.selectExpr("dma_code", "days", f"total / {exposure_sql} AS level")
        .selectExpr("dma_code", "level", "inline(days)")
        .selectExpr("*", f"{effects_sql}[slot] AS effect")
    )


def _solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Iterate ``update_fn`` to convergence using Anderson acceleration.

    Plain fixed-point iteration converges slowly when markets share few dates, so the solver
    extrapolates from recent iterations. If an extrapolation overshoots, it restarts from a plain
    step.
    """
    iterates: deque[np.ndarray] = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    residuals: deque[np.ndarray] = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        updated = update_fn(point)
        residual = updated - point
        if np.abs(residual).max() < _TOLERANCE:
            return updated
        if len(residuals) > 1 and np.linalg.norm(residual) > 2 * np.linalg.norm(
            residuals[-1]
        ):
            point = iterates[-1]
            iterates.clear()
            residuals.clear()
            continue
        iterates.append(updated)
        residuals.append(residual)
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual, rcond=None)[0]
        correction = -np.diff(iterates, axis=0).T @ weights
        point = updated + correction / max(1, np.abs(correction).max())
    raise ArithmeticError(
        f"the visit baseline did not settle in {_MAX_ITERATIONS} passes"
    )
