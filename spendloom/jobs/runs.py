"""Three full-refresh pipelines that differ in how they enforce quality checks.

``loader`` populates the run's raw layer. It can be any loader from ``spendloom.jobs.load`` with its
input bound, such as ``partial(load_extracts, landing=path)``. Passing the ``run_id`` of an
interrupted run resumes it, reusing the tables it already completed.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Row

from spendloom.jobs.build import build_marts
from spendloom.jobs.load import load_seeds
from spendloom.jobs.views import register_views
from spendloom.plans.star import Star
from spendloom.quality import checks
from spendloom.sources.tables import Tables
from spendloom.storage.concurrency import run_concurrently
from spendloom.storage.warehouse import Run, Warehouse

Loader = Callable[[Run], None]


@dataclass(frozen=True)
class RunResult:
    """A completed run and its quality check results."""

    run: Run
    results: list[Row]

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.results)


def refresh(
    warehouse: Warehouse,
    loader: Loader,
    seeds: Tables | None = None,
    run_id: str | None = None,
) -> Run:
    """Replace the raw tables and rebuild all marts without running quality checks."""
    run = _load_and_build(warehouse, loader, seeds, run_id)
    run.publish()
    return run


def deploy(
    warehouse: Warehouse,
    loader: Loader,
    seeds: Tables | None = None,
    run_id: str | None = None,
) -> RunResult:
    """Set up every layer, register the views and run all six checks.

    A failed check does not trigger a rollback, so the initial load can be inspected.
    """
    warehouse.create_layers()
    run = refresh(warehouse, loader, seeds, run_id)
    _, run_result = run_concurrently(
        run.spark,
        [
            partial(register_views, run),
            partial(_run_quality_checks, run, checks.ALL_CHECKS),
        ],
    )
    return run_result


def run_with_quality_gate(
    warehouse: Warehouse,
    loader: Loader,
    seeds: Tables | None = None,
    run_id: str | None = None,
    gate: Sequence[checks.Check] = checks.STRUCTURAL_CHECKS,
) -> RunResult:
    """Load, build and validate, then publish all tables atomically only if the gate passes."""
    run_result = _run_quality_checks(
        _load_and_build(warehouse, loader, seeds, run_id), gate
    )
    if run_result.passed:
        run_result.run.publish()
    else:
        warehouse.abandon(run_result.run.run_id)
    return run_result


def _load_and_build(
    warehouse: Warehouse, loader: Loader, seeds: Tables | None, run_id: str | None
) -> Run:
    run = warehouse.start_run(run_id)
    with run.step("load"):
        run_concurrently(
            run.spark, [partial(loader, run), partial(load_seeds, run, seeds)]
        )
    build_marts(run, raw=run)
    return run


def _run_quality_checks(run: Run, gate: Sequence[checks.Check]) -> RunResult:
    # Raise inside the step so that the names of failed checks are recorded in the run history.
    with suppress(checks.QualityError), run.step("test"):
        results = checks.build_check_report(Star(run), gate).collect()
        checks.enforce_checks(results)
    return RunResult(run, results)
