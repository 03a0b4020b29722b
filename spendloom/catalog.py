"""Registry of named queries. Each takes a session and a table directory and returns a DataFrame."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import queries as jobs
from spendloom.models import queries as models
from spendloom.plans import queries as plans
from spendloom.quality import queries as quality
from spendloom.reports import queries as reports
from spendloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, reports, quality, models, jobs, streaming)
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
