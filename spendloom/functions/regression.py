"""Least-squares aggregates that return null, never NaN or an error, on degenerate input.

Arguments are column names or SQL expressions. Rows where either value is null are ignored. Zero
variance is detected by comparing min and max, which is unaffected by floating-point error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_variance_sql(column: str, other_column: str) -> str:
    paired_value = f"nvl2({other_column}, {column}, NULL)"
    return f"min({paired_value}) < max({paired_value})"


def slope(y: str, x: str) -> Column:
    """Return the slope b in ``y = a + b * x``; null if x is constant, else exactly 0 if y is."""
    return F.expr(
        f"CASE WHEN {_has_variance_sql(x, y)} THEN if({_has_variance_sql(y, x)}, regr_slope({y}, {x}), 0) END"
    )


def correlation(y: str, x: str) -> Column:
    """Return the Pearson correlation; null if either variable is constant."""
    pearson = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return F.expr(
        f"CASE WHEN {_has_variance_sql(x, y)} AND {_has_variance_sql(y, x)} THEN least(1, greatest(-1, {pearson})) END"
    )
