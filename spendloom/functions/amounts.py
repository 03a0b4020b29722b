"""Exact arithmetic on money and other reported amounts.

Tables store decimal amounts as doubles: two decimal places for dollars after staging, up to six
for anything a platform reports. Adding or rounding these doubles directly would make results
depend on row order and would round half cents inconsistently. These functions use fixed-point
cents or micros (millionths) in 64-bit integers, which is exact and much cheaper than wide decimals,
and return the double nearest to the exact result. Ties round away from zero.

Every operand is a column name or an SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below these limits a double converts exactly to micros, and a product of micros fits in 64 bits.
_SAFE_FACTOR = 1e9
_SAFE_PRODUCT = 9e6


def _to_scaled_bigint_sql(amount: str, scale_factor: int) -> str:
    return f"CAST(rint(({amount}) * {scale_factor}) AS BIGINT)"


def _to_decimal_sql(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(28, 6))"


def _divide_and_round_sql(numerator: str, divisor: int) -> str:
    """Build SQL for rounded integer division by an even divisor, without intermediate overflow."""
    return (
        f"(({numerator}) DIV {divisor} + ({numerator}) % {divisor} DIV {divisor // 2})"
    )


def _null_unless_sql(amount: str, where: str | None) -> str:
    return f"if({where}, {amount}, NULL)" if where else amount


def to_cents(dollars: str) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return F.expr(_to_scaled_bigint_sql(dollars, 100))


def to_micros(amount: str) -> Column:
    """Convert an amount with at most six decimal places to integer micros."""
    return F.expr(_to_scaled_bigint_sql(amount, 10**6))


def as_decimal(amount: str) -> Column:
    """Cast an amount to decimal; intended for exact window sums over a few totals."""
    return F.expr(_to_decimal_sql(amount))


def micros_to_dollars(micros: str) -> Column:
    """Convert micros to dollars, rounded to cents."""
    return F.expr(f"{_divide_and_round_sql(micros, 10**4)} / 100")


def convert_to_dollars(amount: str, usd_per_unit: str) -> Column:
    """Apply an exchange rate and round to cents, falling back to decimals for very large values."""
    product = f"{_to_scaled_bigint_sql(amount, 10**6)} * {_to_scaled_bigint_sql(usd_per_unit, 10**6)}"
    return F.expr(
        f"""CASE WHEN greatest(abs({amount}), abs({usd_per_unit})) >= {_SAFE_FACTOR}D
                   OR abs(({amount}) * ({usd_per_unit})) >= {_SAFE_PRODUCT}D
            THEN CAST(round(CAST({amount} AS DECIMAL(24, 6))
                          * CAST({usd_per_unit} AS DECIMAL(13, 6)), 2) AS DOUBLE)
            ELSE {_divide_and_round_sql(product, 10**10)} / 100 END"""
    )


def sum_cents(dollars: str, where: str | None = None) -> Column:
    """Sum dollars as integer cents, optionally filtered by ``where``; null if all are null."""
    return F.expr(
        f"sum({_to_scaled_bigint_sql(_null_unless_sql(dollars, where), 100)})"
    )


def sum_dollars(dollars: str, where: str | None = None) -> Column:
    """Sum like :func:`sum_cents`, but return dollars."""
    return F.expr(
        f"sum({_to_scaled_bigint_sql(_null_unless_sql(dollars, where), 100)}) / 100"
    )


def sum_amounts(amount: str, where: str | None = None) -> Column:
    """Sum amounts with up to six decimal places; null if all are null.

    Integer and fractional parts are summed separately, so that trillions of rows do not overflow.
    """
    amount = _null_unless_sql(amount, where)
    fraction_micros = _to_scaled_bigint_sql(f"({amount}) - floor({amount})", 10**6)
    return F.expr(f"(sum(floor({amount})) * 1e6 + sum({fraction_micros})) / 1e6")


def subtract_amounts(amount: str, other: str, places: int = 6) -> Column:
    """Subtract ``other`` from ``amount`` as decimals to avoid floating-point error."""
    return F.expr(
        f"CAST(round({_to_decimal_sql(amount)} - {_to_decimal_sql(other)}, {places}) AS DOUBLE)"
    )


def round_amount(amount: str, places: int = 2) -> Column:
    """Round an amount using decimal arithmetic."""
    return F.expr(f"CAST(round({_to_decimal_sql(amount)}, {places}) AS DOUBLE)")


def safe_divide(numerator: str, divisor: str) -> Column:
    """Divide without rounding; null if either operand is null or the divisor is 0."""
    return F.expr(f"try_divide(double({numerator}), double({divisor}))")


def rounded_ratio(numerator: str, divisor: str, places: int = 2) -> Column:
    """Divide with exact rounding; null if either operand is null or the divisor is 0."""
    return _rounded_quotient(_to_decimal_sql(numerator), divisor, places, times=1)


def percent_of(part: str, whole: str) -> Column:
    """Return ``100 * part / whole``, exactly rounded to 0.1; null if ``whole`` is null or 0."""
    return _rounded_quotient(_to_decimal_sql(part), whole, places=1, times=100)


def percent_change(new: str, old: str) -> Column:
    """Return ``100 * (new - old) / old``, exactly rounded to 0.1; null if ``old`` is null or 0."""
    return _rounded_quotient(
        f"{_to_decimal_sql(new)} - {_to_decimal_sql(old)}", old, places=1, times=100
    )


def _rounded_quotient(
    decimal_numerator: str, divisor: str, places: int, times: int
) -> Column:
    # Decimal division rounds implicitly, so truncate to one extra digit to avoid double rounding.
    scaled = f"(({decimal_numerator}) * {times * 10 ** (places + 1)})"
    safe_divisor = f"nullif({_to_decimal_sql(divisor)}, 0)"
    truncated = (
        f"({scaled} - {scaled} % {safe_divisor}) / {safe_divisor} * 1e-{places + 1}BD"
    )
    return F.expr(f"CAST(round({truncated}, {places}) AS DOUBLE)")
