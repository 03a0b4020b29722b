"""Test monetary arithmetic against exact results from Python's Decimal and Fraction."""

import math
from decimal import Decimal
from fractions import Fraction
from random import Random

from spendloom.functions import amounts
from spendloom.functions.regression import correlation, slope
from tests.support import create_df, to_tuples


def exact(value: float) -> Fraction:
    return Fraction(Decimal(repr(value)))


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (magnitude if value >= 0 else -magnitude) / 10**places


def generate_amounts(count: int, max_digits: int, seed: int) -> list[float]:
    rng = Random(seed)
    limits = (10 ** rng.randint(1, max_digits) for _ in range(count))
    return [rng.randint(-limit, limit) / 10 ** rng.randint(0, 6) for limit in limits]


def test_currency_conversion_is_exact_for_half_cents_and_large_amounts(spark):
    pairs = [
        (1.5, 1.29),
        (1.005, 1.0),
        (-1.005, 1.0),
        (2e9 + 0.5, 0.01),
        (1e15, 0.000039),
    ]
    pairs += zip(generate_amounts(3000, 11, seed=1), generate_amounts(3000, 3, seed=2))
    df = create_df(spark, "amount DOUBLE, rate DOUBLE", pairs)
    actual = to_tuples(df.select("*", amounts.convert_to_dollars("amount", "rate")))
    assert [dollars for *_, dollars in actual[:3]] == [1.94, 1.01, -1.01]
    for amount, rate, dollars in actual:
        assert dollars == round_half_away_from_zero(exact(amount) * exact(rate), 2), (
            amount,
            rate,
        )


def test_micros_round_to_nearest_cent_without_overflow(spark):
    micros = [2_675_000, 4_999, 5_000, -5_000, -4_999, 2**63 - 1, -(2**63), None]
    df = create_df(spark, "micros BIGINT", zip(micros))
    expected = [
        value and round_half_away_from_zero(Fraction(value, 10**6), 2)
        for value in micros
    ]
    assert to_tuples(df.select(amounts.micros_to_dollars("micros"))) == list(
        zip(expected)
    )


def test_sums_are_exact_regardless_of_partitioning(spark):
    values = generate_amounts(5000, 7, seed=3)
    df = create_df(spark, "value DOUBLE", zip([*values, None]))
    for num_partitions in (1, 7):
        total = (
            df.repartition(num_partitions).agg(amounts.sum_amounts("value")).first()[0]
        )
        assert total == float(sum(map(exact, values)))


def test_safe_divide_returns_null_when_divisor_sums_to_zero(spark):
    df = create_df(spark, "value DOUBLE", zip([0.1, 0.2, -0.3]))
    total_df = df.agg(amounts.sum_amounts("value").alias("total"))
    assert total_df.select(amounts.safe_divide("1", "total")).first()[0] is None


def test_sums_of_nulls_are_null(spark):
    df = create_df(spark, "value DOUBLE", [(None,)])
    totals_df = df.agg(amounts.sum_amounts("value"), amounts.sum_dollars("value"))
    assert to_tuples(totals_df) == [(None, None)]


def test_ratios_and_percentages_are_exact(spark):
    pairs = [(1.005, 1.0), (-0.01, 2.0), (1.0, 0.0), (100.05, 100.0), (1e12, 0.001)]
    pairs += zip(generate_amounts(2000, 5, seed=4), generate_amounts(2000, 3, seed=5))
    ratio_funcs = (amounts.rounded_ratio, amounts.percent_of, amounts.percent_change)
    df = create_df(spark, "a DOUBLE, b DOUBLE", pairs)
    for a, b, *actual in to_tuples(
        df.select("*", *(func("a", "b") for func in ratio_funcs))
    ):
        expected = [None] * 3
        if b:
            ratio = exact(a) / exact(b)
            expected = [
                round_half_away_from_zero(ratio, 2),
                *(round_half_away_from_zero(100 * r, 1) for r in (ratio, ratio - 1)),
            ]
        assert actual == expected, (a, b)


def test_undefined_regression_stats_are_null_for_constant_input(spark):
    points = [
        ("line", 1.0, 3.0),
        ("line", 2.0, 5.0),
        ("line", 9.0, None),
        ("single", 1.0, 1.0),
    ]
    points += [("flat x", 0.1, y) for y in (1.0, 2.0, 4.0)]
    points += [("flat y", x, 0.1) for x in (1.0, 2.0, 4.0)]
    grouped = create_df(spark, "kind STRING, x DOUBLE, y DOUBLE", points).groupBy(
        "kind"
    )
    assert sorted(to_tuples(grouped.agg(slope("y", "x"), correlation("y", "x")))) == [
        ("flat x", None, None),
        ("flat y", 0.0, None),
        ("line", 2.0, 1.0),
        ("single", None, None),
    ]
