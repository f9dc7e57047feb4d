import os
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from lapse.functions.columns import ratio_half_up


def half_up(n: int, m: int) -> float:
    q = Fraction(200 * n + m, 2 * m)
    return float((q.numerator // q.denominator)) / 100


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_ratio_rounds_the_exact_quotient_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, m bigint")
    got = [r[0] for r in df.select(ratio_half_up("n", "m")).collect()]
    assert got == [half_up(n, m) for n, m in pairs]


def test_ratio_ties_and_zero_denominator(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (5, 0), (0, 3)], "n bigint, m bigint")
    assert [r[0] for r in df.select(ratio_half_up("n", "m")).collect()] == [0.58, 0.13, None, 0.0]
