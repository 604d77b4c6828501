"""Tests for half-even and half-up rounding and for exact aggregates."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketbars.functions import money

_AMOUNTS = st.integers(-(10**10), 10**10).map(
    lambda thousandths: thousandths * 5 / 1000
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(_AMOUNTS, _AMOUNTS), min_size=40, max_size=60))
def test_differences_round_half_even_and_stored_values_round_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double")
    rounded_df = df.select(
        "a", "b", money.rounded_difference("a", "b"), money.to_money("a")
    )
    for a, b, difference, stored in rounded_df.collect():
        assert difference == np.round(a - b, 2)
        assert stored == Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_overflow_check_matches_money_type_range(spark):
    in_range = [math.nextafter(99_999_999.995, 0), -99_999_999.994, 0.0]
    out_of_range = [99_999_999.995, -1e300, math.inf]
    df = spark.createDataFrame(
        list(zip([*in_range, *out_of_range, math.nan, None])), "a double"
    )
    flags_df = df.select(money.overflows_money_type("a"), money.to_money("a").isNull())
    assert (
        flags_df.collect()
        == [(False, False)] * 3 + [(True, True)] * 3 + [(False, True)] * 2
    )


def test_exact_mean_avoids_double_rounding(spark):
    changes = spark.range(201).selectExpr(
        "CAST(if(id = 0, 0.01, 0) AS decimal(10,2)) AS change"
    )
    mean = money.exact_mean(F.sum("change"), F.count("change"), 4)
    assert changes.agg(mean).first()[0] == Decimal("0.0000")
    assert changes.filter("change > 1").agg(mean).first()[0] is None


def test_integer_quotient_rounds_half_away_from_zero(spark):
    expected = {(5, 2): 3, (-5, 2): -3, (4, 3): 1, (-5, 3): -2, (0, 7): 0, (1, 0): None}
    df = spark.createDataFrame(list(expected), "a bigint, b bigint")
    actual = df.selectExpr("a", "b", money.rounded_quotient("a", "b")).collect()
    assert {(a, b): quotient for a, b, quotient in actual} == expected


def test_volume_sum_avoids_int64_overflow_and_rounds_half_up(spark):
    data = [9 * 10**18, 9 * 10**18, 1_005_007, -7, None]
    volumes = spark.createDataFrame(list(zip(data)), "volume bigint")
    (total,) = volumes.agg(money.in_millions(money.volume_sum())).first()
    assert total == Decimal("18000000000001.01")
