"""Scalar rules: the cutoff classifier, rounding and display formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from litlake import config
from litlake.functions import (
    classify_three_way,
    classify_two_way,
    exact_mean_half_even,
    format_rate_text,
    format_thousands,
    round_half_even,
    tidy_spaces,
)


def one(spark, expr, value, ddl="x double"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first().y


@pytest.mark.parametrize(
    "score,expected",
    [(765.2, config.MET), (729.5, config.BELOW), (743.0, config.MET), (742.999999, config.BELOW)],
)
def test_cutoff_is_inclusive(spark, score, expected):
    assert one(spark, classify_three_way("x"), score) == expected


def test_missing_values_per_policy(spark):
    assert one(spark, classify_three_way("x"), None) == config.NO_DATA
    assert one(spark, classify_three_way("x"), float("nan")) == config.NO_DATA
    assert one(spark, classify_two_way("x"), None) == config.BELOW_OFFICIAL
    assert one(spark, classify_two_way("x"), float("nan")) == config.BELOW_OFFICIAL
    assert one(spark, classify_two_way("x"), 743.0) == config.MET_OFFICIAL


@pytest.mark.parametrize(
    "value,digits,expected",
    [(0.125, 2, 0.12), (1.015, 2, 1.01), (8.345, 2, 8.35), (742.996, 2, 743.0), (74.25, 1, 74.2), (2.5, 0, 2.0)],
)
def test_round_half_even_matches_numpy(spark, value, digits, expected):
    assert one(spark, round_half_even("x", digits), value) == expected


def test_rounding_agrees_with_numpy_on_many_values(spark):
    import numpy as np

    values = [i / 1000 for i in range(0, 20000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_half_even("x", 2).alias("y"))
    got = {r.x: r.y for r in df.collect()}
    for v in values:
        assert got[v] == float(np.round(v, 2))


def test_exact_mean_ties_go_to_even(spark):
    df = spark.createDataFrame([(74301, 2), (74303, 2), (74300, 3), (5, 0)], "s long, n long")
    got = [r.y for r in df.select(exact_mean_half_even("s", "n", 2).alias("y")).collect()]
    assert got == [371.5, 371.52, 247.67, None]


def test_rate_text_and_thousands(spark):
    assert one(spark, format_rate_text("x"), 74.25) == "74.2%"
    assert one(spark, format_rate_text("x"), 74.35) == "74.3%"
    assert one(spark, format_rate_text("x"), None) == "nan%"
    assert one(spark, format_thousands("x"), 1234567, "x long") == "1.234.567"
    assert one(spark, format_thousands("x"), 0, "x long") == "0"


def test_tidy_spaces(spark):
    assert one(spark, tidy_spaces("x"), "  São   José \t do  Rio ", "x string") == "São José do Rio"
    assert one(spark, tidy_spaces(F.col("x")), None, "x string") is None
