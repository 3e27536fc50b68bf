"""Stacking periods, timestamp rendering and first-available loading."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from litlake.functions.text import format_timestamp
from litlake.operators.indicators import union_periods
from litlake.sources.fallback import load_first_available


def test_union_periods_matches_by_name_and_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x", 2023), (1, "x", 2023)], "id_municipio bigint, nome_municipio string, ano int")
    b = spark.createDataFrame([(2024, 2)], "ano int, id_municipio bigint")
    rows = sorted(tuple(r) for r in union_periods([a, b]).collect())
    assert rows == [(1, "x", 2023), (1, "x", 2023), (2, None, 2024)]


def test_timestamp_text(spark):
    df = spark.createDataFrame([(datetime.datetime(2025, 3, 4, 5, 6, 7, 89),)], "t timestamp_ntz")
    row = df.select(format_timestamp("t").alias("a"), format_timestamp(F.col("t"), iso=True).alias("b")).first()
    assert row.a == "2025-03-04 05:06:07"
    assert row.b == "2025-03-04T05:06:07.000089"


def test_first_available_source(spark, tmp_path):
    present = str(tmp_path / "local")
    spark.createDataFrame([(1,)], "x int").write.parquet(present)
    df, used = load_first_available(spark, {"yearly": str(tmp_path / "yearly"), "remote": "", "local": present})
    assert used == "local" and df.count() == 1
    with pytest.raises(FileNotFoundError):
        load_first_available(spark, {"a": str(tmp_path / "a"), "b": str(tmp_path / "b")})
