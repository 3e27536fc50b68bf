"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litlake.session import shared_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder in the cluster's shared storage for one intermediate table or file set."""
    return f"{shared_dir(spark)}/litlake-llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage: a lost executor costs only the tasks that ran on
    it, and what reads the table twice does not compute it twice.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_keyed(df: DataFrame, key: str, columns: list[str], ordered: bool = False) -> DataFrame:
    """``columns`` of ``df`` and a column ``key`` that tells the rows apart.

    The named key column is taken when it is a whole number, never null and
    never repeated, which one narrow aggregation checks.  Otherwise the rows
    are numbered and stored, so that every later reading sees the same numbers.
    With ``ordered`` the numbers follow the order of the key, nulls last.
    """
    plain = df.select(F.col(key).alias("key"), *[F.col(c).alias(f"c_{c}") for c in columns])
    if isinstance(df.schema[key].dataType, (T.LongType, T.IntegerType, T.ShortType)):
        plain = plain.withColumn("key", F.col("key").cast("long"))
        if plain.groupBy("key").count().where("count > 1 or key is null").isEmpty():
            return plain
    if ordered:
        plain = plain.orderBy(F.asc_nulls_last("key"), *[f"c_{c}" for c in columns if c != key])
    return stored(plain.withColumn("key", F.monotonically_increasing_id()), "numbered")


def slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut a list into runs of neighbours whose sizes add up to ``limit`` at most; a larger item is alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, so that sums and products of them behave like random ones."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
