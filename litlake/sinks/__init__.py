"""Sinks: layer tables, partitioned tables and document collections."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.sinks.switch import replace_folders, settle
from litlake.storage import path_exists, remove_own_folder, staging_path


def write_layer(df: DataFrame, path: str) -> DataFrame:
    """Replace a layer table with the rows of ``df`` and return the table read back.

    Spark's output committer only publishes files of finished tasks, so a
    lost executor's attempt leaves nothing behind.  Reading the table back
    cuts the lineage for later stages.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], whole: bool = False) -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions present, or the ``whole`` table.

    Dynamic partition overwrite leaves every other partition folder as it
    was, so a year can be rebuilt alone.  Rows are clustered by the
    partition columns with a rebalance, so small partitions get one file
    while adaptive execution splits an oversized one across tasks instead
    of sending a whole year to a single task.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return read_partitioned(df.sparkSession, path, df.schema)


@contextmanager
def folders_kept_open(spark: SparkSession, folders: int) -> Iterator[None]:
    """While this is open, tasks that write to at most ``folders`` partition folders put each row in its file as it comes.

    Otherwise Spark sorts all rows of a task by folder first, which takes
    memory, and then disk, in proportion to the task's input.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    if int(before) > folders:
        yield
        return
    spark.conf.set(setting, str(folders + 1))  # a task that has this many files open sorts the rest of its rows
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table with its declared schema (StructType or DDL), columns in schema order."""
    df = spark.read.schema(schema).parquet(path)
    names = schema.fieldNames() if hasattr(schema, "fieldNames") else df.columns
    return df.select(*names)


def publish_from_staging(spark: SparkSession, staged: str, target: str) -> None:
    """Put the finished table at ``staged`` in the place of the table ``target``; the old one is retired beside it."""
    place, _, name = target.rstrip("/").rpartition("/")
    replace_folders(spark, place, {name: staged})


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """A table that `publish_from_staging` keeps, or any other Parquet table.  Completes a publication that was stopped."""
    settle(spark, target.rstrip("/").rpartition("/")[0])
    return spark.read.parquet(target)


def to_documents(df: DataFrame, key: str) -> DataFrame:
    """One JSON document per row with every column as a key; nulls are written out."""
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(key), doc.alias("documento"))


def refresh_collection(documents: DataFrame, collection: str) -> DataFrame:
    """Replace a document collection (JSON lines) with ``documents``.

    The documents are first written in full to a staging folder, so a
    failing input leaves the old collection intact; the collection is then
    cleared once and rewritten from the staged copy, so a rerun leaves the
    same set, never twice as many.  Returns the collection read back.
    """
    spark = documents.sparkSession
    staged = staging_path(collection)
    documents.select("documento").write.mode("overwrite").text(staged)
    spark.read.text(staged).write.mode("overwrite").text(collection)
    remove_own_folder(spark, staged)
    return spark.read.text(collection).withColumnRenamed("value", "documento")


__all__ = [
    "write_layer",
    "write_partitioned",
    "folders_kept_open",
    "read_partitioned",
    "publish_from_staging",
    "read_published",
    "to_documents",
    "refresh_collection",
    "path_exists",
]
