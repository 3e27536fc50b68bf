"""Keyed merge of student records into a curated Parquet table.

The curated table holds one row per (id_aluno, ano), partitioned by year
and by a hash bucket of the student id.  A merge writes the incoming rows
once, in the table's partitions, which tells the partitions they touch.  Only
these are read, resolved with the record rule of ``latest_records``, written
anew and put in the place of the old ones last.  Because the rule is an
idempotent, order-free maximum, merging the same rows again, or replaying a
batch after a failure, leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litlake.operators.students import STUDENT_COLUMNS, latest_records
from litlake.sinks.switch import replace_folders, settle, staged_folder
from litlake.storage import partition_folders, path_exists

PARTITIONS = ["ano", "bucket"]


def _write(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write rows by partition; the folder of each partition by its place in the table."""
    rows.hint("rebalance", *PARTITIONS).write.partitionBy(*PARTITIONS).parquet(folder)
    written = partition_folders(rows.sparkSession, folder, "ano=*/bucket=*")
    return {"/".join(path.rstrip("/").split("/")[-2:]): path for path in written}


def merge_students(
    updates: DataFrame, table: str, buckets: int = 16, before_switch: Callable[[DataFrame, DataFrame], None] | None = None
) -> DataFrame:
    """Merge ``updates`` into the curated table at ``table``; returns the table read back.

    The partitions that the updates touch are merged and written to a hidden
    folder and put in use when all are complete, so a stop half-way leaves
    every stored record as it was or lets the next run finish.

    ``before_switch`` is called with the incoming rows and the stored rows of
    the touched partitions while the table still holds the old ones.

    ``buckets`` sets how many id buckets each year is split into: choose
    it so a (year, bucket) partition stays near a few hundred megabytes.
    It must stay the same for the life of a table.
    """
    spark = updates.sparkSession
    settle(spark, table)
    bucket = F.pmod(F.xxhash64("id_aluno"), F.lit(buckets)).cast("int")
    incoming = updates.select(*STUDENT_COLUMNS).filter(F.col("id_aluno").isNotNull()).withColumn("bucket", bucket)
    schema, arrived = incoming.schema, staged_folder(table)
    touched = _write(incoming, arrived)
    if touched:
        def stored(base: str, folders: list[str]) -> DataFrame:
            rows = spark.read.schema(schema).option("basePath", base).parquet(*folders) if folders else spark.createDataFrame([], schema)
            return rows.select(*schema.fieldNames())

        batch = stored(arrived, [arrived])
        current = stored(table, [f"{table}/{part}" for part in sorted(touched) if path_exists(spark, f"{table}/{part}")])
        merged = latest_records(current.unionByName(batch), extra_keys=["bucket"]).select(*schema.fieldNames())
        new = _write(merged, staged_folder(table))
        if before_switch:
            before_switch(batch, current)
        replace_folders(spark, table, new)
    return read_curated(spark, table, updates.select(*STUDENT_COLUMNS).schema)


def read_curated(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The curated student table, in the student column order; empty before the first merge."""
    settle(spark, table)
    if not partition_folders(spark, table, "ano=*"):
        return spark.createDataFrame([], schema).select(*STUDENT_COLUMNS)
    return spark.read.schema(schema).parquet(table).select(*STUDENT_COLUMNS)
