"""Merge arriving student records into the curated table, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from litlake.operators.merge import merge_students, read_curated
from litlake.operators.students import STUDENT_COLUMNS
from litlake.session import run_area
from litlake.sources.tables import Tables
from litlake.storage import stream_source
from litlake.streaming import read_stream, run_available


def upsert_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    table: str,
    checkpoint: str,
    buckets: int = 16,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each micro-batch into the curated table keyed by (id_aluno, ano); return the table.

    Each batch only rewrites the (year, id bucket) partitions it touches.
    The merge rule is idempotent, so a batch replayed after a stop leaves
    the table as it was, and the final table does not depend on batch
    boundaries.
    """
    stream = read_stream(spark, source_dir, schema, glob, max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_students(batch, table, buckets)

    run_available(stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint))
    return read_curated(spark, table, stream.select(*STUDENT_COLUMNS).schema)


def stream_upsert_students(
    spark: SparkSession, root: str, area: str | None = None, buckets: int | str = 16
) -> DataFrame:
    """Stream the student table into the curated table keyed by student and year.

    A run that is given the ``area`` of an earlier one resumes it.
    """
    t = Tables(spark, root)
    area = area or run_area(spark, root, "stream_upsert_students")
    source, glob = stream_source(spark, root, "student_scores")
    return upsert_stream(
        spark, source, t.student_scores.schema, f"{area}/silver/ts_aluno_curado", f"{area}/_checkpoint",
        int(buckets), glob,
    )
