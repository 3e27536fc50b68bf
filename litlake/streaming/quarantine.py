"""Validate arriving student records, diverting rule breakers to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litlake.operators.register import known_codes
from litlake.operators.students import STUDENT_COLUMNS, with_reasons
from litlake.session import run_area
from litlake.sinks import folders_kept_open
from litlake.sources.tables import Tables
from litlake.storage import path_exists, stream_source
from litlake.streaming import read_stream, run_available


def validate_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    municipalities: DataFrame,
    out_dir: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split arriving rows into accepted and quarantined tables; return (accepted, quarantine).

    Each micro-batch is validated against the static register (joined as
    a broadcast of distinct codes) and written once, partitioned by
    verdict and batch id.  A replayed batch overwrites its own partitions
    (dynamic overwrite), so restarts never lose or duplicate a row.
    """
    stream = read_stream(spark, source_dir, schema, glob, max_files_per_trigger)
    codes = known_codes(municipalities)
    table = f"{out_dir}/validacao"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with folders_kept_open(batch.sparkSession, 2):
            (
                with_reasons(batch, codes)
                .withColumns({"rejeitado": F.size("motivos") > 0, "lote": F.lit(batch_id)})
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("rejeitado", "lote")
                .parquet(table)
            )

    run_available(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return _side(spark, table, False, schema), _side(spark, table, True, schema)


def _side(spark: SparkSession, table: str, rejected: bool, schema) -> DataFrame:
    path = f"{table}/rejeitado={'true' if rejected else 'false'}"
    cols = STUDENT_COLUMNS + (["motivos"] if rejected else [])
    if not path_exists(spark, path):
        base = spark.createDataFrame([], schema if not isinstance(schema, str) else schema)
        return base.select(*STUDENT_COLUMNS, *([F.array().cast("array<string>").alias("motivos")] if rejected else []))
    return spark.read.parquet(path).select(*cols)


def stream_quarantine(spark: SparkSession, root: str, area: str | None = None) -> DataFrame:
    """Validate the student table as a stream; return the quarantine table.

    A run that is given the ``area`` of an earlier one resumes it.
    """
    t = Tables(spark, root)
    area = area or run_area(spark, root, "stream_quarantine")
    source, glob = stream_source(spark, root, "student_scores")
    _, rejected = validate_stream(
        spark, source, t.student_scores.schema, t.municipalities, area, f"{area}/_checkpoint", glob
    )
    return rejected
