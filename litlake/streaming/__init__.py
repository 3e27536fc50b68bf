"""Structured Streaming jobs.

Each stream reads arriving files with a declared schema, keeps its
progress (and any state) in a checkpoint folder and writes idempotently,
so a stop and restart neither loses nor repeats a row.  ``availableNow``
triggers process what has arrived and stop, which suits scheduled runs;
a processing-time trigger runs the same plans continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(writer, processing_time: str | None = None, timeout: float | None = None) -> None:
    """Start a stream writer and wait for it.

    By default the stream processes all input available now and stops,
    which suits scheduled runs.  With ``processing_time`` (e.g. '1 minute')
    it keeps running on that trigger until stopped or ``timeout`` seconds
    pass.
    """
    if processing_time:
        query = writer.trigger(processingTime=processing_time).start()
    else:
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout) if timeout is not None else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
