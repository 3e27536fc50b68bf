"""Load the first table that can be read among ordered sources."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from litlake.sinks import read_published

log = logging.getLogger(__name__)


def load_first_available(spark: SparkSession, sources: dict[str, str | None]) -> tuple[DataFrame, str]:
    """The first Parquet table of ``sources`` (name: location) that can be read, and its name.

    Every candidate is read once in full before it is chosen, so a missing
    table, a storage that does not answer and a damaged file all lead on to the
    next one.  Gold is small enough for that.  If none is left the last error
    is raised.  Sources without a location are passed over.
    """
    last_error: Exception | None = None
    for name, path in sources.items():
        if not path:
            continue
        try:
            rows = read_published(spark, path)
            rows.write.format("noop").mode("overwrite").save()
        except Exception as error:
            log.warning("source %s at %s cannot be read: %s", name, path, str(error).partition("\n")[0])
            last_error = error
        else:
            log.warning("serving source: %s at %s", name, path)
            return rows, name
    raise FileNotFoundError(f"no source can be read among {sources}") from last_error
