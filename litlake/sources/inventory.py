"""Inventory of stored objects by lake layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def data_files(objects: DataFrame, key: str = "object_key", size: str = "size_bytes") -> DataFrame:
    """Objects that are data files: not folder placeholders, markers, checksums or temporary leftovers."""
    k = F.col(key)
    last = F.substring_index(k, "/", -1)
    return objects.filter(
        ~k.endswith("/")
        & ~last.startswith("_")
        & ~last.startswith(".")
        & ~F.array_contains(F.split(k, "/"), "_temporary")
        & (F.col(size) > 0)
    )


def lake_inventory(objects: DataFrame) -> DataFrame:
    """Per layer (first key segment): number of data files and their total size in KB."""
    return (
        data_files(objects)
        .groupBy(F.substring_index("object_key", "/", 1).alias("camada"))
        .agg(F.count(F.lit(1)).alias("arquivos"), F.sum("size_bytes").alias("_bytes"))
        .select("camada", "arquivos", (F.col("_bytes") / F.lit(1024.0)).alias("tamanho_kb"))
    )


def listing(spark, root: str) -> DataFrame:
    """A listing of the files under ``root`` in the object-listing shape.

    Spark's ``binaryFile`` source lists recursively; only path and length
    are selected, so file contents are never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    prefix = root.rstrip("/").split("://")[-1] + "/"
    start = F.instr(F.col("path"), prefix) + F.lit(len(prefix))
    return files.select(
        F.substr(F.col("path"), start, F.length("path")).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.lit("STANDARD").alias("storage_class"),
    )
