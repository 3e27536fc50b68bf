"""File-system helpers through Hadoop's FileSystem, so any Hadoop URI works."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path``: the one place that reaches storage metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging data)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def staging_path(base: str) -> str:
    """A fresh staging folder beside ``base``."""
    return f"{base.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def stream_source(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream a table stored as ``<root>/<table>.parquet``.

    A table stored as a folder of part files is streamed from that folder;
    a table stored as one file is streamed from its parent folder with a
    file-name filter, since a stream reads folders, not single files.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return path, None
    return root, f"{table}.parquet"


def list_files(spark: SparkSession, root: str) -> list[tuple[str, str, int]]:
    """(key relative to ``root``, full path, size) of every file under ``root``, empty ones included.

    Names starting with '_' or '.' and anything under such folders are
    skipped, as Spark's file sources do.  Only file metadata is read.
    """
    fs, hpath = _fs(spark, root)
    base = fs.makeQualified(hpath).toString().rstrip("/") + "/"
    found = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        full = status.getPath().toString()
        key = full[len(base):] if full.startswith(base) else status.getPath().getName()
        if any(part.startswith(("_", ".")) for part in key.split("/")):
            continue
        found.append((key, full, int(status.getLen())))
    return sorted(found)


def relative_key(path_col, root: str):
    """Column: the part of a file URI after ``root`` (scheme and slashes may differ)."""
    from pyspark.sql import functions as F

    plain = re.sub(r"^[A-Za-z][\w+.-]*:/", "", root.rstrip("/")).lstrip("/") + "/"
    start = F.instr(path_col, plain) + F.lit(len(plain))
    return F.substr(path_col, start, F.length(path_col))


def partition_folders(spark: SparkSession, table: str, pattern: str) -> list[str]:
    """Existing partition folders of ``table`` matching a glob such as 'ano=*/bucket=*'."""
    fs, hpath = _fs(spark, f"{table.rstrip('/')}/{pattern}")
    found = fs.globStatus(hpath)
    return [] if found is None else [s.getPath().toString() for s in found if s.isDirectory()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside ``folder``; none if it does not exist."""
    fs, hpath = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a place that does not exist yet."""
    fs, new = _fs(spark, target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(_fs(spark, source)[1], new):
        raise OSError(f"cannot move {source} to {target}")


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a new one-line file that appears whole or not at all."""
    draft = f"{path}.{uuid.uuid4().hex[:12]}.draft"
    fs, hpath = _fs(spark, draft)
    stream = fs.create(hpath)
    try:
        stream.write(bytearray(f"{line}\n".encode()))
    finally:
        stream.close()
    move(spark, draft, path)


def read_first_line(spark: SparkSession, path: str, charset: str) -> str:
    """The first line of a stored file, read with one small ranged read."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, charset)).readLine()
    finally:
        stream.close()
    return (line or "").rstrip("\r")
