"""Landed CSV parsing against a plain-Python reading of the same files."""

from __future__ import annotations

import os
import re

import pytest

from litlake import config
from litlake.plans import ingest
from tests.helpers import bag

INTEGER = re.compile(r"^([+-]?\d+)(\.0*)?$")
DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def _lines(content: bytes) -> list[str]:
    return [line[:-1] if line.endswith("\r") else line for line in content.decode("latin-1").split("\n")]


def _value(text):
    if text is None:
        return None
    text = text.strip()
    return None if text in ("", "NA", "nan") else text


def _int(text):
    text = _value(text)
    m = INTEGER.match(text) if text is not None else None
    return int(m.group(1)) if m else None


def _float(text):
    text = _value(text)
    return float(text) if text is not None and DECIMAL.match(text) else None


def brute_students(files):
    out = []
    for path, content in files:
        lines = _lines(content)
        header = [h.strip() for h in lines[0].split(";")] if lines and lines[0].strip() else []
        for line in lines[1:]:
            if not line.strip():
                continue
            fields = line.split(";")

            def get(name):
                if name not in header:
                    return None
                i = header.index(name)
                return fields[i] if i < len(fields) else None

            out.append((path, _int(get("ID_ALUNO")), _int(get("CO_MUNICIPIO")), _int(get("IN_PRESENCA_LP")),
                        _float(get("VL_PROFICIENCIA_LP")), _int(get("ANO"))))
    return out


def brute_headers(files):
    out = []
    for path, content in files:
        lines = _lines(content)
        names = [h.strip() for h in lines[0].split(";")] if lines and lines[0].strip() else []
        expected = next((v for k, v in config.EXPECTED_CSV_HEADERS.items() if path.startswith(k)), [])
        short = sum(1 for line in lines[1:] if line.strip() and len(line.split(";")) < len(names))
        out.append((path, names, [n for n in expected if n not in names], [n for n in names if n not in expected], short))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_student_files_and_headers_match_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(root, "landing_files.parquet"), columns=["path", "content"]).to_pylist()
    csvs = [(r["path"], r["content"]) for r in table if r["path"].endswith(".csv")]
    students = [(p, c) for p, c in csvs if p.startswith("raw/ts_aluno/")]
    assert bag(ingest.scan_delimited(spark, root).collect()) == bag(brute_students(students))
    assert bag(ingest.landing_schema_report(spark, root).collect()) == bag(brute_headers(csvs))


def test_student_files_read_in_place_match(spark, data_dir, tmp_path):
    """The landed student files written out and read in place give the same typed rows."""
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from litlake.sources import delimited
    from litlake.storage import relative_key

    root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(root, "landing_files.parquet"), columns=["path", "content"]).to_pylist()
    paths = []
    for r in table:
        if r["path"].startswith("raw/ts_aluno/") and r["path"].endswith(".csv") and r["content"]:
            target = tmp_path / r["path"]
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(r["content"])
            paths.append(str(target))
    in_place = delimited.student_rows_from_files(spark, paths).withColumn("path", relative_key(F.col("path"), str(tmp_path)))
    assert bag(in_place.collect()) == bag(ingest.scan_delimited(spark, root).collect())
