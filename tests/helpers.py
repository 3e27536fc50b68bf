"""Test helpers: small DataFrames, DuckDB views and order-insensitive comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

STUDENT_DDL = (
    "id_aluno bigint, co_municipio bigint, co_escola bigint, ano int, in_presenca_lp int, "
    "vl_proficiencia_lp double, dt_carga timestamp_ntz, no_arquivo string"
)
REGISTER_DDL = (
    "co_municipio bigint, no_municipio string, sg_uf string, co_uf int, vl_media_lp double, "
    "pc_aluno_alfabetizado double"
)
STATES_DDL = "co_uf int, sg_uf string, no_uf string, vl_media_lp double, pc_aluno_alfabetizado double"
TABLES = ["student_scores", "municipalities", "states", "municipal_targets", "state_targets",
          "landing_files", "lake_objects"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def students(spark, rows):
    """Student rows given as (id, code, school, year, flag, score, load time text, file)."""
    data = [r[:6] + (ts(r[6]),) + r[7:] for r in rows]
    return spark.createDataFrame(data, STUDENT_DDL)


SPARK_TO_DUCK = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR", "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]", "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def same_columns(df, rel) -> bool:
    """Spark result and DuckDB relation have the same column names and matching types."""
    spark_cols = [(f.name, SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString())) for f in df.schema.fields]
    return spark_cols == list(zip(rel.columns, [str(t) for t in rel.types]))
