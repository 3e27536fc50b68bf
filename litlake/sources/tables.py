"""Reading the lake's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each table is expected to carry (names only; types come from Parquet).
TABLE_COLUMNS = {
    "student_scores": [
        "id_aluno", "co_municipio", "co_escola", "ano", "in_presenca_lp",
        "vl_proficiencia_lp", "dt_carga", "no_arquivo",
    ],
    "municipalities": [
        "co_municipio", "no_municipio", "sg_uf", "co_uf", "vl_media_lp", "pc_aluno_alfabetizado",
    ],
    "states": ["co_uf", "sg_uf", "no_uf", "vl_media_lp", "pc_aluno_alfabetizado"],
    "municipal_targets": ["co_municipio", "ano", "versao", "pc_meta_alfabetizacao", "no_municipio"],
    "state_targets": ["sg_uf", "ano", "pc_meta_alfabetizacao"],
    "landing_files": ["path", "size_bytes", "modified", "content"],
    "lake_objects": ["object_key", "size_bytes", "last_modified", "storage_class"],
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    The known columns are selected by name, which pins the column order and
    fails fast on a missing column; Catalyst still prunes unused columns and
    pushes filters down to the Parquet scan.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the tables of one lake folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
