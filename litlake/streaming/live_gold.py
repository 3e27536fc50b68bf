"""Keep the yearly indicators of a document collection current while student records arrive.

A record changes the indicator of the municipality-year it now counts for and
of the one it counted for before, which differ when a correction moves a
student.  Both are noted before the curated table changes; then only their
indicators are computed anew and only their documents replaced or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litlake.functions.rules import classify_three_way, round_half_even
from litlake.operators.merge import merge_students
from litlake.operators.register import clean_municipalities
from litlake.operators.students import entity_period_stats
from litlake.plans.curation import CLEAN_MUNICIPALITIES_SQL, UPSERT_STUDENTS_SQL
from litlake.plans.gold import MEAN_SQL, PRESENT_SQL, STATUS_SQL
from litlake.session import run_area
from litlake.sinks import to_documents
from litlake.sinks.switch import replace_folders, settle, staged_folder
from litlake.sources.tables import Tables
from litlake.storage import partition_folders, path_exists, stream_source
from litlake.streaming import read_stream, run_available

DOCUMENT_SCHEMA = (
    "id_municipio bigint, ano int, nome_municipio string, sigla_uf string, qtd_alunos_avaliados bigint, "
    "proficiencia_media double, status_alfabetizacao string"
)
PLACE_SCHEMA = "co_municipio bigint, ano int"


def touched_places(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """The municipality-years that incoming records count for, and those that the stored records they meet counted for."""
    met = current.join(incoming.select("id_aluno", "ano").distinct(), ["id_aluno", "ano"], "left_semi")
    places = incoming.select("co_municipio", "ano").unionByName(met.select("co_municipio", "ano"))
    return places.where("co_municipio is not null and ano is not null").distinct()


def indicator_documents(students: DataFrame, register: DataFrame) -> DataFrame:
    """Yearly indicators of curated records, one row per municipality-year; ``register`` has one row per code."""
    return entity_period_stats(students).join(register, "co_municipio", "left").select(
        F.col("co_municipio").alias("id_municipio"), "ano",
        F.col("no_municipio").alias("nome_municipio"), F.col("sg_uf").alias("sigla_uf"),
        F.col("students").alias("qtd_alunos_avaliados"), round_half_even("mean", 2).alias("proficiencia_media"),
        classify_three_way("mean").alias("status_alfabetizacao"),
    )


def read_collection(spark: SparkSession, collection: str) -> DataFrame:
    """The documents of the collection as rows."""
    settle(spark, collection)
    if not partition_folders(spark, collection, "periodo=*"):
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    return spark.read.text(collection).select(F.from_json("value", DOCUMENT_SCHEMA).alias("d")).select("d.*")


def replace_documents(changed: DataFrame, places: DataFrame, collection: str) -> None:
    """Replace the documents of ``places`` by those in ``changed``; a place without one there loses its document.

    The collection is stored by year, and the folders of the touched years are
    written anew.  A year holds one document per municipality.
    """
    spark = changed.sparkSession
    years = [r.ano for r in places.select("ano").distinct().collect()]  # a handful
    keys = places.select(F.col("co_municipio").alias("id_municipio"), "ano")
    kept = read_collection(spark, collection).where(F.col("ano").isin(years)).join(keys, ["id_municipio", "ano"], "left_anti")
    documents = to_documents(kept.unionByName(changed), "ano").withColumnRenamed("ano", "periodo")
    staged = staged_folder(collection)
    documents.hint("rebalance", "periodo").write.partitionBy("periodo").text(staged)
    new = {path.rstrip("/").rpartition("/")[2]: path for path in partition_folders(spark, staged, "periodo=*")}
    replace_folders(spark, collection, new, [f"periodo={year}" for year in years if f"periodo={year}" not in new])


def keep_gold_current(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    municipalities: DataFrame,
    area: str,
    buckets: int = 16,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge arriving student files into the curated table in ``area`` and keep its indicator documents current.

    Returns the documents as rows.  Every step of a batch can be repeated: the
    merge is idempotent, the touched municipality-years are noted once per
    batch, before the merge, and documents are replaced by key.  So a batch
    replayed after a stop, at whatever step, ends in the same collection.
    """
    register = clean_municipalities(municipalities).select("co_municipio", "no_municipio", "sg_uf")
    collection = f"{area}/documents/indicador_alfabetizacao_anual"

    def take_in(batch: DataFrame, batch_id: int) -> None:
        note = f"{area}/touched/batch-{batch_id}"

        def write_note(incoming: DataFrame, current: DataFrame) -> None:
            if not path_exists(spark, f"{note}/_SUCCESS"):
                touched_places(incoming, current).write.mode("overwrite").parquet(note)

        curated = merge_students(batch, f"{area}/silver/ts_aluno_curado", buckets, before_switch=write_note)
        if not path_exists(spark, note):
            return  # no record with a student id arrived
        places = spark.read.schema(PLACE_SCHEMA).parquet(note)
        years = [r.ano for r in places.select("ano").distinct().collect()]
        rows = curated.where(F.col("ano").isin(years)).join(places, ["co_municipio", "ano"], "left_semi")
        replace_documents(indicator_documents(rows, register), places, collection)

    stream = read_stream(spark, source_dir, schema, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{area}/_checkpoint"))
    return read_collection(spark, collection)


def stream_live_gold(spark: SparkSession, root: str, area: str | None = None, buckets: int | str = 16) -> DataFrame:
    """Stream the student table, corrections included, into the curated table and return the live indicator documents.

    A run that is given the ``area`` of an earlier one resumes it.
    """
    t = Tables(spark, root)
    source, glob = stream_source(spark, root, "student_scores")
    area = area or run_area(spark, root, "stream_live_gold")
    return keep_gold_current(spark, source, t.student_scores.schema, t.municipalities, area, int(buckets), glob)


# Equivalent DuckDB statement: the documents once every student row has arrived.
LIVE_GOLD_SQL = f"""
WITH stats AS (
  SELECT co_municipio, ano, {MEAN_SQL} AS mean, count(*) AS n
  FROM ({UPSERT_STUDENTS_SQL}) WHERE {PRESENT_SQL} GROUP BY co_municipio, ano)
SELECT s.co_municipio AS id_municipio, s.ano, m.no_municipio AS nome_municipio, m.sg_uf AS sigla_uf,
       s.n AS qtd_alunos_avaliados, round_even(s.mean * 100, 0) / 100 AS proficiencia_media,
       {STATUS_SQL.format(v='s.mean')} AS status_alfabetizacao
FROM stats s LEFT JOIN ({CLEAN_MUNICIPALITIES_SQL}) m ON m.co_municipio = s.co_municipio"""
