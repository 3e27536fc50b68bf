"""Replay official Gold as a stream of stamped JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake import config
from litlake.functions.text import format_timestamp
from litlake.operators import indicators as ind
from litlake.session import run_area
from litlake.sources.tables import Tables
from litlake.storage import path_exists
from litlake.streaming import read_stream, run_available

GOLD_SCHEMA = (
    "nome_municipio string, id_municipio bigint, sigla_uf string, taxa_alfabetizacao double, "
    "qtd_alunos_avaliados bigint, status_alfabetizacao string, vulnerabilidade_social string"
)
DOCUMENT_SCHEMA = GOLD_SCHEMA + ", timestamp_ingestao string, tipo_ingestao string"


def stamp(rows: DataFrame) -> DataFrame:
    """Add the processing time (to the second) and the ingestion type to each record."""
    return rows.withColumns(
        {
            "timestamp_ingestao": format_timestamp(F.current_timestamp()),
            "tipo_ingestao": F.lit(config.STREAM_INGESTION_TYPE),
        }
    )


def replay_documents(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Stream Gold files from ``source_dir`` into a JSON document sink; return the sink's records.

    The file sink commits each micro-batch in its metadata log together
    with the checkpointed offsets, so a restart resumes after the last
    committed batch and readers never see a batch twice.  Nulls are
    written out as JSON null.
    """
    stream = read_stream(spark, source_dir, GOLD_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    writer = (
        stamp(stream)
        .writeStream.format("json")
        .option("ignoreNullFields", "false")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_dir)
    )
    run_available(writer)
    return spark.read.schema(DOCUMENT_SCHEMA).json(sink_dir)


def replay_to_store(
    spark: SparkSession, source_dir: str, checkpoint: str, send, max_files_per_trigger: int = 1
) -> None:
    """Stream Gold files into an external store; ``send(batch_id, docs)`` runs per partition batch."""
    from litlake.sinks import to_documents
    from litlake.sinks.store import store_batch_writer

    stream = read_stream(spark, source_dir, GOLD_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    docs = to_documents(stamp(stream), "id_municipio")
    run_available(docs.writeStream.foreachBatch(store_batch_writer(send)).option("checkpointLocation", checkpoint))


def stream_gold_documents(spark: SparkSession, root: str, area: str | None = None) -> DataFrame:
    """Publish official Gold as files, then replay them as a checkpointed document stream.

    A run that is given the ``area`` of an earlier one resumes it: Gold is not published again, and
    only files added to its ``incoming`` folder since are replayed.
    """
    t = Tables(spark, root)
    area = area or run_area(spark, root, "stream_gold_documents")
    incoming = f"{area}/incoming"
    if not path_exists(spark, f"{incoming}/_SUCCESS"):
        gold = ind.gold_official(ind.silver(t.student_scores, t.municipalities))
        gold.repartition(4).write.mode("overwrite").parquet(incoming)
    return replay_documents(spark, incoming, f"{area}/documents", f"{area}/_checkpoint")
