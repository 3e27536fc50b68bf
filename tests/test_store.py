"""Document export through store writers, with a made-up store kept in local files."""

from __future__ import annotations

import json
import os
import uuid

from litlake.operators import indicators as ind
from litlake.sinks import to_documents
from litlake.sinks.store import refresh_store
from litlake.sources.tables import Tables
from litlake.streaming.documents import replay_to_store


class FileStore:
    """A made-up document store for the test: one file per insert batch, keyed upserts on read."""

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def clear(self) -> None:
        for name in os.listdir(self.folder):
            os.remove(os.path.join(self.folder, name))

    def send(self, docs: list[str]) -> None:
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl"), "w") as fh:
            fh.write("\n".join(docs))

    def send_keyed(self, batch_id: int, docs: list[str]) -> None:
        self.send(docs)

    def documents(self) -> dict[int, dict]:
        out = {}
        for name in os.listdir(self.folder):
            with open(os.path.join(self.folder, name)) as fh:
                for line in fh:
                    doc = json.loads(line)
                    out[doc["id_municipio"]] = doc
        return out

    def inserted(self) -> int:
        return sum(sum(1 for _ in open(os.path.join(self.folder, n))) for n in os.listdir(self.folder))


def test_refresh_store_clears_once_and_sends_every_document(spark, small, tmp_path):
    t = Tables(spark, small)
    gold = ind.gold_official(ind.silver(t.student_scores, t.municipalities))
    store = FileStore(str(tmp_path / "store"))
    docs = to_documents(gold, "id_municipio").repartition(3)
    assert refresh_store(docs, store.clear, store.send, batch_size=7) == gold.count()
    assert refresh_store(docs, store.clear, store.send, batch_size=7) == gold.count()
    assert store.inserted() == gold.count()
    assert set(store.documents()) == {r.id_municipio for r in gold.collect()}


def test_stream_to_store_sends_each_record_once(spark, small, tmp_path):
    t = Tables(spark, small)
    gold = ind.gold_official(ind.silver(t.student_scores, t.municipalities))
    incoming = str(tmp_path / "in")
    gold.repartition(2).write.parquet(incoming)
    store = FileStore(str(tmp_path / "store"))
    replay_to_store(spark, incoming, str(tmp_path / "ck"), store.send_keyed)
    replay_to_store(spark, incoming, str(tmp_path / "ck"), store.send_keyed)
    assert store.inserted() == gold.count()
    assert all(d["tipo_ingestao"] == "STREAMING" for d in store.documents().values())
