"""Document export to an external store through caller-supplied writers.

The store client is the caller's: ``send`` receives a list of JSON
documents (a batch) on an executor and must insert them keyed by the
document key (an upsert), so a task retried after an executor loss
rewrites the same documents instead of adding copies.  ``clear`` runs once
on the driver.  Both must be picklable (plain functions or objects).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def _batched(rows: Iterable, size: int):
    batch = []
    for row in rows:
        batch.append(row.documento)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def refresh_store(
    documents: DataFrame,
    clear: Callable[[], None],
    send: Callable[[list[str]], None],
    batch_size: int = 500,
) -> int:
    """Replace the store's documents with ``documents`` (a ``documento`` column); returns the count.

    The documents are first checkpointed to the shared folder, so a failing
    input stops the job before anything is cleared; then the store is
    cleared once and every partition sends its documents in batches.
    """
    resolved = documents.select("documento").checkpoint()
    total = resolved.count()
    clear()

    def send_partition(rows) -> None:
        for batch in _batched(rows, batch_size):
            send(batch)

    resolved.foreachPartition(send_partition)
    return total


def store_batch_writer(send: Callable[[int, list[str]], None], batch_size: int = 500):
    """A ``foreachBatch`` function that sends each micro-batch's documents with its batch id.

    ``send(batch_id, docs)`` runs on the executors; keying writes by batch
    id (or by document key) makes a replayed micro-batch harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        def send_partition(rows) -> None:
            for docs in _batched(rows, batch_size):
                send(batch_id, docs)

        batch.select("documento").foreachPartition(send_partition)

    return write
