"""Packing of tokenized documents into training sequences of a fixed length.

Every task packs the items it holds best-fit: longest first, each into the
fullest sequence that still takes it.  Sequences that are nearly full are
done.  The others are treated as items themselves and merged over fewer
tasks, round after round, until one task has seen what is left or another
round saves nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import slices, stored
from litlake.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
ITEMS_PER_TASK = 100_000
NEARLY_FULL = 0.998
CHUNK_CHARS = 1_000_000
END = bytes(4)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, packed best-fit from the longest item down."""
    bins = np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the space left
    open_rooms = made = 0  # bit r is set if a bin has r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            own = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, own = capacity, made
            made += 1
        bins[item] = own
        room[left - size].append(own)
        open_rooms |= 1 << (left - size)
    return bins


def _pack(capacity: int, turn: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        lengths = table.column("length").to_numpy()
        bins = best_fit(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        members = table.column("members").chunk(0).take(pa.array(order))
        fills = np.bincount(bins, weights=lengths).astype(np.int64)
        per_item = np.diff(members.offsets.to_numpy())
        ends = np.cumsum(np.bincount(bins[order], weights=per_item)).astype(np.int32)
        flat = members.flatten()
        sizes = flat.field("length").to_numpy(zero_copy_only=False)
        before = np.cumsum(sizes) - sizes
        offsets = before - np.repeat(np.cumsum(fills) - fills, np.diff(np.r_[0, ends]))
        fields = {f.name: flat.field(f.name) for f in flat.type} | {"offset": pa.array(offsets)}
        placed = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        task = TaskContext.get().partitionId()
        yield pa.record_batch({
            "length": pa.array(fills),
            "members": pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), placed),
            "sequence_id": pa.array((turn << 56) + (task << 32) + np.arange(len(fills))),
            "done": pa.array(fills >= least),
        })

    return run


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length",
         items_per_task: int = ITEMS_PER_TASK, nearly_full: float = NEARLY_FULL) -> DataFrame:
    """Place every item in a sequence of ``capacity`` at most.

    ``length`` is between 0 and ``capacity``.  Returns the items' columns with
    ``sequence_id`` and ``offset``, the place in the sequence; places leave no
    gaps.  Columns of these names are replaced.
    """
    names = [c for c in items.columns if c not in ("sequence_id", "offset", length)]
    member = F.struct(*[F.col(c).alias(f"c_{i}") for i, c in enumerate(names)],
                      F.col(length).cast("long").alias("length"), F.lit(0).cast("long").alias("offset"))
    waiting = stored(items.select(F.col(length).cast("long").alias("length"), F.array(member).alias("members")), "items")
    schema = (f"length long, members {waiting.schema['members'].dataType.simpleString()}, sequence_id long, done boolean")
    count, done, turn = waiting.count(), [], 0
    while True:
        tasks = -(-count // items_per_task) or 1
        packed = stored(waiting.repartition(tasks).mapInArrow(
            _pack(capacity, turn, int(capacity * nearly_full)), schema), "packed")
        left = packed.where("not done").count()
        if tasks == 1 or left > 0.98 * count:
            done.append(packed)
            break
        done.append(packed.where("done"))
        waiting, count, turn = packed.where("not done").select("length", "members"), left, turn + 1
    every = reduce(DataFrame.union, done).select("sequence_id", F.explode("members").alias("m"))
    return every.select(*[F.col(f"m.c_{i}").alias(c) for i, c in enumerate(names)], F.col("m.length").alias(length),
                        "sequence_id", F.col("m.offset").alias("offset"))


def _pieces(tokenizer: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices([len(t) for t in texts], CHUNK_CHARS):
                row, piece, start, length, check, held = [], [], [], [], [], []
                for i, ids in enumerate(encode(texts[a:b]), a):
                    ids += END
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for k, (x, y) in enumerate(zip(cuts, cuts[1:])):
                        row.append(i)
                        piece.append(k)
                        start.append(x)
                        length.append(y - x)
                        check.append(zlib.crc32(ids[4 * x:4 * y]))
                    if with_ids:
                        held.append(ids)
                columns = {
                    "key": keys.take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(check, pa.int64())}
                if with_ids:
                    ends = pa.array(np.cumsum([0, *length]), pa.int32())
                    columns["ids"] = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(held), np.int32)))
                yield pa.record_batch(columns)

    return run


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
                 tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every text's ids and an end id 0, cut into pieces of ``capacity`` where longer; the first piece takes the rest.

    Per piece: ``key``, ``piece`` from 0, ``start`` (ids of the text before
    it), ``length`` and ``ids_crc32`` (over little-endian 32-bit ids), and the
    ``ids`` themselves if wanted.  A null text is empty and gives one piece
    with the end id.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(
        _pieces(tokenizer or default_tokenizer(), capacity, with_ids),
        f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids,
    ).withColumnRenamed("key", key)


def packed_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
                  tokenizer: str | None = None) -> DataFrame:
    """Training sequences with their tokens: the columns of `token_pieces`, ``ids`` included, and of `pack`.

    A sequence's ids are those of its pieces in order of ``offset``.  The
    pieces are placed by their lengths alone; the ids are shuffled once.
    """
    pieces = stored(token_pieces(docs, key, text, capacity, tokenizer, with_ids=True).withColumn(
        "piece_row", F.monotonically_increasing_id()), "pieces")
    placed = stored(pack(pieces.drop("ids"), capacity), "placed")
    return placed.join(pieces.select("piece_row", "ids"), "piece_row").drop("piece_row")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, each with its training sequence and its place there."""
    return pack(token_pieces(spark.read.parquet(f"{root}/documents.parquet")))
