"""A compact file format for token ids: patched frame-of-reference blocks.

A file is a row of frames, each followed by a line feed.  A frame holds
whole documents: their keys and lengths, and all their ids in blocks of
1024.  A block stores its smallest id and the distance of every id from it,
packed at a width that fits 95 of 100 of them.  What the others have above
that width is kept in a list of exceptions.  An index gives the byte at
which each block starts, so that a reader can go to one directly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake.llm.common import scratch_path, slices, stored
from litlake.llm.tokens import default_tokenizer, encoder

MAGIC = b"PFR1"
BLOCK = 1024
FITTING = 0.95
FRAME_IDS = 262_144
FRAMES_PER_FILE = 32
CHUNK_CHARS = 1_000_000
END = bytes(4)
_HEAD = np.dtype([("low", "<u4"), ("width", "<u1"), ("last", "<u1", 3), ("exceptions", "<u4")])


def _lanes(width: int) -> Iterator[tuple[int, int, int]]:
    """Where each of 64 values of ``width`` bits lies in ``width`` 64-bit words: value, word, shift."""
    return ((i, i * width // 64, i * width % 64) for i in range(64))


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 1024 values at ``width`` bits each, as rows of 64-bit words."""
    lanes = np.ascontiguousarray(values.reshape(len(values), -1, 64).transpose(2, 0, 1))
    words = np.zeros((width, *lanes.shape[1:]), np.uint64)
    for i, word, shift in _lanes(width):
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return words.transpose(1, 2, 0).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of :func:`_pack`."""
    if not width:
        return np.zeros((len(words), BLOCK), np.uint64)
    by_word = np.ascontiguousarray(words.reshape(len(words), -1, width).transpose(2, 0, 1))
    lanes = np.empty((64, *by_word.shape[1:]), np.uint64)
    for i, word, shift in _lanes(width):
        lanes[i] = by_word[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[i] |= by_word[word + 1] << np.uint64(64 - shift)
    lanes &= np.uint64((1 << width) - 1)
    return lanes.transpose(1, 2, 0).reshape(len(words), BLOCK)


def pack_ids(ids: np.ndarray) -> bytes:
    """The block index and the blocks of an array of unsigned 32-bit ids."""
    count = -(-len(ids) // BLOCK)
    values = np.zeros(count * BLOCK, np.uint64)
    values[:len(ids)] = ids
    if len(ids):
        values[len(ids):] = ids[-1]
    values = values.reshape(count, BLOCK)
    low = values.min(axis=1, initial=1 << 32) if count else np.zeros(0, np.uint64)
    values -= low[:, None]
    fitting = int(BLOCK * FITTING) - 1
    width = np.frexp(np.partition(values, fitting, axis=1)[:, fitting].astype(np.float64))[1] if count else np.zeros(0, int)
    heads, bodies = np.zeros(count, _HEAD), [b""] * count
    heads["low"], heads["width"] = low, width
    for bits in np.unique(width):
        own = np.flatnonzero(width == bits)
        above = values[own] >> np.uint64(bits)
        packed = _pack(values[own] & np.uint64((1 << int(bits)) - 1), int(bits)) if bits else np.zeros((len(own), 0), np.uint64)
        rows, places = np.nonzero(above)
        ends = np.searchsorted(rows, np.arange(len(own) + 1))
        high = above[rows, places].astype("<u4")
        places = places.astype("<u2")
        for k, block in enumerate(own):
            a, b = ends[k], ends[k + 1]
            heads["exceptions"][block] = b - a
            bodies[block] = packed[k].astype("<u8").tobytes() + places[a:b].tobytes() + high[a:b].tobytes()
    parts = [head + body for head, body in zip(map(bytes, heads), bodies)]
    index = np.cumsum([0, *map(len, parts)]).astype("<i8")
    return index.tobytes() + b"".join(parts)


def unpack_ids(data: memoryview, length: int) -> np.ndarray:
    """The ids of :func:`pack_ids`, of which there are ``length``."""
    count = -(-length // BLOCK)
    index = np.frombuffer(data, "<i8", count + 1)
    body = data[index.nbytes:]
    heads = np.array([np.frombuffer(body, _HEAD, 1, at)[0] for at in index[:-1].tolist()], _HEAD)
    values = np.empty((count, BLOCK), np.uint64)
    for bits in np.unique(heads["width"]).tolist():
        own = np.flatnonzero(heads["width"] == bits)
        size = bits * BLOCK // 64
        words = np.array([np.frombuffer(body, "<u8", size, index[k] + _HEAD.itemsize) for k in own]).reshape(len(own), size)
        values[own] = _unpack(words, bits)
        for k in own[heads["exceptions"][own] > 0].tolist():
            n, at = int(heads["exceptions"][k]), int(index[k]) + _HEAD.itemsize + 8 * size
            places = np.frombuffer(body, "<u2", n, at)
            values[k, places] |= np.frombuffer(body, "<u4", n, at + 2 * n).astype(np.uint64) << np.uint64(bits)
    return (values + heads["low"][:, None]).reshape(-1)[:length].astype("<u4")


def frame(keys: list[int | None], documents: list[bytes]) -> bytes:
    """Documents, given as packed 32-bit ids, as one frame."""
    known = np.array([key is not None for key in keys], np.uint8)
    numbers = np.array([key or 0 for key in keys], "<i8")
    lengths = np.array([len(d) // 4 for d in documents], "<i8")
    ids = pack_ids(np.frombuffer(b"".join(documents), "<u4"))
    body = numbers.tobytes() + lengths.tobytes() + known.tobytes() + ids
    return MAGIC + np.array([len(keys), len(body)], "<i8").tobytes() + body


def frames(data: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Keys, lengths and ids of every frame of a file."""
    view, at = memoryview(data), 0
    while at < len(data):
        if view[at:at + 4] != MAGIC:
            raise ValueError(f"no frame at byte {at}")
        n, size = np.frombuffer(view, "<i8", 2, at + 4).tolist()
        at += 20
        numbers, lengths = np.frombuffer(view, "<i8", n, at), np.frombuffer(view, "<i8", n, at + 8 * n)
        known = np.frombuffer(view, np.uint8, n, at + 16 * n)
        ids = unpack_ids(view[at + 17 * n:at + size], int(lengths.sum()))
        yield [key if there else None for key, there in zip(numbers.tolist(), known.tolist())], lengths, ids
        at += size + 1  # the line feed


def _encoded(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        keys, documents, held = [], [], 0
        for batch in batches:
            own, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices([len(t) for t in texts], CHUNK_CHARS):
                for key, ids in zip(own[a:b], encode(texts[a:b])):
                    keys.append(key)
                    documents.append(ids + END)
                    held += len(ids) // 4 + 1
                    if held >= FRAME_IDS:
                        yield pa.record_batch({"frame": pa.array([frame(keys, documents)])})
                        keys, documents, held = [], [], 0
        if keys:
            yield pa.record_batch({"frame": pa.array([frame(keys, documents)])})

    return run


def write_token_files(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> None:
    """Write the ids of every text, each followed by the end id 0, in ascending order of ``key``.

    Files hold ranges of keys.  A file has at most 32 frames, and a frame
    ends with the document that brings it to 262,144 ids.  Keys are whole numbers.
    Null keys come first and stay null; a null text is empty.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    encoded = (
        rows.repartitionByRange("key").sortWithinPartitions("key")
        .mapInArrow(_encoded(tokenizer or default_tokenizer()), "frame binary")
    )
    # The text writer puts down the bytes as they are, through any file system Spark knows.
    (encoded.select(F.col("frame").cast("string")).write
     .option("maxRecordsPerFile", FRAMES_PER_FILE).option("lineSep", "\n").option("compression", "none").text(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            before = 0
            for keys, lengths, ids in frames(content.as_buffer()):
                data, ends = ids.tobytes(), np.cumsum(lengths)
                cuts = zip((4 * (ends - lengths)).tolist(), (4 * ends).tolist())
                yield pa.record_batch({
                    "file": pa.array([name.as_py()] * len(keys), pa.string()),
                    "key": pa.array(keys, pa.int64()),
                    "before": pa.array(before + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in cuts], pa.int64())})
                before += int(lengths.sum())


def file_numbers(file: str) -> list[Column]:
    """The numbers in the name of a written file: its task's, then its own within the task."""
    return [F.regexp_extract(file, pattern, 1).cast("long") for pattern in (r"part-(\d+)[^/]*$", r"-c(\d+)[^/]*$")]


def token_file_report(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: ``key``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = stored(files.mapInArrow(_documents, "file string, key long, before long, n_tokens long, ids_crc32 long"), "token-report")
    # One row per file: its ids, and its place by the numbers in its name, which follow the keys.
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(*file_numbers("file")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return found.join(stored(starts, "file-starts"), "file").select(
        "key", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and report, from the files, each document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path)
    return token_file_report(spark, path).withColumnRenamed("key", "doc_id")
