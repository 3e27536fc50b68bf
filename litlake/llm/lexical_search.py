"""Ranked search of a corpus for the terms of many short texts at once.

A term weighs more the fewer documents hold it, and counts for more in a
document the more often it occurs there and the shorter the document is.  All
scores are whole numbers, so that they do not depend on how the corpus is cut
into tasks.

The items and a tile of documents meet as two dense matrices: how often each
item holds each term, and what each term adds to each document's score.
Their product is computed in double precision.  A matrix tile has so few
terms and so small counts that no partial sum reaches 2^53, which keeps every
product exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import row_keyed
from litlake.llm.ranking import Best, best_rows

TOP = 20
BLOCK_CHARS = 4_000_000
TILE_DOCS, TILE_TERMS, TILE_ITEMS = 1024, 1024, 1024
TILE_WORDS = 2_000_000
PIECE_BYTES = 1_000_000
DIGIT_BITS = 7
IMPACT_SCALE = 1_000_000_000

# ASCII letters and digits and all other characters beyond ASCII make terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in lists of bounded size."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class Items:
    """The items of one block as (item, term, count) entries, in order of item and term."""

    def __init__(self, texts: list[str]):
        self.number: dict[bytes, int] = {}
        codes = [np.array([self.number.setdefault(t, len(self.number)) for part in terms(text.encode("utf-8", "replace"))
                           for t in part], np.int64) for text in texts]
        width = max(1, len(self.number))
        own = np.repeat(np.arange(len(codes)), [len(c) for c in codes]) * width + np.concatenate([*codes, np.zeros(0, np.int64)])
        entries, self.count = np.unique(own, return_counts=True)
        self.item, self.term = np.divmod(entries, width)
        self.size = len(texts)


class Tiles:
    """Cuts documents into tiles: row numbers, lengths in terms, and the (document, term, count) entries of known terms."""

    def __init__(self, number: dict[bytes, int]):
        self.number = number

    def __call__(self, batches: Iterator[pa.RecordBatch]):
        rows, sizes, codes, words = [], [], [], 0
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                size, known = 0, []
                for part in terms(text.as_py() or b""):
                    size += len(part)
                    known += [t for t in map(self.number.get, part) if t is not None]
                rows.append(row)
                sizes.append(size)
                codes.append(np.array(known, np.int64))
                words += len(known)
                if len(rows) == TILE_DOCS or words > TILE_WORDS:
                    yield self.tile(rows, sizes, codes)
                    rows, sizes, codes, words = [], [], [], 0
        if rows:
            yield self.tile(rows, sizes, codes)

    def tile(self, rows, sizes, codes):
        width = max(1, len(self.number))
        own = np.repeat(np.arange(len(rows)), [len(c) for c in codes]) * width + np.concatenate(codes)
        entries, count = np.unique(own, return_counts=True)
        return np.array(rows, np.int64), sizes, *np.divmod(entries, width), count


def _count_terms(number):
    """For the tasks: documents holding each known term; under -1 the documents with a term, under -2 all terms."""
    def run(batches):
        held, documents, total = np.zeros(len(number.value), np.int64), 0, 0
        for _, sizes, _, term, _ in Tiles(number.value)(batches):
            held += np.bincount(term, minlength=len(held))
            documents += sum(n > 0 for n in sizes)
            total += sum(sizes)
        some = np.flatnonzero(held)
        yield pa.record_batch({"term": np.r_[some, -1, -2], "n": np.r_[held[some], documents, total]})

    return run


def impacts(sizes: list[int], document: np.ndarray, count: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each entry of a tile adds to a score for a term of weight 1; below 10^6."""
    length = np.array([75 + 25 * n * documents // total for n in sizes], np.int64)
    return IMPACT_SCALE * count // (1000 * count + 12 * length[document])


def _among(part: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries whose term is in the sorted ``part``, and the term's place there."""
    place = np.minimum(np.searchsorted(part, term), len(part) - 1)
    own = np.flatnonzero(part[place] == term)
    return own, place[own]


def products(items: Items, first: int, last: int, document: np.ndarray, term: np.ndarray, impact: np.ndarray,
             documents: int) -> np.ndarray:
    """The exact scores of a tile's documents for the items from ``first`` to ``last``."""
    scores = np.zeros((last - first, documents), np.int64)
    asked = slice(*np.searchsorted(items.item, [first, last]))
    shared = np.intersect1d(items.term[asked], term)  # only terms that both tiles hold take up room
    for at in range(0, len(shared), TILE_TERMS):
        part = shared[at:at + TILE_TERMS]
        own, place = _among(part, term)
        added = np.zeros((len(part), documents))
        added[place, document[own]] = impact[own]
        own, place = _among(part, items.term[asked])
        item, counts, shift = items.item[asked][own] - first, items.count[asked][own], 0
        # An impact is below 2^36 and a digit below 2^7, so 2^10 of their products add up to less than 2^53.
        while counts.any():
            held = np.zeros((last - first, len(part)))
            held[item, place] = counts & (2**DIGIT_BITS - 1)
            scores += (held @ added).astype(np.int64) << shift
            counts, shift = counts >> DIGIT_BITS, shift + DIGIT_BITS
    return scores


def _search(shared, k: int):
    def run(batches):
        items, item_rows, weights, documents, total = shared.value
        best = Best(items.size, k, least=1)
        for rows, sizes, document, term, count in Tiles(items.number)(batches):
            impact = weights[term] * impacts(sizes, document, count, documents, total)
            for first in range(0, items.size, TILE_ITEMS):
                last = min(first + TILE_ITEMS, items.size)
                best.add_tile(products(items, first, last, document, term, impact, len(rows)), rows, first)
        yield pa.record_batch({"item_row": item_rows[best.query], "row": best.row, "score": best.score})

    return run


def _search_block(rows: DataFrame, own: list, k: int) -> DataFrame:
    """The best documents of each item of a block, by row number.  Reads the corpus twice: to count and to score."""
    context = rows.sparkSession.sparkContext
    items = Items([r.text for r in own])
    number = context.broadcast(items.number)
    counted = dict(rows.mapInArrow(_count_terms(number), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, total = counted.get(-1, 0), counted.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counted.get(t, 0) + 1)))
                        for t in range(len(items.number))], np.int64)
    shared = context.broadcast((items, np.array([r.key for r in own], np.int64), weights, documents, max(1, total)))
    return best_rows(rows.mapInArrow(_search(shared, k), "item_row long, row long, score long"), "item_row", "row", k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = TOP, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item``, ``rank`` from 1, ``key`` and ``score``.

    Equal scores rank by ascending key, rows without a key last.  Documents
    with score 0 are never returned, so an item can have fewer than ``k`` rows
    or, with a null text or no term, none.  Repeated items are each answered;
    repeated documents each count.  If both keys have one name, the item's
    column is called ``item_`` and that name.

    The items are sent to the tasks in blocks of about ``block_chars``
    characters (a longer item is sent whole), and each block reads the corpus twice.
    """
    rows = row_keyed(docs, key, [key, text], ordered=True)
    asked = row_keyed(items, item, [item, item_text]).withColumnRenamed(f"c_{item_text}", "text").where("text <> ''")
    asked = asked.select("key", "text", F.col(f"c_{item}").alias("item"))
    total = asked.agg(F.coalesce(F.sum(F.length("text") + 60), F.lit(0))).first()[0]
    # By hash a block is about half full, so that chance cannot fill one far beyond the bound.
    blocks = -(-2 * total // block_chars) if total > block_chars else 1
    result = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).select("key", "text").collect()
        if own or (result is None and block == blocks - 1):
            part = _search_block(rows.select("key", f"c_{text}"), own, k)
            result = part if result is None else result.union(part)
    keyed = rows.select(F.col("key").alias("row"), F.col(f"c_{key}").alias("found"))
    named = keyed.join(F.broadcast(result), "row").join(asked.select(F.col("key").alias("item_row"), "item"), "item_row")
    return named.select(F.col("item").alias(f"item_{item}" if item == key else item), "rank", F.col("found").alias(key), "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item the 20 documents of the corpus that fit its terms best, to judge how the two overlap."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
