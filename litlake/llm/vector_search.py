"""Exact search for the vectors with the highest inner products, by a uniform threshold in three phases.

The components of a vector are divided over lists, and a score is the sum of
one part from each list.  First, every list names its best vectors for each
query; the k-th best whole score among them is a safe cutoff, since k vectors
are known to reach it.  Second, the cutoff is broadcast, and every list hands
over the vectors whose part is at least an even share of it: a vector below
that share in all lists cannot reach the cutoff.  Third, the whole scores of
the vectors handed over are resolved, and the best are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake.llm.common import row_keyed, stored
from litlake.llm.ranking import LOWEST, Best, best_rows

TOP = 5
SCALE = 256
LISTS = 2
BLOCK_NUMBERS = 2_000_000
TILE_QUERIES, TILE_ROWS = 512, 4096


def whole_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """``df`` with each component times ``scale``, rounded down to a whole number, as column ``levels``.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return df.where(usable).withColumn("levels", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(levels: pa.Array, width: int) -> np.ndarray:
    """One line for each vector; missing components at the end count as 0."""
    sizes = levels.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = levels.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    full = np.zeros((len(sizes), width), np.int64)
    full[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return full


def _parts(queries: np.ndarray, rows: np.ndarray, lists: int) -> list[np.ndarray]:
    """Each list's part of all scores, in the fastest number type that holds every sum exactly."""
    bound = max(1.0, np.abs(queries).max(initial=0)) * np.abs(rows).max(initial=0) * float(queries.shape[1])
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return [(queries[:, own].astype(kind) @ rows[:, own].T.astype(kind)).astype(np.int64)
            for own in (slice(i, None, lists) for i in range(lists))]


def _tiles(batches: Iterator[pa.RecordBatch], queries: np.ndarray, query_rows: np.ndarray, lists: int):
    """First query, row numbers, parts by list, and where a row is the query's own, for every tile of queries and rows."""
    for batch in batches:
        for at in range(0, len(batch), TILE_ROWS):
            tile = batch.slice(at, TILE_ROWS)
            rows, levels = tile.column(0).to_numpy(), matrix(tile.column(1), queries.shape[1])
            for first in range(0, len(queries), TILE_QUERIES):
                last = first + TILE_QUERIES
                yield first, rows, _parts(queries[first:last], levels, lists), query_rows[first:last, None] == rows


def _local_lists(shared, k: int, lists: int):
    """Phase 1 in a task: the best rows of every list for each query, with their whole scores."""
    def run(batches):
        queries, query_rows = shared.value
        best = [Best(len(queries), k, least=LOWEST + 1) for _ in range(lists)]
        for first, rows, parts, own in _tiles(batches, queries, query_rows, lists):
            whole = sum(parts)
            for named, part in zip(best, parts):
                named.add_tile(np.where(own, LOWEST, part), rows, first, whole)
        for named in best:
            yield pa.record_batch({"query_row": query_rows[named.query], "row": named.row, "score": named.whole})

    return run


def _resolved(shared, cutoffs, k: int, lists: int):
    """Phases 2 and 3 in a task: the rows with a large enough part in some list, then the best of their whole scores."""
    def run(batches):
        queries, query_rows = shared.value
        best = Best(len(queries), k)
        best.floor[:] = cutoffs.value
        share = -(-cutoffs.value // lists)
        for first, rows, parts, own in _tiles(batches, queries, query_rows, lists):
            enough = np.logical_or.reduce([part >= share[first:first + len(part), None] for part in parts]) & ~own
            query, column = np.nonzero(enough)
            whole = sum(part[query, column] for part in parts)
            enters = whole >= best.floor[query + first]
            best.add(query[enters] + first, rows[column[enters]], whole[enters])
        yield pa.record_batch({"query_row": query_rows[best.query], "row": best.row, "score": best.score})

    return run


def _search_block(rows: DataFrame, own: pa.Table, width: int, k: int, lists: int) -> DataFrame:
    """The best rows for one block of queries."""
    context, found = rows.sparkSession.sparkContext, "query_row long, row long, score long"
    query_rows = own["key"].to_numpy()
    shared = context.broadcast((matrix(own["levels"].combine_chunks(), width), query_rows))
    known = best_rows(rows.mapInArrow(_local_lists(shared, k, lists), found).distinct(), "query_row", "row", k)
    reached = known.where(F.col("rank") == k).select("query_row", "score").toArrow()
    cutoffs = np.full(len(query_rows), LOWEST + 1)  # every row is enough where fewer than k are known
    order = np.argsort(query_rows)
    cutoffs[order[np.searchsorted(query_rows[order], reached["query_row"].to_numpy())]] = reached["score"].to_numpy()
    return best_rows(rows.mapInArrow(_resolved(shared, context.broadcast(cutoffs), k, lists), found), "query_row", "row", k)


def highest_products(df: DataFrame, asked: Column, k: int = TOP, key: str = "vec_id", vector: str = "embedding",
                     scale: int = SCALE, lists: int = LISTS, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """For each row that ``asked`` selects, the ``k`` other rows with the highest inner product.

    Components are first multiplied by ``scale`` and rounded down.  Returns
    ``query_id``, ``rank`` from 1, ``key`` and ``score``; equal scores rank by
    ascending key, rows without a key last.  Vectors that are null or hold a
    null or non-finite component take no part; a shorter vector counts as
    padded with zeros.  Repeated rows are rows of their own, so a copy of the
    query can be its best match.  Scores are exact while they fit 64 bits.

    Queries are sent to the tasks in blocks of about ``block_numbers``
    components, and every block reads all rows twice.
    """
    marked = df.select(F.col(key), F.col(vector), F.coalesce(asked, F.lit(False)).alias("asked"))
    keyed = row_keyed(marked, key, [key, vector, "asked"], ordered=True)
    rows = stored(whole_vectors(keyed, f"c_{vector}", scale).select("key", "levels", F.col("c_asked").alias("asked")), "levels")
    # A row behind k + 1 equal ones can be among nobody's k best.
    copy = F.row_number().over(Window.partitionBy("levels").orderBy("key"))
    candidates = stored(rows.select("key", "levels", copy.alias("copy")).where(F.col("copy") <= k + 1).drop("copy"), "candidates")
    width, total = rows.agg(F.coalesce(F.max(F.size("levels")), F.lit(0)), F.count_if("asked")).first()
    # By hash a block is about half full, so that chance cannot fill one far beyond the bound.
    blocks = max(1, -(-2 * total * width // block_numbers)) if total * width > block_numbers else 1
    result = None
    for block in range(blocks):
        own = rows.where(F.col("asked") & (F.pmod(F.xxhash64("key"), F.lit(blocks)) == block)).select("key", "levels").toArrow()
        part = _search_block(candidates, own, width, k, lists)
        result = part if result is None else result.union(part)
    names = keyed.select("key", F.col(f"c_{key}").alias("name"))
    named = result.join(names.toDF("query_row", "query_id"), "query_row").join(names.toDF("row", "found"), "row")
    return named.select("query_id", "rank", F.col("found").alias(key), "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, as a reference to measure approximate indexes against."""
    return highest_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.levels, c.levels)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
