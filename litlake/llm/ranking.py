"""The best rows of each query, first within a task and then over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWEST = np.iinfo(np.int64).min
MERGE_GROUPS = 64


class Best:
    """The ``k`` best rows of every query seen so far; equal scores go to the smaller row number.

    ``floor`` holds the score that a row needs to enter: no row below it can
    be among the best, and a row equal to it can, if its number is smaller.
    ``whole`` is a second value kept with each row.
    """

    def __init__(self, queries: int, k: int, least: int = LOWEST):
        self.k, self.floor = k, np.full(queries, least, np.int64)
        self.query, self.row, self.score, self.whole = (np.zeros(0, np.int64) for _ in range(4))

    def add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray, whole: np.ndarray | None = None) -> None:
        """Take in the scores of some rows, each for its query."""
        if not len(query):
            return
        new = (query, row, score, score if whole is None else whole)
        query, row, score, whole = (np.concatenate(pair) for pair in zip((self.query, self.row, self.score, self.whole), new))
        order = np.lexsort((row, -score, query))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        last = place == self.k - 1
        self.floor[query[last]] = score[last]
        order = order[place[order] < self.k]
        self.query, self.row, self.score, self.whole = query[order], row[order], score[order], whole[order]

    def add_tile(self, scores: np.ndarray, rows: np.ndarray, first: int = 0, whole: np.ndarray | None = None) -> None:
        """Take in a tile of scores: one line for each query from ``first`` on, one column for each row."""
        enters = scores >= self.floor[first:first + len(scores), None]
        crowded = np.flatnonzero(enters.sum(1) > self.k)
        if len(crowded):
            least = np.partition(scores[crowded], -self.k, axis=1)[:, -self.k]
            enters[crowded] &= scores[crowded] >= least[:, None]
        query, column = np.nonzero(enters)
        self.add(query + first, rows[column], scores[query, column], None if whole is None else whole[query, column])


def best_rows(found: DataFrame, query: str, row: str, k: int) -> DataFrame:
    """``found`` with each query's ``k`` highest scores only and their ``rank`` from 1; ties go to the smaller row.

    The lists of the tasks are first merged in groups, so that no task reads
    more than a share of one query's lists.
    """
    order = (F.desc("score"), F.asc(row))
    shares = found.withColumn("share", F.pmod(F.xxhash64(row), F.lit(MERGE_GROUPS)))
    merged = shares.withColumn("rank", F.row_number().over(Window.partitionBy(query, "share").orderBy(*order))).where(
        F.col("rank") <= k)
    return merged.drop("share").withColumn("rank", F.row_number().over(Window.partitionBy(query).orderBy(*order))).where(
        F.col("rank") <= k)
