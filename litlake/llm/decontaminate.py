"""Finding benchmark passages in a corpus, exact or lightly edited.

The search filters by the q-gram lemma.  If a passage of ``m`` characters
occurs with at most ``k`` edits, the two texts share at least
``m - q + 1 - k * q`` of their q-grams, and all of these lie on diagonals
(text position minus passage position) no more than ``k`` apart.  Sorted by
diagonal, the shared q-grams of a region form a band that slides over all
overlapping bands at once; only regions that reach the count are aligned,
within their band, to settle the edits.

Passages so short that eight-character q-grams would not leave a count above
zero are looked up by five-character ones, and those that allow no edit at all
by plain search.
"""

from __future__ import annotations

from collections.abc import Iterator

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import row_keyed, slices, stored

GRAM, SHORT_GRAM = 8, 5
EDIT_SHARE = 0.1
CHUNK_CHARS = 2_000_000
BLOCK_CHARS = 4_000_000
SHARED_GRAMS = 4_000_000
_TABLE_BITS = 22
_SPACES = {ord(c): " " for c in "\t\n\x0b\x0c\r"}


def _spaced(text: str) -> str:
    """Lower case with every white-space character as a blank; no character moves."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    return lower.translate(_SPACES)


def plain(text: str) -> str:
    """Lower case with one blank for each run of white space, so that layout and indentation do not count."""
    return re.sub("  +", " ", _spaced(text))


def places_in(text: str) -> np.ndarray:
    """The place in ``text`` of every character of its plain form."""
    blank = np.frombuffer(_spaced(text).encode("utf-32-le", "surrogatepass"), np.uint32) == 32
    return np.flatnonzero(~(blank & np.r_[False, blank[:-1]]))


def _codes(texts: list[str]) -> np.ndarray:
    """One byte per character; different characters may share one, which only adds candidates."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return ((points * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def _grams(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` codes, eight at most, from each position on as one number."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    codes, grams = np.r_[codes, np.zeros(GRAM - size, np.uint8)], np.empty(n, np.uint64)
    for shift in range(GRAM):
        whole = codes[shift:shift + (len(codes) - shift) // 8 * 8].view(np.uint64)
        grams[shift::8] = whole[:len(grams[shift::8])]
    return grams & np.uint64(2**(8 * size) - 1)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def _sorted(numbers: np.ndarray) -> np.ndarray:
    """The numbers in order; where they crowd a small range it is quicker to count them."""
    if len(numbers) and numbers.max() < 4 * len(numbers):
        counts = np.bincount(numbers)
        return np.repeat(np.arange(len(counts)), counts)
    return np.sort(numbers)


def align(passage: str, text: str, low: int, high: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text``, and where that part ends.

    Only alignments on the diagonals ``low`` to ``high`` count.
    """
    wanted = np.frombuffer(passage.encode("utf-32-le", "surrogatepass"), np.uint32)
    given = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    far = len(wanted) + 1
    columns = np.arange(high - low + 1)
    row = np.where((columns + low >= 0) & (columns + low <= len(given)), 0, far)
    for i, character in enumerate(wanted, 1):
        at = columns + low + i  # the number of text characters used, by diagonal
        inside = (at >= 1) & (at <= len(given))
        same = np.zeros(len(columns), bool)
        same[inside] = given[at[inside] - 1] == character
        best = np.where(inside, row + ~same, far)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        best[at < 0] = far
        best[at > len(given)] = far
        row = np.minimum.accumulate(best - columns) + columns
        row[at > len(given)] = far
    end = int(np.argmin(row))
    return int(row[end]), end + low + len(wanted)


class GramIndex:
    """The q-grams of some passages.  ``edits`` holds each passage's budget, which leaves at least one shared q-gram."""

    def __init__(self, texts: list[str], edits: np.ndarray, gram: int):
        self.gram, self.edits = gram, edits
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.least = self.sizes - gram + 1 - edits * gram
        grams = [_grams(_codes([text]), gram) for text in texts]
        of, at = np.repeat(np.arange(len(texts)), [len(g) for g in grams]), np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.of, self.at = of[order], at[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << _TABLE_BITS, bool)
        self.present[_slot(self.grams)] = True

    def regions(self, texts: list[str], only: int | None = None) -> list[tuple[int, int, int, int]]:
        """Text, passage and first and last diagonal of every region with enough shared q-grams in its band.

        At most ``SHARED_GRAMS`` pairs of equal q-grams are held at once.  Where
        there would be more, because a q-gram is common in both, the texts are
        taken one by one, then in overlapping halves, then for ``only`` one
        passage.  What is left beyond that is a region without being counted.
        """
        gap = chr(0) * self.gram
        codes = _codes([part for text in texts for part in (text, gap)])
        starts = np.cumsum([0, *(len(t) + self.gram for t in texts)])
        grams = _grams(codes, self.gram)
        places = np.flatnonzero(self.present[_slot(grams)])
        rank = np.minimum(np.searchsorted(self.grams, grams[places]), len(self.grams) - 1)
        known = self.grams[rank] == grams[places]
        places, rank = places[known], rank[known]
        first, count = self.first[rank], self.count[rank]
        if only is not None:
            own = np.flatnonzero(self.of == only)
            first = np.searchsorted(own, first)
            count = np.searchsorted(own, self.first[rank] + count) - first
        if count.sum() > SHARED_GRAMS:
            return self._in_parts(texts, only)
        entry = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        if only is not None:
            entry = own[entry]
        # Every pair of a passage and a text has a span of its own, wide enough that no band reaches into the next.
        longest = int(self.sizes.max())
        span = max(map(len, texts), default=0) + self.gram + 2 * longest
        text = np.searchsorted(starts, places, "right") - 1
        shared = _sorted(self.of[entry] * (len(texts) * span) + np.repeat(text * span + places - starts[text], count)
                         - self.at[entry] + longest)
        of = shared // max(1, len(texts) * span)
        last = np.arange(len(shared)) + self.least[of] - 1
        fits = np.flatnonzero(last < len(shared))
        fits = fits[shared[last[fits]] - shared[fits] <= self.edits[of[fits]]]
        if not len(fits):
            return []
        # Regions whose bands touch are one.
        new = np.r_[True, shared[fits][1:] - shared[last[fits]][:-1] > self.edits[of[fits]][1:]]
        ends = np.r_[np.flatnonzero(new)[1:], len(fits)] - 1
        pair, low = np.divmod(shared[fits[new]], span)
        high = shared[last[fits[ends]]] - pair * span
        passage, text = np.divmod(pair, len(texts))
        return list(zip(text.tolist(), passage.tolist(), (low - longest).tolist(), (high - longest).tolist()))

    def _in_parts(self, texts: list[str], only: int | None) -> list[tuple[int, int, int, int]]:
        if len(texts) > 1:
            return [(i, *found[1:]) for i, text in enumerate(texts) for found in self.regions([text], only)]
        size = len(texts[0])
        reach = int((self.sizes + self.edits).max() if only is None else self.sizes[only] + self.edits[only])
        if size > 4 * reach:
            half = size // 2
            behind = [(0, p, low + half, high + half) for _, p, low, high in self.regions([texts[0][half:]], only)]
            return self.regions([texts[0][:half + reach]], only) + behind
        if only is None:
            return [found for passage in range(len(self.sizes)) for found in self.regions(texts, passage)]
        return [(0, only, -int(self.edits[only]), size)]


class PassageIndex:
    """A bounded set of passages to search for, each with up to ``edit_share`` of its characters edited."""

    def __init__(self, passages: list[tuple[int, str]], edit_share: float):
        self.keys = np.array([key for key, _ in passages], np.int64)
        self.texts = [plain(text) for _, text in passages]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.floor(sizes * edit_share + 1e-9).astype(np.int64)
        self.exact = np.flatnonzero((self.edits == 0) & (sizes < GRAM))
        self.indexes = []
        rest = np.ones(len(sizes), bool)
        rest[self.exact] = False
        for gram in (GRAM, SHORT_GRAM, 1):
            own = np.flatnonzero(rest & (sizes >= gram * (self.edits + 1)))
            rest[own] = False
            if len(own):
                self.indexes.append((own, GramIndex([self.texts[i] for i in own], self.edits[own], gram)))
        if rest.any():
            raise ValueError("edit_share must be below 1")

    def _aligned(self, text: str, passage: int, low: int, high: int) -> tuple[int, int, int] | None:
        """Edits, start and end of the best match of a passage in a region, if it keeps to the budget."""
        wanted, budget = self.texts[passage], int(self.edits[passage])
        start = text.find(wanted)
        if start >= 0:
            return 0, start, start + len(wanted)
        first = max(0, low - budget)
        part = text[first:high + len(wanted) + 2 * budget]
        edits, end = align(wanted, part, low - budget - first, high + budget - first)
        if edits > budget:
            return None
        _, length = align(wanted[::-1], part[:end][::-1], -budget, budget)
        return edits, first + end - length, first + end

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """Per text and passage found in it: their places in the lists, the match's start and end, and its edits."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        plains = [plain(text) for text in texts]
        for own, index in self.indexes:
            for text, number, low, high in index.regions(plains):
                passage = int(own[number])
                found = self._aligned(plains[text], passage, low, high)
                if found:
                    best[text, passage] = min(found, best.get((text, passage), found))
        for passage in self.exact.tolist():
            for text, whole in enumerate(plains):
                start = whole.find(self.texts[passage])
                if start >= 0:
                    best[text, passage] = (0, start, start + len(self.texts[passage]))
        places = {text: places_in(texts[text]) for text, _ in best}
        return [(text, passage, int(places[text][start]), int(places[text][end - 1]) + 1, edits)
                for (text, passage), (edits, start, end) in sorted(best.items())]


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices([len(t) for t in texts], CHUNK_CHARS):
                found = index.value.search(texts[a:b])
                text, passage, start, end, edits = (list(c) for c in zip(*found)) if found else ([], [], [], [], [])
                yield pa.record_batch({
                    "key": keys.take(pa.array([a + t for t in text], pa.int64())),
                    "passage": pa.array(index.value.keys[np.array(passage, np.int64)]),
                    "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64()),
                    "edits": pa.array(edits, pa.int64())})

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", edit_share: float = EDIT_SHARE,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every pair of a document and a benchmark item that occurs in it with at most ``edit_share`` edits.

    Letter case and the kind and amount of white space do not count as edits.
    Returns ``key``, ``item``, the ``start`` and ``end`` of the best match in the
    document (characters) and its ``edits``.  Null and empty texts match
    nothing; an item of fewer than ten characters has to occur unedited.
    Repeated items are each reported.  If both keys have one name, the item's
    column is called ``item_`` and that name.

    The benchmark is sent to the tasks in blocks of at most ``block_chars``
    characters (an item longer than that is a block of its own), and every
    block is searched in all documents.
    """
    spark = docs.sparkSession
    items = row_keyed(benchmark, item, [item, item_text]).where(F.length(f"c_{item_text}") > 0)
    items = items.select("key", F.col(f"c_{item}").alias("item"), F.col(f"c_{item_text}").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n"), F.max(F.length("text")).alias("longest")).first()
    # By hash a block is about half full, so that chance cannot fill one far beyond the bound.
    blocks = max(1, -(-2 * total.n // block_chars)) if total.n > block_chars else 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    found = None
    for block in range(blocks if total.n else 0):
        own = items.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).select("key", "text").collect()
        if own:
            index = spark.sparkContext.broadcast(PassageIndex([(r.key, r.text) for r in own], edit_share))
            part = rows.mapInArrow(_search(index), f"key {kind}, passage long, start long, end long, edits long")
            found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], f"key {kind}, passage long, start long, end long, edits long")
    named = found.join(items.select(F.col("key").alias("passage"), "item"), "passage")
    return named.select(F.col("key").alias(key), F.col("item").alias(f"item_{item}" if item == key else item), "start", "end", "edits")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item occurs.  Documents without a key are judged like any other."""
    rows = row_keyed(docs, key, docs.columns)
    found = stored(benchmark_matches(rows, benchmark, "key", "c_text").select("key").distinct(), "contaminated")
    return rows.join(found, "key", "left_anti").select(*[F.col(f"c_{c}").alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item, the place of the match and its edits."""
    return benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
