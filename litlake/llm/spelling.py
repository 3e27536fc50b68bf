"""Groups spelling variants: words one edit apart, each led back to its most frequent form.

Near words are found with a bit-sliced index.  For a group of words it holds
one bit set for each position and letter: the words with that letter there.
A word is compared with all words of the group at once, letter by letter.
One set keeps the words that agree so far.  Two more keep those that agree but
for one edit: read at the same position after a replaced letter, and one
position ahead after a letter that only the other word has.

Two words one edit apart agree before it and behind it, so words are grouped
by what they hold outside a span of positions that may contain the edit.
Crowded groups are split by halving the span, until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.llm.common import slices, stored

WORD = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_CHARS, LEAST_COUNT, DOMINANCE = 7, 2, 10
TILE_LETTERS, TILE_QUERIES = 24_000, 1024
# More than the words that can differ from each other in one position, of the letters above: such a group has no smaller part.
CROWDED = 20_000


def word_counts(docs: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, for words of enough letters and occurrences.

    Words are runs of Latin letters; A-Z count as a-z.  Null texts have none.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), 1)).alias("word"))
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= least_count)


def _packed(holds: np.ndarray) -> np.ndarray:
    """Truth values along the last axis as bits of 64-bit numbers."""
    room = [(0, 0)] * (holds.ndim - 1) + [(0, -holds.shape[-1] % 64)]
    return np.packbits(np.pad(holds, room), axis=-1, bitorder="little").view(np.uint64)


class PositionIndex:
    """Bit sets over words by position and letter.  ``letters`` has a line of code points for each word, 0 behind its end."""

    def __init__(self, letters: np.ndarray):
        self.letters, self.sizes = letters, np.count_nonzero(letters, axis=1)
        self.known, code = np.unique(letters, return_inverse=True)
        self.code = code.reshape(letters.shape)
        which = np.arange(len(self.known))[:, None]
        self.bits = [_packed(self.code[:, position] == which) for position in range(letters.shape[1])]
        self.bits.append(np.zeros_like(self.bits[0]))

    def near(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of ``words``, all of length ``size``, and a word with one other letter or one letter more."""
        same = np.full((len(words), self.bits[0].shape[1]), ~np.uint64(0))
        replaced, longer = np.zeros_like(same), np.zeros_like(same)
        for position in range(size):
            letter = self.code[words, position]
            here = self.bits[position][letter]
            longer = (longer | same) & self.bits[position + 1][letter]
            replaced = (replaced & here) | (same & ~here)
            same &= here
        found = (replaced & _packed(self.sizes == size)) | ((longer | same) & _packed(self.sizes == size + 1))
        some, block = np.nonzero(found)
        bit = np.unpackbits(found[some, block][:, None].view(np.uint8), axis=1, bitorder="little")
        pair, place = np.nonzero(bit)
        return words[some[pair]], block[pair] * 64 + place


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Rows in order of their group, cut between groups into tiles of bounded size, each with the groups' numbers."""
    def tiles(rows: pa.Table, starts: np.ndarray):
        sizes = np.diff(starts)
        letters = sizes * (1 + rows["frame"].to_numpy()[starts[:-1]])
        for a, b in slices(letters.tolist(), TILE_LETTERS):
            yield np.repeat(np.arange(b - a), sizes[a:b]), rows.slice(starts[a], starts[b] - starts[a])

    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        group = held["group"].combine_chunks()
        starts = np.r_[0, 1 + np.flatnonzero(pc.not_equal(group[1:], group[:-1]).to_numpy(zero_copy_only=False))]
        yield from tiles(held, starts)  # the last group may go on in the next batch
        held = held.slice(starts[-1])
    if held is not None:
        yield from tiles(held, np.array([0, len(held)]))


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the tasks: the near words within each group.  Small groups share an index."""
    for group, tile in _tiles(batches):
        words = tile["word"].to_numpy()
        n, frame, first, last = (tile[c].to_numpy() for c in ("n", "frame", "first", "last"))
        index = PositionIndex(words.astype("U").view(np.uint32).reshape(len(words), -1))
        for size in np.unique(frame):
            asked = np.flatnonzero((frame == size) & (index.sizes == size))
            for at in range(0, len(asked), TILE_QUERIES):
                a, b = index.near(asked[at:at + TILE_QUERIES], int(size))
                own = group[a] == group[b]
                a, b = a[own], b[own]
                # A pair that agrees outside several spans counts where its first difference lies.
                differs = index.letters[a, :size] != index.letters[b, :size]
                place = np.where(differs.any(1), differs.argmax(1), size)
                own = (place >= first[a]) & ((place < last[a]) | (last[a] == size))
                a, b = a[own], b[own]
                longer = index.sizes[b] > size  # a longer word is found by the shorter one only
                a, b = np.r_[a, b[longer]], np.r_[b, a[longer]]
                yield pa.record_batch({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": n[b]})


def _grouped(rows: DataFrame) -> DataFrame:
    """Name each row's group: the frame, its span, and the word's letters before and behind the span."""
    behind = F.expr("right(word, frame - last)")
    return rows.withColumn("group", F.concat_ws("|", "frame", "first", "last", F.expr("left(word, first)"), behind))


def _halves(rows: DataFrame) -> DataFrame:
    """Each row twice, with the first and with the second half of its span."""
    middle = F.expr("(first + last) div 2").cast("int")
    spans = F.array(F.struct(F.col("first"), middle.alias("last")), F.struct(middle.alias("first"), F.col("last")))
    return _grouped(rows.withColumn("span", F.explode(spans)).select("word", "n", "frame", "span.*"))


def near_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Every ``word`` with every ``near`` word, exactly one letter inserted, deleted or replaced, and ``near_n``, its count.

    A frame holds the words of one length and of one letter more.
    """
    frames = F.explode(F.array(F.length("word"), F.length("word") - 1))
    whole = words.select("word", "n", frames.alias("frame")).withColumns({"first": F.lit(0), "last": F.col("frame")})
    rows = stored(_halves(whole), "word-groups")
    while True:
        sizes = rows.where("last - first > 1").groupBy("group").count().where(F.col("count") > crowded)
        large = stored(sizes.select("group"), "crowded-groups")
        if large.isEmpty():
            break
        split = _halves(rows.join(large, "group", "left_semi"))
        rows = stored(rows.join(large, "group", "left_anti").unionByName(split), "word-groups")
    ordered = rows.repartition("group").sortWithinPartitions("group")
    return ordered.mapInArrow(_near_pairs, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Each ``word`` with its ``form``, its ``root``, its count ``n``, ``n_near`` near words and the form's count ``form_n``.

    ``words`` has distinct words and their counts, as `word_counts` returns.
    The form is the near word with the highest count (the first in code-point
    order among equals), if that is at least ``dominance`` times the word's
    own; otherwise null.  The root is where the forms lead, or the word itself.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    strong = F.col("form_n") >= dominance * F.col("n")
    found = stored(joined.select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, F.col("form_n")).alias("form_n")), "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow tenfold with each step, so a few doublings reach every root.
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
