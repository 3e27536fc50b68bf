"""Exact removal of long word sequences that occur more than once in a corpus.

The search works by recompression.  Every text starts as a row of symbols,
one per word.  Runs of an equal word, then neighbouring pairs, are replaced
by new symbols, round after round.  A symbol's name is a hash of its parts,
so equal parts get equal names everywhere in the corpus, and which pairs
merge depends on names alone.  Equal passages therefore grow the same
symbols in their interior, whatever surrounds them.

Each symbol knows its *evidence*: the words that fix its formation.  If a
window of words occurs twice, so does every symbol whose evidence lies
within it.  A symbol that occurs once in the corpus thus clears all windows
that hold its evidence.  The windows left over, little more than the truly
repeated ones, are told apart by the symbols they consist of: every round
sets aside the symbols at a window's edges that its surroundings may have
shaped, and what lies between goes on to grow into ever higher symbols.
Windows are equal exactly if they give the same symbols in the same rounds.

Both comparisons are a count per name, aggregated before the shuffle, that
keeps the place of names seen once.  No group of occurrences is ever
collected, however common a passage is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import mix64, row_keyed, slices

WINDOW = 35
ROUNDS = 6
CHUNK_BYTES = 4_000_000
_FAR = 1 << 40
_WORD = re.compile(rb"[^ \t-\r]+")


def _hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in one array, and the number of words of each text."""
    digest, counts, hashes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = (text or "").encode().split()
        counts.append(len(words))
        hashes.extend(map(digest, words))
    return np.array(hashes, dtype=np.uint64), np.array(counts, dtype=np.int64)


def _run_starts(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where a word begins that differs from the one before it or opens a text."""
    return np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])


def _pairs(name: np.ndarray, together: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Which symbols can only join the one before them in this round, and which join the one behind them."""
    right = (mix64(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    return right, ~right & np.r_[right[1:], False] & together


def _pair_names(name: np.ndarray, merges: np.ndarray, factor: int = 3) -> np.ndarray:
    """The symbols' names, with those that join the one behind them named after both."""
    return np.where(merges, mix64(name * np.uint64(factor) + mix64(np.r_[name[1:], np.uint64(0)])), name)


def recompress(words: np.ndarray, owner: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of hashed words after naming runs and ``rounds`` rounds of pairs.

    ``owner`` tells which text a word belongs to; symbols never span two.
    Returns each symbol's name and the half-open range of words that is its
    evidence.  Evidence that reaches past a text's edge lies outside the
    text, so that no window can hold it.
    """
    n = len(words)
    if not n:
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = _run_starts(words, owner)
    length = np.diff(np.r_[start, n])
    name = np.where(length > 1, mix64(words[start] + length.astype(np.uint64)), words[start])
    low, high, owner = start - 1, start + length + 1, owner[start]
    edge = np.r_[True, owner[1:] != owner[:-1], True]
    low[edge[:-1]] = -_FAR
    high[edge[1:]] = _FAR

    for turn in range(1, rounds + 1):
        together = np.r_[owner[1:] == owner[:-1], False]
        right, merges = _pairs(name, together, turn)
        merged = np.r_[False, merges[:-1]]
        # A symbol stays single because of the neighbour that it could have joined.
        next_high = np.where(together, np.r_[high[1:], _FAR], _FAR)
        last_low = np.where(np.r_[False, together[:-1]], np.r_[-_FAR, low[:-1]], -_FAR)
        high = np.where(right, high, np.maximum(high, next_high))
        low = np.where(right & ~merged, np.minimum(low, last_low), low)
        low = np.where(merges, np.minimum(low, np.r_[low[1:], _FAR]), low)
        name = _pair_names(name, merges)
        stay = ~merged
        name, low, high, owner = name[stay], low[stay], high[stay], owner[stay]
    return name, low, high


def window_names(words: np.ndarray, owner: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent names for each window of hashed words that begins at a place in ``at``, made of its symbols.

    A window must lie within one text.  Its outermost runs count with the
    words they have inside.  In a round of pairs only the first symbol can
    join one outside to the left, and only the last one to the right; their
    names go into the window's.  All other symbols form as they do wherever
    the window occurs.  Every round takes at least one symbol of a window
    away, so that ``window`` rounds are enough, and most need about ten.
    """
    start = _run_starts(words, owner)
    run = np.zeros(len(words), np.int64)
    run[start] = 1
    run = np.cumsum(run) - 1
    length = np.diff(np.r_[start, len(words)])
    first, last, stop = run[at], run[at + window - 1], at + window
    left = np.minimum(start[first] + length[first], stop) - at
    right_end = np.where(last > first, stop - start[last], 0)

    factors = (3, 5)
    names = [mix64(words[start] * np.uint64(f) + length.astype(np.uint64)) for f in factors]
    names[0] = np.where(length > 1, mix64(words[start] + length.astype(np.uint64)), words[start])
    found = []
    for f in factors:
        edge = mix64(words[at] * np.uint64(f) + left.astype(np.uint64))
        found.append(mix64(edge * np.uint64(f) + mix64(words[stop - 1] * np.uint64(f) + right_end.astype(np.uint64))))

    owner, turn = owner[start], 0
    live = np.flatnonzero(first + 1 < last)
    low, high = first[live] + 1, last[live]
    while len(live):
        turn += 1
        right, merges = _pairs(names[0], np.r_[owner[1:] == owner[:-1], False], turn)
        from_left = right[low]
        from_right = ~right[high - 1] & (low + from_left < high)
        for f, name, whole in zip(factors, names, found):
            edges = np.where(from_left, name[low], np.uint64(0)) * np.uint64(f)
            edges = mix64(edges) + np.where(from_right, name[high - 1], np.uint64(0))
            whole[live] = mix64(whole[live] * np.uint64(f) + mix64(edges))
        low, high = low + from_left, high - from_right
        stay = ~np.r_[False, merges[:-1]]
        place = np.cumsum(stay) - 1
        names = [_pair_names(name, merges, f)[stay] for f, name in zip(factors, names)]
        owner, going = owner[stay], low < high
        live, low, high = live[going], place[low[going]], place[high[going] - 1] + 1
    return found[0], found[1]


def _symbols(window: int, rounds: int):
    """Per symbol: its name, its text's key, and the first and last window start that hold its evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in slices([len(t or "") for t in texts], CHUNK_BYTES):
                words, counts = _hashed_words(texts[a:b])
                owner = np.repeat(np.arange(b - a), counts)
                name, low, high = recompress(words, owner, rounds)
                fits = np.flatnonzero(high - low <= window)
                first_word = np.cumsum(counts) - counts
                of = owner[low[fits]]
                start = first_word[of]
                yield pa.record_batch({
                    "name": pa.array(name[fits].view(np.int64)),
                    "key": keys.slice(a, b - a).take(pa.array(of)),
                    "first": pa.array(np.maximum(high[fits] - start - window, 0)),
                    "last": pa.array(low[fits] - start),
                })

    return run


def _open_starts(n_words: int, window: int, cleared: list[dict]) -> np.ndarray:
    """Whether each window start of a text is still unexplained by the cleared ranges."""
    n = max(0, n_words - window + 1)
    change = np.zeros(n + 1, np.int64)
    if n and cleared:
        pairs = np.array(cleared, dtype=np.int64)
        first, last = pairs >> 32, pairs & 0xFFFFFFFF
        np.add.at(change, np.minimum(first, n), 1)
        np.add.at(change, np.minimum(last + 1, n), -1)
    return np.cumsum(change[:-1]) == 0 if n else np.zeros(0, bool)


def _windows(window: int):
    """Per window that no unique symbol clears: two names made of its symbols, its text and its start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            keys, texts, cleared = batch.column(0), batch.column(1).to_pylist(), batch.column(3)
            for a, b in slices([len(t or "") for t in texts], CHUNK_BYTES):
                hashes, counts, starts, of = [], [], [], []
                for i in range(a, b):
                    words = (texts[i] or "").encode().split()
                    free = np.flatnonzero(_open_starts(len(words), window, cleared[i].as_py() or []))
                    if len(free):
                        hashes.extend(map(xxhash.xxh64_intdigest, words))
                        counts.append(len(words))
                        starts.append(free)
                        of.append(i - a)
                if not of:
                    continue
                n_free, first_word = [len(free) for free in starts], np.cumsum(counts) - counts
                starts = np.concatenate(starts)
                one, two = window_names(np.array(hashes, dtype=np.uint64), np.repeat(np.arange(len(of)), counts),
                                        np.repeat(first_word, n_free) + starts, window)
                yield pa.record_batch({
                    "name": pa.array(one.view(np.int64)),
                    "name2": pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    "key": keys.slice(a, b - a).take(pa.array(np.repeat(of, n_free))),
                    "first": pa.array(starts),
                    "last": pa.array(starts),
                })

    return run


def _seen_once(places: DataFrame, *names: str) -> DataFrame:
    """Per text, the packed ranges of window starts whose name occurs once in the corpus."""
    once = (
        places.groupBy(*names)
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"),
             F.min(F.shiftleft("first", 32).bitwiseOR(F.col("last"))).alias("range"))
        .where("n = 1")
    )
    return once.groupBy("key").agg(F.collect_list("range").alias("cleared"))


def _spaced_cut(text: str, repeated: np.ndarray) -> str:
    """The text without the marked words and the white space behind each; other spacing stays."""
    raw, kept, done = text.encode(), [], 0
    starts = [m.start() for m in _WORD.finditer(raw)] + [len(raw)]
    edges = np.flatnonzero(np.diff(np.r_[0, repeated.astype(np.int8), 0]))
    for a, b in edges.reshape(-1, 2):
        kept.append(raw[done:starts[a]])
        done = starts[b]
    return b"".join([*kept, raw[done:]]).decode()


def _cut(window: int, keep_spacing: bool):
    """Per row: words of the text, words removed and the text that stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            texts, copies, by_symbol, by_window, *rest = batch.columns
            for text, same, one, two in zip(texts.to_pylist(), copies.to_pylist(), by_symbol, by_window):
                words = (text or "").encode().split()
                if same != 1:  # none: a copy of a text that was searched
                    starts = np.ones(max(0, len(words) - window + 1), bool)
                else:
                    starts = _open_starts(len(words), window, (one.as_py() or []) + (two.as_py() or []))
                covered = np.zeros(len(words) + 1, np.int64)
                begins = np.flatnonzero(starts)
                np.add.at(covered, begins, 1)
                np.add.at(covered, begins + window, -1)
                repeated = np.cumsum(covered[:-1]) > 0
                n_words.append(len(words))
                n_removed.append(int(repeated.sum()))
                if keep_spacing:
                    kept.append(_spaced_cut(text, repeated) if n_removed[-1] else text)
                else:
                    kept.append(b" ".join(compress(words, ~repeated)).decode())
            yield pa.record_batch({"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                                   "kept": pa.array(kept, pa.string()), **dict(zip(batch.schema.names[4:], rest))})

    return run


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                rounds: int = ROUNDS, keep_spacing: bool = True, counts: bool = True) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that starts at least twice in the corpus.

    All columns of ``docs`` are kept, with ``text`` replaced by what stays,
    and with ``counts`` ``n_words`` and ``n_removed`` are added (replacing columns
    of these names).  With ``keep_spacing`` the remaining words keep the white space
    between them; otherwise they are joined by single spaces.

    Null texts have no words and stay null (empty without ``keep_spacing``);
    texts shorter than the window lose nothing; equal texts of at least one
    window lose everything.  ``key`` may be null or repeated.
    """
    added = ["n_words", "n_removed"] if counts else []
    names = [c for c in docs.columns if c not in added]
    rows = row_keyed(docs, key, names)
    texts = rows.select("key", F.col(f"c_{text}").alias("body"))
    # Equal texts are searched once, through the one with the smallest key.
    first_copies = (
        texts.where("body is not null")
        .groupBy(F.xxhash64("body").alias("h1"), F.md5(F.col("body").cast("binary")).alias("h2"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"))
        .select("key", "copies")
    )
    # The same joins feed every step, so that Spark shuffles the texts once and reuses them.
    counted = texts.join(first_copies, "key", "left")
    symbols = counted.select("key", "body", "copies").mapInArrow(
        _symbols(window, rounds), "name long, key long, first long, last long")
    by_symbol = counted.join(_seen_once(symbols, "name"), "key", "left")
    windows = by_symbol.select("key", "body", "copies", "cleared").mapInArrow(
        _windows(window), "name long, name2 int, key long, first long, last long")
    once = _seen_once(windows, "name", "name2").withColumnRenamed("cleared", "cleared2")
    # A left join too, though every key has its row: an inner join would filter the texts first and shuffle them anew.
    rest = [f"c_{c}" for c in names if c != text]
    types = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.select(rest).schema)
    cut = (
        by_symbol.join(once, "key", "left").join(rows.select("key", *rest), "key", "left")
        .select("body", "copies", "cleared", "cleared2", *rest)
        .mapInArrow(_cut(window, keep_spacing), "n_words long, n_removed long, kept string" + types)
    )
    return cut.select(*[F.col("kept" if c == text else f"c_{c}").alias(c) for c in names], *added)


def repeated_word_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many of them lie in repeated 35-word passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    cut = cut_repeats(docs, keep_spacing=False)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
