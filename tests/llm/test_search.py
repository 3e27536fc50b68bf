"""The two searches and the spelling variants against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litlake.llm import lexical_search, vector_search
from litlake.llm.lexical_search import best_documents
from litlake.llm.ranking import Best
from litlake.llm.spelling import near_words, spelling_variants, word_counts
from litlake.llm.vector_search import highest_products

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(c.lower() if c < "\x7f" else c for c in text or "")


def ranked_by_hand(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(row, key, Counter(TERM.findall(lower(text)))) for row, (key, text) in enumerate(docs)]
    used = [sum(c.values()) for _, _, c in held]
    n, total = sum(u > 0 for u in used), sum(used)
    df = Counter(t for _, _, c in held for t in c)
    result = []
    for item, text in items:
        scores = []
        for (row, key, c), size in zip(held, used):
            m = 75 + 25 * size * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in TERM.findall(lower(text)) if c[t])
            scores.append((-score, key is None, key or 0, row))
        best = [s for s in sorted(scores) if s[0] < 0][:k]
        result += [(item, rank, None if none else key, -score) for rank, (score, none, key, _) in enumerate(best, 1)]
    return result


def test_lexical_ranking_equals_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma", "δέλτα", "e5", "ÄTA", "x_y", "rare", "日本"]
    texts = [None, "", " -- ", "one", "rare", *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40))]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[9]), (7, texts[7]), (90, texts[9]), (91, "beta " * 5000)]
    items = [(1, "alpha BETA rare rare"), (2, None), (3, "nothing fits"), (4, "日本 δέλτα, e5"), (4, "x"), (5, "beta " * 300)]
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item long")
    asked = spark.createDataFrame([(*i, "own") for i in items], "item_id long, text string, score string")
    expected = sorted(ranked_by_hand(docs, items, 6), key=str)
    for tile, block_chars in ((1024, 4_000_000), (3, 300)):
        for name in ("TILE_DOCS", "TILE_TERMS", "TILE_ITEMS"):
            monkeypatch.setattr(lexical_search, name, tile)
        found = best_documents(rows, asked, k=6, block_chars=block_chars)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert best_documents(rows.limit(0), asked).isEmpty() and best_documents(rows, asked.limit(0)).isEmpty()
    same = best_documents(rows, rows, k=1, item="doc_id")
    assert same.columns == ["item_doc_id", "rank", "doc_id", "score"]


def test_best_vectors_equal_brute_force(spark):
    rng = random.Random(8)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(60)]
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v) for i, v in enumerate([*vectors, *odd, *([vectors[10]] * 20)])] + [(None, vectors[10]), (3, vectors[3])]
    usable = [(row, key, [math.floor(256 * x) for x in v]) for row, (key, v) in enumerate(rows)
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for row, key, v in usable:
        if key is not None and key % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), other is None, other or 0, place)
                            for place, other, w in usable if place != row)
            expected += [(key, rank, None if none else other, -s) for rank, (s, none, other, _) in enumerate(scores[:4], 1)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    for lists, block_numbers in ((2, 2_000_000), (3, 20)):
        found = highest_products(frame, F.col("vec_id") % 10 == 0, k=4, lists=lists, block_numbers=block_numbers)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert highest_products(frame.limit(0), F.lit(True)).isEmpty() and highest_products(frame, F.lit(False)).isEmpty()
    assert highest_products(frame.where("vec_id = 1"), F.lit(True)).isEmpty()


def test_products_stay_exact_for_large_components():
    queries, rows = np.array([[2**30, -3]]), np.array([[2**30, 7], [1, 1]])
    assert sum(vector_search._parts(queries, rows, 2)).tolist() == [[2**60 - 21, 2**30 - 3]]


def test_best_rows_keep_ties_with_small_numbers():
    best = Best(1, 2)
    for rows in ([9, 5], [7, 3], [4, 8]):
        best.add_tile(np.array([[6, 6]]), np.array(rows))
    assert best.row.tolist() == [3, 4]


@pytest.fixture(scope="module")
def counted(spark):
    rng = random.Random(2)
    stems = ["".join(rng.choices("abé", k=rng.randrange(7, 10))) for _ in range(60)]
    words = set(stems)
    for word in stems:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + rng.choice("abé") + word[at:], word[:at] + "z" + word[at + 1:]}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "a" * 3000, "a" * 3001}
    return {w: rng.choice((2, 3, 30, 40, 400, 5000)) for w in sorted(words) if len(w) >= 7}


def near_by_hand(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) == len(a) + 1 and a[at:] == b[at + 1:]


def test_spelling_variants_equal_brute_force(spark, counted):
    words = spark.createDataFrame(list(counted.items()), "word string, n long")
    near = {w: [v for v in counted if near_by_hand(w, v)] for w in counted}
    pairs = sorted((w, v, counted[v]) for w in near for v in near[w])
    for crowded in (20_000, 4):
        assert sorted(map(tuple, near_words(words, crowded=crowded).collect())) == pairs
    best = {w: min(near[w], key=lambda v: (-counted[v], v)) for w in near if near[w]}
    form = {w: v for w, v in best.items() if counted[v] >= 10 * counted[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = [(w, form.get(w), root(w), n, len(near[w]), counted[form[w]] if w in form else None) for w, n in counted.items()]
    assert sorted(map(tuple, spelling_variants(words).collect())) == sorted(expected)
    assert spelling_variants(words.limit(0)).isEmpty()


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([("Hundred HUNDRED-hundredÉ",), (None,), ("",), ("hundredÉ " + "x" * 50_000 + " short short",)], "text string")
    assert sorted(map(tuple, word_counts(docs).collect())) == [("hundred", 2), ("hundredÉ", 2)]
