"""Corpus operators against brute-force versions and round trips, on small texts made up for the tests."""

from __future__ import annotations

import random
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from litlake.llm import decontaminate, token_store, tokens
from litlake.llm.common import mix64, stored
from litlake.llm.decontaminate import PassageIndex, align, benchmark_matches, plain, without_benchmark
from litlake.llm.graph import components
from litlake.llm.html_text import main_text, with_main_text
from litlake.llm.packing import best_fit, pack, packed_tokens, token_pieces
from litlake.llm.quality_rules import judged, passing
from litlake.llm.simhash import close_links, near_duplicates, without_near_duplicates
from litlake.llm.substrings import cut_repeats, window_names
from litlake.llm.token_store import pack_ids, token_file_report, unpack_ids, write_token_files
from litlake.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, text string, key string, kept string"


def documents(seed: int = 5) -> list[tuple]:
    """Made-up texts: copies, a shared passage, repeats inside a text, odd white space, nulls, a repeated key."""
    rng = random.Random(seed)
    words = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "ÄTA", "\x85x", "y\x1cz"]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage = text(12)
    texts = [None, "", " \n\t ", "one", text(30), *([text(25)] * 3), f"{text(9)}\n{passage} {text(7)}", f"{passage}  {text(20)}",
             "la " * 40, f"{text(5)} {passage} {passage}", text(200)]
    rows = [(i, t, f"k{i}", "own") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, text(15), None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_are_cut_as_by_brute_force(docs):
    window = 8
    texts = [(r[0], (r[1] or "").encode().split()) for r in documents()]
    seen = Counter(tuple(w[i:i + window]) for _, w in texts for i in range(len(w) - window + 1))
    expected = []
    for key, words in texts:
        gone = {i + j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(window)}
        expected.append((str(key), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    for rounds in (0, 2, 6):
        cut = cut_repeats(docs, window=window, rounds=rounds, keep_spacing=False).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in cut) == sorted(expected)


@pytest.mark.parametrize("window", [1, 2, 3, 7, 35])
def test_windows_share_symbols_exactly_if_they_share_words(window):
    rng = random.Random(window)
    texts = [[rng.randrange(letters) for _ in range(n)] for letters in (1, 2, 3, 50) for n in (35, 36, 90, 300)]
    texts += [[1, 2] * 60, [3, 1, 2] * 40, texts[-1][20:200], [9, *texts[-2][:80], 8]]
    words = np.array([w for text in texts for w in text], dtype=np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    at = np.array([i for i in range(len(words) - window + 1) if owner[i] == owner[i + window - 1]])
    content = [tuple(words[i:i + window].tolist()) for i in at]
    for names in window_names(mix64(words + np.uint64(1)), owner, at, window):
        assert len(set(zip(names.tolist(), content))) == len(set(names.tolist())) == len(set(content))


def test_cut_keeps_columns_and_spacing(spark, docs, empty):
    rows = spark.createDataFrame([(1, "x  y\n" + "a b c d " * 2 + "z", "k", "own"), (2, None, "k", "own")], SCHEMA)
    cut = cut_repeats(rows, window=4).orderBy("doc_id").collect()
    assert [(r.text, r.key, r.kept, r.n_removed) for r in cut] == [("x  y\nz", "k", "own", 8), (None, "k", "own", 0)]
    assert cut_repeats(empty).columns == [*empty.columns, "n_words", "n_removed"] and cut_repeats(empty).isEmpty()


def test_near_duplicate_groups_match_brute_force(docs, empty):
    def bits(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r[0], bits(r[1])) for r in documents()]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            group[i] = min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 12)
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None)
             if any(rows[i][0] is not None for i in range(len(rows)) if group[i] == g) else None for g in set(group)}
    found = near_duplicates(docs, distance=12).collect()
    assert Counter((r.doc_id, r.bits % 2**64, r.component) for r in found) == Counter(
        (key, own, least[g]) for (key, own), g in zip(rows, group))
    assert near_duplicates(empty).isEmpty()


def test_crowded_cells_lose_no_link(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    points = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(60)})
    frame = stored(spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in points], "bits long"), "points")

    def sets(links):
        group = {p: {p} for p in points}
        for a, b in links:
            joined = group[a] | group[b]
            for p in joined:
                group[p] = joined
        return {frozenset(g) for g in group.values()}

    expected = sets((a, b) for a in points for b in points if (a ^ b).bit_count() <= 4)
    for cell_rows in (10, 4096):
        links = close_links(frame, cell_rows=cell_rows).collect()
        assert sets((r.a % 2**64, r.b % 2**64) for r in links) == expected


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 1) for i in range(2, 41)} | {(i, 100) for i in range(101, 140)}


def test_one_document_of_each_group_stays(docs):
    stays = without_near_duplicates(docs)
    assert stays.columns == docs.columns
    texts = [r.text for r in stays.collect()]
    assert len(texts) == len(set(texts)) and sum(not (t or "").strip() for t in texts) == 1


PASSAGE = "The quick brown fox jumps over the lazy dog while seven wizards mix a jug of liquid soap."


def test_benchmark_passages_are_found_with_edits(spark, docs, empty):
    edited = PASSAGE.replace("quick", "quik").replace("wizards", "Lizards").replace(" ", "\n", 2)
    far = PASSAGE[:45] + "x" * 40
    rows = spark.createDataFrame(
        [(1, f"Aa {PASSAGE.upper()}", "", ""), (2, "é" * 300 + edited + "tail", "", ""), (3, far, "", ""), (4, None, "", ""),
         (2, "no passage here", "", "")], SCHEMA)
    items = spark.createDataFrame([(9, PASSAGE), (10, None), (11, ""), (12, "shorts"), (9, PASSAGE)], "item_id long, text string")
    for block_chars in (50, 10_000):
        found = benchmark_matches(rows, items, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 9, 0)] * 2 + [(2, 9, 2)] * 2
        assert {(r.start, r.end) for r in found if r.doc_id == 2} == {(300, 300 + len(edited))}
    assert sorted(r.text for r in without_benchmark(rows, items).collect() if r.text) == sorted([far, "no passage here"])
    assert benchmark_matches(empty, items).isEmpty() and benchmark_matches(rows, items.limit(0)).isEmpty()


def edits_by_hand(wanted: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(wanted, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("held", [4_000_000, 300, 20])
def test_items_of_every_length_are_found_as_by_brute_force(monkeypatch, held):
    monkeypatch.setattr(decontaminate, "SHARED_GRAMS", held)
    rng = random.Random(held)
    for letters in ("ab", "abcdefgh ", "a ", " -x"):
        items = [(size, "".join(rng.choices(letters, k=size))) for size in range(1, 41)]
        texts = []
        for _ in range(6):
            copy = list(rng.choice(items)[1])
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(copy) + 1)
                copy[at:at + rng.randrange(2)] = rng.choices(letters, k=rng.randrange(2))
            texts.append("".join([*rng.choices(letters, k=rng.randrange(50)), *copy, *rng.choices(letters, k=rng.randrange(50))]))
        found = {(text, item) for text, item, *_ in PassageIndex(items, 0.1).search(texts)}
        assert found == {(i, j) for i, text in enumerate(texts) for j, (_, item) in enumerate(items)
                         if edits_by_hand(plain(item), plain(text)) <= len(plain(item)) // 10}


def test_common_sequences_keep_to_the_memory_bound():
    item = "-" * 300 + "x" + "-" * 200
    tracemalloc.start()
    assert PassageIndex([(1, item)], 0.1).search(["-" * 100_000])[0][4] == 1
    indented = "".join(f"{' ' * 40}name{i} = name({i})\n" for i in range(12))
    assert PassageIndex([(1, indented)], 0.1).search([" " * 2_000_000]) == []
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_benchmark_item_between_similar_texts_is_found(spark):
    # Made-up code: the deep indentation gives every text many character sequences in common with the item.
    def code(name: str, lines: int) -> str:
        return "".join(f"{' ' * 40}{name}{i} = {name}({i * 7})\n" for i in range(lines))

    item = code("item", 12)
    edited = item.replace("item3", "idem3")
    texts = [code(name, 30) for name in ("alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa")]
    texts[2] = texts[2][:900] + item + texts[2][900:]
    texts[4] = texts[4][:500] + edited + texts[4][500:]
    rows = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = sorted((r.doc_id, texts[r.doc_id][r.start:r.end].split(), r.end, r.edits) for r in benchmark_matches(rows, items).collect())
    assert found == [(2, item.split(), 900 + len(item), 0), (4, edited.split(), 500 + len(item), 1)]
    assert sorted(r.doc_id for r in without_benchmark(rows, items).collect()) == [0, 1, 3, 5, 6]


def test_banded_alignment():
    assert align("kitten", "a sitting cat", 0, 6) == (2, 8)
    assert align("abc", "abc", 0, 0) == (0, 3)


def test_quality_counts_and_verdicts(spark, docs, empty):
    good = " ".join(f"word{i}" for i in range(40))
    cases = {good: True, None: False, "": False, "too few words": False, "# $ % " * 20: False, good.upper(): False,
             f"{good} " * 3: False, " ".join(w for w in good.split() for _ in range(3)): False, f"{good}\n{good[:20]}": True}
    rows = spark.createDataFrame([(i, t, "k", "own") for i, t in enumerate(cases)], SCHEMA)
    assert [r.kept for r in judged(rows).orderBy("doc_id").collect()] == list(cases.values())
    stays = passing(rows)
    assert stays.columns == rows.columns and {(r.text, r.kept) for r in stays.collect()} == {(t, "own") for t, ok in cases.items() if ok}
    assert judged(empty).isEmpty()


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>';</script></head><body class=menu><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head&amp;line</h1><p><b>First<br>para.<p>Ok.</p>"
            "<aside>Advert</aside><p>x</p><div id=comments><p>Nice!</p></div></article><footer>&copy; me</footer>")
    assert main_text(page) == "Head&line\n\nFirst para.\n\nOk.\n\nx"
    long = "This is a sentence of the story that goes on for a while. " * 4
    soup = f"<div><a href=/a>One</a></div><div><a>Two</a></div><div>{long}</div><div>Short.</div><div>{long}</div><div><a>Next</a></div>"
    assert main_text(soup) == "\n\n".join([long.strip(), "Short.", long.strip()])
    rows = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "<p>Hi", "old"), (4, "<", "old")], "page_id long, html string, text string")
    assert [r.text for r in with_main_text(rows).orderBy("page_id").collect()] == ["", "", "Hi", ""]


def test_the_distribution_decides_within_an_article():
    # Made-up pages.
    story = "This is a sentence of the story that goes on for a while. " * 4
    blocks = "".join(f"<div class='{name}'><p>{name}</p></div>" for name in ("section-header", "search-results", "related-work"))
    aside = "<div class='share-buttons'><a>Post</a></div><div class='ad'>Buy</div><ul class='related-posts'><li>More</ul>"
    page = (f"<p>{story}</p><article><header class=entry-header><h1>Title</h1></header>{aside}<p>{story}</p>{blocks}"
            f"<div id=comments>Nice</div></article><p>{story}</p>")
    assert main_text(page) == "\n\n".join(["Title", story.strip(), "section-header", "search-results", "related-work"])
    stub = f"<article><p>Read on</p></article><nav>Menu</nav><hr><p>{story}</p>"
    assert main_text(stub) == story.strip() and main_text(stub, surge=20) == "Read on"


def test_short_text_beyond_page_furniture_stays():
    # A made-up page without an article element.
    story = "This is a sentence of the story that goes on for a while. " * 4
    shares = "<div class=share><p><a>Post</a></p><p><a>Mail</a></p><p><a>Print</a></p></div>"
    adverts = "<div class=ad><p>Buy</p><p>this</p><p>now</p></div>"
    links = "<p><a>One</a></p><p><a>Two</a></p><p><a>Three</a></p>"
    page = f"<p>Site name</p>{links}<h1>Title</h1>{shares}<p>{story}</p>{adverts}<p>The end.</p>{links}<p>All rights reserved</p>"
    assert main_text(page) == "\n\n".join(["Title", story.strip(), "The end."])


def test_token_ids_equal_whole_text_encoding():
    rng = random.Random(1)
    letters = [*" \t\n\r\x0b\x1c\x85\xa0\u3000.,'sda1é中\u0301", "'s", "  ", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    known = encoder(default_tokenizer())
    plain_tokenizer = Tokenizer.from_file(default_tokenizer())
    whole = [x.ids for x in plain_tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert any(50256 in ids for ids in whole)
    assert known.encode(texts) == [struct.pack(f"<{len(ids)}I", *ids) for ids in whole]


def test_known_words_keep_to_their_room(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 100_000)
    known = tokens.Encoder(default_tokenizer())
    for start in range(0, 0x4000, 0x400):
        known.encode(["".join(chr(0x4E00 + start + i) for i in range(0x400)), " ".join(str(start + i) for i in range(0x400))])
        assert known.known.held < 500_000


def test_files_are_read_in_the_order_of_their_numbers(spark):
    names = [f"file:/x/part-{part:05d}-0a1b-c{file:03d}.txt" for part in (99_999, 100_000) for file in (2, 999, 1000)]
    rows = spark.createDataFrame([(n,) for n in reversed(names)], "file string")
    assert [r.file for r in rows.orderBy(*token_store.file_numbers("file")).collect()] == names


def test_packed_pieces_can_be_decoded(spark, docs):
    pieces = packed_tokens(docs, capacity=16).collect()
    texts = Counter((r[0], r[1] or "") for r in documents())
    found = defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        assert len(r.ids) == r.length and zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) == r.ids_crc32
        found[r.doc_id].append(r.ids)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for (key, text), n in texts.items():
        if n == 1 and sum(k == key for k, _ in texts) == 1:
            ids = [i for part in found[key] for i in part]
            assert ids[-1] == 0 and tokenizer.decode(ids[:-1], skip_special_tokens=False) == text


def test_sequences_are_full_and_gapless(spark, docs, empty):
    pieces = token_pieces(docs, capacity=16)
    for items_per_task in (10, 1000):
        placed = defaultdict(list)
        for r in pack(pieces, 16, items_per_task=items_per_task).collect():
            placed[r.sequence_id].append((r.offset, r.length))
        for spans in placed.values():
            ends = [0, *(a + b for a, b in sorted(spans))]
            assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 16
        assert sum(map(len, placed.values())) == pieces.count()
    assert pack(token_pieces(empty)).isEmpty()
    assert max(best_fit(np.array([5, 5, 3, 3, 2, 2]), 10)) == 1


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 5000):
        for top in (1, 300, 50_000, 2**32):
            ids = rng.integers(0, top, n).astype("<u4")
            ids[rng.random(n) < 0.02] = 2**32 - 1
            assert np.array_equal(unpack_ids(memoryview(pack_ids(ids)), n), ids)


def test_token_files_keep_order_and_place(spark, docs, empty, tmp_path):
    write_token_files(docs, str(tmp_path / "ids"))
    found = token_file_report(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.key for r in found] == sorted((r[0] for r in documents()), key=lambda k: (k is not None, k))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
