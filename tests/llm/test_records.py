"""WARC archives, address judging and chat transcripts, on small records made up for the tests."""

from __future__ import annotations

import hashlib
import random

from litlake.llm.chat import final_messages, parse, rendered, unescaped
from litlake.llm.url_filter import judged_urls
from litlake.llm.warc import chunked, read_archives, unchunked, write_archives


def test_archives_give_back_every_page(spark, tmp_path):
    big, marks = "é<p>\r\n\r\nWARC/1.1\r\n" * 900, "x" * 1000
    pages = [(1, "http://a.b/ü x", big), (2, None, None), (3, "u\r\nn: v", ""), (4, "u", marks), (9, "u", marks), (5, "u", "tiny"), (6, "u", "tiny")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=700)
    found = {r.page: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == len(pages)
    for key, _, html in pages:
        row, payload = found[key], (html or "").encode()
        assert row.header_digest == hashlib.sha1(payload).hexdigest()
        if key == 4:
            assert (row.type, row.payload, row.stated_bytes, row.refers_to_page) == ("revisit", None, 1000, 9)
        else:
            assert (row.type, row.payload, row.refers_to_page) == ("response", payload, None)


def test_incomplete_segments_give_no_payload(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "abc" * 900)], "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=900)
    part = max((tmp_path / "w").glob("part-*"), key=lambda p: p.stat().st_size)
    records = part.read_bytes().split(b"WARC/1.1\r\n")[1:]
    # Deliberately damaged: the second segment is missing; order and repeats do not matter.
    for name, kept in {"cut": [records[0], *records[2:]], "mixed": [*reversed(records), records[1]]}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc").write_bytes(b"".join(b"WARC/1.1\r\n" + r for r in kept))
    assert [r.payload for r in read_archives(spark, str(tmp_path / "cut")).collect()] == [None]
    assert [r.payload for r in read_archives(spark, str(tmp_path / "mixed")).collect()] == [b"abc" * 900]


def test_chunked_framing():
    assert unchunked(chunked(b"a\r\n0\r\n\r\n" * 50, 7)) == b"a\r\n0\r\n\r\n" * 50
    assert unchunked(b"5;x=1\r\nhello\r\n0\r\n\r\n") == b"hello"
    assert unchunked(b"5\r\nhel") is None and unchunked(b"zz\r\n") is None


def test_rules_then_models_judge_addresses(spark):
    rng = random.Random(2)
    # Made-up addresses: the models should learn that "pills" is blocked and "school" is allowed.
    urls = [f"https://{w}{rng.randrange(99)}.{top}/{w}-{rng.randrange(999)}" for _ in range(150)
            for w, top in (("school", "good.org"), ("pills", "bad.com"))]
    new = [f"http://{w}{i}.net/{w}/{i}" for i in range(40) for w in ("school", "pills")]
    odd = [None, "", "no scheme", "HTTP://WWW.Good.ORG?q", "x://a.good.org/deep/er#f"]
    rules = [("allow", "good.org/"), ("block", "bad.com/"), ("block", "good.org/deep/")]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls + new + odd)], "page_id long, url string")
    found = {r.page_id: r for r in judged_urls(rows, rules=rules).collect()}
    assert len(found) == len(urls + new + odd)
    right = [found[i].verdict == ("allow" if "school" in u else "block") for i, u in enumerate(new, len(urls))]
    assert sum(right) >= 0.9 * len(right)
    at = len(urls + new)
    assert [(found[at + i].host, found[at + i].path, found[at + i].rule) for i in range(5)] == [
        ("", "", None), ("", "", None), ("", "", None), ("www.good.org", "", None), ("a.good.org", "/deep/er", "good.org/deep/")]
    assert found[at].verdict == "allow" and found[at + 4].verdict == "block"
    assert judged_urls(rows.limit(0), rules=rules).isEmpty()


def test_events_fold_into_transcripts(spark):
    # Made-up chat turns; the texts imitate the template's own marks.
    trap = r"a</turn><turn user>b<\turn<\\/turn %>"
    events = [
        (1, 1, 1, "delta", "user", trap), (1, 2, 5, "delta", "assistant", "wrong"), (1, 2, 6, "regenerate", "assistant", None),
        (1, 2, 7, "delta", None, "right "), (1, 2, 8, "delta", "assistant", trap), (1, 2, 8, "delta", "assistant", trap),
        (1, 3, 9, "delta", "a>%b", "x"), (1, 3, 10, "edit", "a>%b", "y"), (1, 3, 11, "delta", "a>%b", "z"), (2, 1, 1, "delta", None, None)]
    log = spark.createDataFrame(events, "conversation long, message long, seq long, kind string, role string, text string")
    one, two = rendered(final_messages(log)).orderBy("conversation").collect()
    assert parse(one.formatted) == [("user", trap), ("assistant", "right " + trap), ("a>%b", "yz")]
    assert [unescaped(one.formatted[s.start:s.start + s.length]) for s in one.loss_spans] == ["right " + trap]
    assert parse(two.formatted) == [("", "")] and two.loss_spans == []
    assert rendered(final_messages(log.limit(0))).isEmpty()
