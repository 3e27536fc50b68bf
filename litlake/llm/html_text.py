"""The main text of web pages, found by the distribution of text over lines.

A page is stripped to lines, one per block element.  Lines that lie in
navigation, headers, footers, adverts, forms, comments and the like, and
lines that are mostly links, count as empty.  The text lengths are summed
over a sliding window of lines: where the sum surges the main text begins,
where it dives to zero the text ends.  Page furniture alone interrupts a text
but does not end it.

An article element is a hint: text in it weighs more, and where it surges the
text around the article is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 120
ARTICLE_WEIGHT = 4

_RAW = "script|style|title|textarea|noscript|template|iframe|svg|select|object"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<\Z",
    re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_NAME = re.compile(r"[a-z]+")

# Elements that end a line.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
# Elements that never hold main text.
_ASIDE = frozenset("aside button dialog footer form head header menu nav".split())
# Words in a class, id or role that mark such an element.
_MARKS = frozenset(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo promoted promotion related reply replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
# Words beside them that do not change that.  Inside an article, other words do: a related-work section is text.
_NEUTRAL = frozenset("area bar block box button buttons container icons item items links list posts unit wrapper".split())


def _is_marked(value: str, in_article: bool) -> bool:
    """Whether a class, id or role names page furniture."""
    if not in_article:
        return not _MARKS.isdisjoint(_NAME.findall(value))
    names = (set(_NAME.findall(name)) - _NEUTRAL for name in value.split())
    return any(words and words <= _MARKS and words != {"header"} for words in names)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
        elif name in ("class", "id", "role") and _is_marked(value, in_article):
            return True
    return False


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """The page's lines as (text, text length that counts, inside an article, page furniture).

    Lines of page furniture and of links have no text and length zero, but keep their place.
    """
    lines: list[tuple[str, int, bool, bool]] = []
    stack: list[tuple[str, bool]] = []
    depth: Counter = Counter()  # open elements by name
    aside = article = linked = 0
    parts: list[str] = []

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            counts = not aside and (article or 2 * linked < len(text))
            lines.append((text if counts else "", len(text) if counts else 0, article > 0, aside > 0))
        parts.clear()
        linked = 0

    def pop() -> None:
        nonlocal aside, article
        name, was_aside = stack.pop()
        depth[name] -= 1
        aside -= was_aside
        article -= name in ("article", "main")

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if depth["a"]:
                linked += len(text.strip())

    at = 0
    for match in _TAG.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[3] or match[6] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in _BLOCKS:
            end_line()
        if match[2] or match[5]:
            if depth[tag]:
                while stack[-1][0] != tag:
                    pop()
                pop()
        elif tag not in _VOID:
            attributes = match[4] or match[7] or ""
            while stack and stack[-1][0] in _CLOSES_ITSELF.get(tag, ()):
                pop()
            hidden = _is_aside(tag, attributes, article > 0)
            if hidden and tag not in _BLOCKS:
                end_line()
            stack.append((tag, hidden))
            depth[tag] += 1
            aside += hidden
            if tag in ("article", "main"):
                article += 1
    add(page[at:])
    end_line()
    return lines


def _stretches(lines: list[tuple[str, int, bool, bool]], window: int) -> list[list[int]]:
    """Runs of lines with text.  ``window`` lines without any end a run, unless all of them are page furniture."""
    found: list[list[int]] = []
    for i, (_, size, inside, _) in enumerate(lines):
        if size:
            last = found[-1][-1] if found else None
            between = [] if last is None else lines[last + 1:i]
            ends = len(between) >= window and not all(furniture for *_, furniture in between)
            if last is None or ends or lines[last][2] != inside:
                found.append([])
            found[-1].append(i)
    return found


def main_text(page: str | None, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> str:
    """The main text of a page: its lines joined by empty lines, or an empty text.

    A stretch of text belongs to it if the text lengths over some ``window``
    lines add up to ``surge``, or to the page's highest sum if that is less.
    """
    lines = page_lines(page or "")
    sizes = [size * (ARTICLE_WEIGHT if inside else 1) for _, size, inside, _ in lines]
    sums = [sum(sizes[max(0, i - window + 1):i + 1]) for i in range(len(sizes))]
    least = min(surge, max(sums, default=0))
    kept = [own for own in _stretches(lines, window) if max(sums[i] for i in own) >= least]
    article = [own for own in kept if lines[own[0]][2]]
    return "\n\n".join(lines[i][0] for own in article or kept for i in own)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(0).to_pylist()]
        yield pa.record_batch({"text": pa.array(texts, pa.string()), **dict(zip(batch.schema.names[1:], batch.columns[1:]))})


def with_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``page`` replaced by its main text, named ``text``.

    A null or empty page, or one without main text, gives an empty text.
    Other columns stay; one already named ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (page, text)]
    rows = pages.select(F.col(page).alias("text"), *[F.col(c).alias(f"c_{i}") for i, c in enumerate(rest)])
    types = "".join(f", c_{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(rest))
    found = rows.mapInArrow(_extract, "text string" + types)
    return found.select(*[F.col(f"c_{i}").alias(c) for i, c in enumerate(rest)], F.col("text").alias(text))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its address, its main text and the text's length."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
