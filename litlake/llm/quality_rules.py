"""Quality rules for texts as a short-circuit cascade of column expressions.

Each rule derives some measures and says when a text fails.  The cost and
the rejections of every rule are estimated on a sample; the rules then run in
the order of rejections per cost, and a text that has failed one rule is not
measured for the next.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 1000
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``measures`` are evaluated in order, each seeing the former; ``fails`` judges them."""

    name: str
    fails: str
    measures: dict[str, str] = field(default_factory=dict)


# Words are what lies between ASCII white space.  Every measure may use q_text and q_words.
BASE = {
    "q_words": r"array_remove(split(translate(q_text, '\t\n\u000B\u000C\r', '     '), ' '), '')",
    "n_words": "cast(size(q_words) as long)",
}

# Words inside 8-word windows that occur at least twice.  Window hashes are sorted with
# their places, so that equal windows are neighbours; only texts with equal ones get there.
REPEATED_WORDS = {
    "q_windows": f"""if(n_words < {REPEAT_WINDOW}, cast(array() as array<bigint>),
        transform(sequence(0, size(q_words) - {REPEAT_WINDOW}), i -> xxhash64(slice(q_words, i + 1, {REPEAT_WINDOW}))))""",
    "q_sorted": """if(size(array_distinct(q_windows)) = size(q_windows), null,
        sort_array(transform(q_windows, (h, i) -> struct(h, i))))""",
    "q_places": """if(q_sorted is null, null, sort_array(transform(
        filter(q_sorted, (w, k) -> w.h = get(q_sorted, k - 1).h or w.h = get(q_sorted, k + 1).h), w -> w.i)))""",
    "n_repeat_words": f"""if(q_places is null, 0L, aggregate(q_places, struct(0L as n, 0 as upto),
        (s, i) -> struct(s.n + {REPEAT_WINDOW} - greatest(s.upto - i, 0) as n, i + {REPEAT_WINDOW} as upto), s -> s.n))""",
}
WORD_CHARS = {"word_chars": "cast(length(array_join(q_words, '')) as long)"}
SYMBOL_COUNT = {"n_symbols": f"cast(length(q_text) - length(translate(q_text, '{SYMBOLS}', '')) as long)"}
DUPLICATE_LINES = {
    "q_lines": r"""filter(split(q_text, '\n'), line -> length(translate(line, ' \t\u000B\u000C\r', '')) > 0)""",
    "n_dup_lines": "cast(size(q_lines) - size(array_distinct(q_lines)) as long)",
}

BASIC_RULES = [
    Rule("few words", "n_words < 20"),
    Rule("repeated passages", "100 * n_repeat_words > 30 * n_words", REPEATED_WORDS),
]
RULES = [
    *BASIC_RULES,
    Rule("symbols", "10 * n_symbols > n_words", SYMBOL_COUNT),
    Rule("duplicate lines", "2 * n_dup_lines > size(q_lines)", DUPLICATE_LINES),
    Rule("word length", "word_chars < 2 * n_words or word_chars > 15 * n_words", WORD_CHARS),
    Rule("capitals", "10 * n_capitals > 3 * length(q_text)", {"n_capitals": r"regexp_count(q_text, '\\p{Lu}')"}),
    Rule("stutter", "10 * n_stutters > 3 * n_words",
         {"n_stutters": "size(filter(q_words, (w, i) -> w = get(q_words, i - 1)))"}),
]


def _with(df: DataFrame, measures: dict[str, str], when: Column | None = None) -> DataFrame:
    """Add the measures that ``df`` lacks, each in a step of its own; null where ``when`` does not hold."""
    for name, sql in measures.items():
        if name not in df.columns:
            df = df.withColumn(name, F.expr(sql) if when is None else F.when(when, F.expr(sql)))
    return df


def ordered(texts: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejections per cost over the first ``sample_rows`` texts.

    Each rule runs twice over the sample; the second run, with its code
    compiled, is timed.  Only verdicts come back to the driver.
    """
    worth = {}
    for rule in rules:
        judged = _with(texts, rule.measures).select(F.coalesce(F.expr(rule.fails), F.lit(False)).alias("fails"))
        judged.limit(sample_rows).collect()
        began = time.perf_counter()
        rejected = sum(row.fails for row in judged.limit(sample_rows).collect())
        worth[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judged(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES, report: dict[str, str] | None = None,
           sample_rows: int = SAMPLE_ROWS, verdict: str = "kept") -> DataFrame:
    """``docs`` with a column ``verdict``, whether a text passes every rule.

    ``report`` names measures to compute for all texts and return as well.
    Null texts count as empty.  The documents' own columns come back as they
    were, unless they bear the name of a returned measure or of the verdict.
    """
    report = report or {}
    rest = [c for c in docs.columns if c not in report and c != verdict]
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("q_text"), *[F.col(c).alias(f"own_{i}") for i, c in enumerate(rest)])
    rows = _with(rows, BASE)
    order = ordered(rows, rules, sample_rows)
    rows = _with(rows, report).withColumn("kept", F.lit(True))
    for rule in order:
        rows = _with(rows, rule.measures, F.col("kept"))
        rows = rows.withColumn("kept", F.col("kept") & ~F.coalesce(F.expr(rule.fails), F.lit(False)))
    returned = [name for name in report if not name.startswith("q_")]
    return rows.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(rest)], *returned, F.col("kept").alias(verdict))


def passing(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule."""
    # A filter moves below deterministic columns and copies their expressions, here the whole
    # cascade once per mention.  A row number in the condition keeps it where it is.
    verdict = "passes"
    while verdict in docs.columns:
        verdict += "_"
    found = judged(docs, text, rules, verdict=verdict)
    found = found.withColumn(verdict, F.col(verdict) & (F.monotonically_increasing_id() >= 0))
    return found.where(F.col(verdict)).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: word, symbol, duplicate-line and repetition counts and whether it passes the quality rules."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    report = {"n_words": BASE["n_words"], **WORD_CHARS, **SYMBOL_COUNT, **DUPLICATE_LINES, **REPEATED_WORDS}
    found = judged(docs, report=report)
    failed = " or ".join(f"({rule.fails})" for rule in BASIC_RULES)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        F.expr(failed).alias("base_failed"), "kept")
