"""Judging web addresses by rules and by character language models.

Rules allow or block hosts and paths.  Addresses that no rule decides are
scored by two character models, one of the addresses that rules allow and
one of those that they block.  The models have variable order: the chance of
a character after the last four is mixed with its chance after fewer, the
more so the less often the long context was seen.  An address is blocked if
the difference of the two log-likelihoods, per character, lies under a
threshold that is calibrated on addresses kept out of the models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import row_keyed, stored

CONTEXT = 4
PRIOR = 4.0
HELD_OUT = 5
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if missing."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if missing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``size``, ``rule`` and ``verdict``; null if none does.

    A rule ``host/path`` fits its host and all subdomains if the path starts with the rule's.
    """
    fitting = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of an address, with the characters before it."""
    padded = F.concat(F.lit("\u0002" * CONTEXT), F.regexp_replace("url", r"(?s)^.*?://", ""), F.lit("\u0003"))
    rows = urls.select(*keep, padded.alias("padded")).where("padded is not null")
    places = F.sequence(F.lit(1), F.length("padded") - CONTEXT)
    return rows.select(*keep, F.explode(F.transform(places, lambda i: F.col("padded").substr(i, F.lit(CONTEXT + 1)))).alias("gram"))


def character_scores(grams: DataFrame) -> DataFrame:
    """``gram`` and ``score``: log of how much likelier the last character is in allowed than in blocked addresses.

    ``grams`` has one row per distinct gram with its counts ``allowed`` and ``blocked``.
    """
    counts = [F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")]
    total = grams.agg(*counts, F.countDistinct(F.right("gram", F.lit(1))).alias("kinds")).first()
    lower = None
    for order in range(CONTEXT + 1):
        own = grams.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(*counts)
        if lower is None:
            chance = [((F.col(side) + 1) / F.lit((total[side] or 0) + total.kinds)).alias(f"p_{side}") for side in ("allowed", "blocked")]
            lower = own.select("gram", *chance)
            continue
        before = own.groupBy(F.substring("gram", 1, order).alias("context")).agg(
            F.sum("allowed").alias("n_allowed"), F.sum("blocked").alias("n_blocked"))
        joined = (
            own.join(before, F.substring(own.gram, 1, order) == before.context)
            .join(lower.withColumnRenamed("gram", "shorter"), F.right(own.gram, F.lit(order)) == F.col("shorter"))
        )
        chance = [((F.col(side) + PRIOR * F.col(f"p_{side}")) / (F.col(f"n_{side}") + PRIOR)).alias(f"p_{side}")
                  for side in ("allowed", "blocked")]
        lower = stored(joined.select("gram", *chance), "character-chances")
    return lower.select("gram", F.log(F.col("p_allowed") / F.col("p_blocked")).alias("score"))


def threshold(scored: DataFrame) -> float:
    """The score at which as large a share of allowed addresses lies below as of blocked ones above.

    ``scored`` has ``verdict`` and ``score``.  Without both kinds nothing is blocked.
    """
    shares = [i / 200 for i in range(201)]
    rows = scored.groupBy("verdict").agg(F.percentile_approx("score", shares, 10_000).alias("at")).collect()
    at = {row["verdict"]: row["at"] for row in rows}
    if len(at) < 2:
        return float("-inf")
    # Allowed scores rise with the share, the blocked ones' counterpart falls: they meet once.
    crossing = [(low + high) / 2 for low, high in zip(at["allow"], reversed(at["block"])) if low >= high]
    return crossing[0] if crossing else at["allow"][-1]


def judged_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``score`` of every row.

    ``rule`` is null where the models decide; ``score`` is null where a rule
    does.  An address without characters to score (null) is allowed.
    """
    rows = row_keyed(pages, key, [key, url]).withColumnRenamed(f"c_{url}", "url")
    rows = rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rows = rows.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules)).select(
        "key", f"c_{key}", "url", "host", "path", "fit.rule", "fit.verdict",
        (F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0).alias("held_out"))
    learned = ~F.col("held_out")
    counts = _grams(rows, "verdict", "held_out").groupBy("gram").agg(
        F.count_if(learned & (F.col("verdict") == "allow")).alias("allowed"),
        F.count_if(learned & (F.col("verdict") == "block")).alias("blocked"))
    scores = stored(character_scores(stored(counts, "character-counts")), "character-scores")
    open_rows = rows.where("verdict is null or held_out")
    scored = stored(
        _grams(open_rows, "key", "verdict").join(scores, "gram").groupBy("key", "verdict").agg(F.avg("score").alias("score")),
        "scored-urls")
    least = threshold(scored.where("verdict is not null"))
    by_model = F.when(F.col("score") < least, "block").otherwise("allow")
    open_scores = scored.where("verdict is null").select("key", "score")
    return rows.join(open_scores, "key", "left").select(
        F.col(f"c_{key}").alias(key), "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: host and path of its address, the rule that fits and whether the page is allowed or blocked."""
    return judged_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"))
