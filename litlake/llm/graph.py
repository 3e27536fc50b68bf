"""Connected components of links between whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.llm.common import stored


def _to_least(links: DataFrame, among: DataFrame) -> DataFrame:
    """Replace each link (a, b) by a link from b to the smallest node beside a, where that is smaller.

    The smallest neighbours are stored first, so that the join sees two plain
    tables and can split the links of a hub over several tasks.
    """
    least = stored(among.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots themselves.

    ``links`` has columns ``a`` and ``b``; direction and repeats do not matter.
    Each round ties the larger neighbours of every node, then the smaller
    ones, to the smallest node in sight (the star contraction of Kiveris et
    al., 2014).  The rounds end when nothing changes, which takes about the
    logarithm of the longest chain.  Every round is stored.
    """
    known = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    print_of = known.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    while print_of[0]:
        both = known.union(known.select("b", "a"))
        larger = stored(_to_least(both.where("b > a"), both).distinct(), "links")
        smaller = _to_least(larger, larger)
        least = larger.groupBy("a").agg(F.min("b").alias("b"))
        new = stored(smaller.union(least).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        last, print_of = print_of, new.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        known = new
        if last == print_of:
            break
    return known.select(F.col("a").alias("node"), F.col("b").alias("root"))
