"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's shingles.
Texts whose fingerprints differ in few bits are near duplicates; linked
texts form groups.

Finding the close pairs uses an embedding: each fingerprint is cut into
32 segments of two bits and mapped to the segments' bit counts.  The
Manhattan distance of two such points never exceeds the number of differing
bits.  The dimensions are dealt to ``distance + 2`` bands; points within
``distance`` agree entirely in at least two bands, so a grid over every pair
of bands brings them into a common cell.  Within a cell the Manhattan
distance rules out most pairs and the exact bit distance decides.

Equal fingerprints are compared once.  A cell reports links that connect its
close points (a star per connected set) rather than all pairs, and a crowded
cell is dealt to several tasks as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import row_keyed, slices, stored
from litlake.llm.graph import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CHUNK_BYTES = 4_000_000
CELL_ROWS = 4096
_EVEN = np.uint64(0x5555555555555555)
_BYTES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them; zero for an empty run."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    starts = (np.cumsum(counts) - counts)[full]
    # One byte per bit holds sums of up to 255 hashes, so longer runs are added in parts.
    parts = [np.arange(s, s + n, 255) for s, n in zip(starts, counts[full])]
    part_of = np.cumsum([len(p) for p in parts]) - [len(p) for p in parts]
    parts = np.concatenate(parts)
    half = counts[full]
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTES, parts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), part_of, axis=0)
        for byte in range(8):
            majority = (2 * sums[:, byte] > half).astype(np.uint64)
            out[full] |= majority << np.uint64(8 * byte + bit)
    return out


def _fingerprints(shingle: int):
    def hashes_of(text: str | None) -> list[int]:
        words = (text or "").encode().lower().split()
        if not words:
            return []
        joined, ends, at = b" ".join(words), [], -1
        for word in words:
            at += len(word) + 1
            ends.append(at)
        starts = [0, *(e + 1 for e in ends[:-1])]
        digest = xxhash.xxh64_intdigest
        return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(0).to_pylist(), [np.zeros(0, np.uint64)]
            for a, b in slices([len(t or "") for t in texts], CHUNK_BYTES):
                hashes, counts = [], []
                for text in texts[a:b]:
                    own = hashes_of(text)
                    hashes.extend(own)
                    counts.append(len(own))
                found.append(majority_bits(np.array(hashes, np.uint64), np.array(counts, np.int64)))
            bits = pa.array(np.concatenate(found).view(np.int64))
            yield pa.record_batch({"bits": bits, **dict(zip(batch.schema.names[1:], batch.columns[1:]))})

    return run


def fingerprints(docs: DataFrame, text: str, keep: list[str], shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``bits``, the 64-bit SimHash of every text, beside the columns ``keep``.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text with fewer words than a shingle is one shingle; without words
    (null, empty, blank) its fingerprint is zero.
    """
    rows = docs.select(F.col(text).alias("bits"), *[F.col(c).alias(f"c_{i}") for i, c in enumerate(keep)])
    types = "".join(f", c_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    found = rows.mapInArrow(_fingerprints(shingle), "bits long" + types)
    return found.select("bits", *[F.col(f"c_{i}").alias(c) for i, c in enumerate(keep)])


def _embedded(bits: np.ndarray) -> np.ndarray:
    """Bit counts of the two-bit segments in unary (00, 01, 11), so that differing bits add up to the Manhattan distance."""
    low, high = bits & _EVEN, (bits >> np.uint64(1)) & _EVEN
    return (low | high) | ((low & high) << np.uint64(1))


def _bands(distance: int) -> list[int]:
    """A bit mask for every pair of bands of the 32 segments."""
    cuts = np.linspace(0, 32, distance + 3).astype(int)
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(masks, 2)]


def _stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connect the same points as the given links, each point with the smallest of its connected set."""
    points, ends = np.unique(np.r_[left, right], return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(points))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = np.minimum(new, new[label])
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(points)))
    return points[moved], points[label[moved]]


def _close(distance: int):
    """Links between the close fingerprints of each cell; the rows come sorted by cell."""

    def links(cell: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded, at, step = _embedded(bits), np.arange(len(bits)), 0
        left, right, held = [], [], 0
        while True:
            step += 1
            at = at[at + step < len(bits)]
            at = at[(cell[at] == cell[at + step]).all(axis=1)]
            if not len(at):
                break
            near = at[np.bitwise_count(embedded[at] ^ embedded[at + step]) <= distance]
            near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
            left.append(near)
            right.append(near + step)
            held += len(near)
            if held > 1_000_000:
                a, b = _stars(np.concatenate(left), np.concatenate(right))
                left, right, held = [a], [b], len(a)
        if not held:
            return bits[:0], bits[:0]
        a, b = _stars(np.concatenate(left), np.concatenate(right))
        return bits[a], bits[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(cell, bits):
            a, b = links(cell, bits)
            return pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

        cell, bits = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cell = np.concatenate([cell, np.stack(columns[:3], axis=1)])
            bits = np.concatenate([bits, columns[3].view(np.uint64)])
            if len(cell):  # the last cell may go on in the next batch
                whole = int(np.flatnonzero((cell != cell[-1]).any(axis=1))[-1:].sum() + 1) if (cell[0] != cell[-1]).any() else 0
                yield result(cell[:whole], bits[:whole])
                cell, bits = cell[whole:], bits[whole:]
        yield result(cell, bits)

    return run


def close_links(distinct: DataFrame, distance: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits, directly or by others.

    ``distinct`` has one row per fingerprint, in column ``bits``.
    """
    low, high = (F.lit(int(_EVEN)), F.col("bits"))
    one, two = high.bitwiseAND(low), F.shiftrightunsigned(high, 1).bitwiseAND(low)
    embedded = one.bitwiseOR(two).bitwiseOR(F.shiftleft(one.bitwiseAND(two), 1))
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in _bands(distance)])
    cells = (
        distinct.select("bits", embedded.alias("embedded"), F.posexplode(masks).alias("band", "mask"))
        .select(F.col("band").cast("long").alias("band"), F.col("embedded").bitwiseAND(F.col("mask")).alias("cell"), "bits")
    )
    crowded = stored(
        cells.groupBy("band", "cell").count().where(F.col("count") > cell_rows)
        .select("band", "cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("blocks")), "crowded-cells")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    dealt = cells.join(crowded, ["band", "cell"], "left").select(
        "band", "cell", F.explode(pairs).alias("part"), "bits")
    return (
        dealt.repartition("band", "cell", "part").sortWithinPartitions("band", "cell", "part")
        .mapInArrow(_close(distance), "a long, b long")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    distance: int = MAX_BITS) -> DataFrame:
    """Every row's ``key``, fingerprint ``bits`` and ``component``, the smallest key of its group.

    Two texts belong together if a chain of fingerprints, each within
    ``distance`` bits of the next, connects them.  Rows with equal texts,
    and all rows without words, share a fingerprint and so a group.  Null
    keys are kept and never name a group unless it has no other key.
    """
    marked = stored(fingerprints(docs, text, [key], shingle).select("bits", F.col(key).alias("key")), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("key").alias("least")), "distinct-fingerprints")
    root = components(close_links(distinct.select("bits"), distance))
    grouped = distinct.join(root, distinct.bits == root.node, "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    grouped = stored(grouped, "fingerprint-groups")
    least = grouped.groupBy("root").agg(F.min("least").alias("component"))
    named = stored(grouped.join(least, "root").select("bits", "component"), "named-groups")
    return marked.join(named, "bits").select(F.col("key").alias(key), "bits", "component")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document of its near-duplicate group."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                            distance: int = MAX_BITS) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest key.  ``key`` may be null or repeated."""
    rows = row_keyed(docs, key, docs.columns)
    groups = near_duplicates(rows, "key", f"c_{text}", shingle, distance)
    dropped = stored(groups.where("key <> component").select("key"), "near-duplicates")
    return rows.join(dropped, "key", "left_anti").select(*[F.col(f"c_{c}").alias(c) for c in docs.columns])
