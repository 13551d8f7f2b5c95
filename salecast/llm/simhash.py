"""SimHash near-dedup: fingerprints, and their self-join along a binary trie.

A text's fingerprint has 64 bits; near copies differ in few of them.  All
fingerprints form a binary trie by their leading bits.  To find the pairs
within a number of bits, pairs of trie nodes are walked down together: a pair
carries the bits in which its two prefixes differ and is dropped once they
exceed the budget.  Spark walks the top of the trie, as far as a pair of nodes
still holds too many fingerprints for a task; each remaining pair is walked to
the leaves inside one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.llm.common import broadcast_if_small, checkpointed, read_table
from salecast.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Fingerprints that a pair of trie nodes may hold inside one task.
TASK_FINGERPRINTS = 1 << 16
# Trie levels that Spark goes down at once, and then at a time.
LEVELS = 4
# Node pairs that a task walks at a time.
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: each bit is the majority of the shingles' hash bits."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    span = min(shingle_words, len(words)) - 1
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends, starts = ends[span:].tolist(), starts.tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 100_000):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + 100_000], ends[at:at + 100_000])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print) of every document of (id, text); a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((text or "").encode(), shingle_words)
                      for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["id", "print"])
    return documents.select("id", "text").mapInArrow(run, "id long, print long")


def walk_nodes(left: np.ndarray, right: np.ndarray, depth: int, max_bits: int,
               found: Callable[[np.ndarray, np.ndarray], None]) -> None:
    """Report positions of all pairs within ``max_bits`` of two sorted trie nodes.

    Both arrays hold distinct unsigned fingerprints, each array sharing its
    first ``depth`` bits.  Passing the same array twice joins it with itself and
    reports each pair once.  At most about ``FRONTIER`` node pairs are open at a
    time, whatever the number of pairs found.
    """
    if not len(left) or not len(right):
        return
    own = left is right
    shared = int((int(left[0]) ^ int(right[0])) >> (64 - depth)).bit_count() if depth else 0
    stack = [(depth, *(np.array([x]) for x in (0, len(left), 0, len(right), shared)))]
    while stack:
        depth, a0, a1, b0, b1, bits = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(depth, *(x[part] for x in (a0, a1, b0, b1, bits)))
                      for part in (slice(half), slice(half, None))]
            continue
        if depth == 64:
            found(a0, b0)
            continue
        bit = np.uint64(1 << (63 - depth))
        above = np.uint64((~((1 << (64 - depth)) - 1)) & ((1 << 64) - 1))
        a = np.searchsorted(left, (left[a0] & above) | bit)
        b = np.searchsorted(right, (right[b0] & above) | bit)
        twin = (a0 == b0) & (a1 == b1) if own else np.zeros(len(a0), bool)
        children = []
        for lo, hi, lo2, hi2, more, usable in (
                (a0, a, b0, b, 0, None), (a, a1, b, b1, 0, None), (a0, a, b, b1, 1, None),
                (a, a1, b0, b, 1, ~twin)):
            keep = (lo < hi) & (lo2 < hi2) & (bits + more <= max_bits)
            if usable is not None:
                keep &= usable
            elif own and not more:
                keep &= ~(twin & (hi - lo == 1))  # a fingerprint beside itself
            children.append([x[keep] for x in (lo, hi, lo2, hi2, bits + more)])
        merged = [np.concatenate(x) for x in zip(*children)]
        if len(merged[0]):
            stack.append((depth + 1, *merged))


class Forest:
    """Groups of linked positions, each named by its smallest position."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
                self.parent = up


def node_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of trie nodes (depth, left, right) that tasks have to walk down.

    ``prints`` holds each fingerprint once.  Every two fingerprints within
    ``max_bits`` meet in exactly one pair.  A pair that holds more than
    ``TASK_FINGERPRINTS`` is replaced by pairs of its descendants, so a crowd of
    similar fingerprints is spread over many tasks.
    """
    def nodes(depth: int) -> DataFrame:
        return (prints.groupBy(F.shiftrightunsigned("print", 64 - depth).alias("node"))
                .agg(F.count(F.lit(1)).alias("size")))

    depth = max(LEVELS, math.ceil(math.log2(max(2, prints.count() * 4 / TASK_FINGERPRINTS))))
    masks = [m for m in range(1 << depth) if m.bit_count() <= max_bits]
    sizes = checkpointed(nodes(depth))
    other = sizes.select(F.col("node").alias("right"), F.col("size").alias("right_size"))
    pairs = (sizes.select(F.col("node").alias("left"), F.col("size").alias("left_size"),
                          F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
             .withColumn("right", F.col("left").bitwiseXOR(F.col("mask")))
             .filter("left <= right").join(other, "right"))
    done = None
    while True:
        pairs = checkpointed(pairs.select("left", "right", (F.col("left_size") + F.when(
            F.col("left") == F.col("right"), 0).otherwise(F.col("right_size"))).alias("size")))
        small = F.col("size") <= TASK_FINGERPRINTS if depth < 64 else F.lit(True)
        ready = pairs.filter(small).select(F.lit(depth).alias("depth"), "left", "right")
        done = ready if done is None else done.union(ready)
        large = pairs.filter(~small)
        if large.isEmpty():
            return done
        step = min(LEVELS, 64 - depth)
        depth += step
        below = checkpointed(nodes(depth).withColumn("up", F.shiftrightunsigned("node", step)))
        pairs = (large.select(F.col("left").alias("up"), F.col("right").alias("up2"))
                 .join(below.select("up", F.col("node").alias("left"), F.col("size").alias("left_size")), "up")
                 .join(below.select(F.col("up").alias("up2"), F.col("node").alias("right"),
                                    F.col("size").alias("right_size")), "up2")
                 .filter("left <= right")
                 .filter(F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_bits))


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    A task reports a spanning forest of the pairs it finds, so links stay fewer
    than fingerprints while every group remains connected.
    """
    pairs = checkpointed(node_pairs(prints, max_bits))
    depths = [row.depth for row in pairs.select("depth").distinct().collect()]  # 16 at most
    sides = pairs.select("depth", "left", "right", F.explode(F.array_distinct(
        F.array("left", "right"))).alias("node"))
    dealt = None
    for depth in depths:
        part = (prints.withColumn("node", F.shiftrightunsigned("print", 64 - depth))
                .join(broadcast_if_small(sides.filter(F.col("depth") == depth)), "node"))
        dealt = part if dealt is None else dealt.union(part)
    if dealt is None:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)

    def walk(key: tuple, table: pa.Table) -> pa.Table:
        depth, left, right = (x.as_py() for x in key)
        values = np.sort(table.column("print").to_numpy().view(np.uint64))
        nodes = values >> np.uint64(64 - depth)
        a = values[nodes == np.uint64(left % 2**64)]
        b = a if left == right else values[nodes == np.uint64(right % 2**64)]
        both = a if a is b else np.concatenate((a, b))
        forest, offset = Forest(len(both)), 0 if a is b else len(a)
        walk_nodes(a, b, depth, max_bits, lambda i, j: forest.link(i, j + offset))
        tied = np.flatnonzero(forest.parent != np.arange(len(both)))
        return pa.table({"a": both[tied].view(np.int64),
                         "b": both[forest.parent[tied]].view(np.int64)})

    return (dealt.select("depth", "left", "right", "print").groupBy("depth", "left", "right")
            .applyInArrow(walk, "a long, b long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Null texts and
    texts without words have fingerprint zero and are linked like any other.
    Texts of fewer than ``shingle_words`` words are one shingle.  Ids must be
    unique integers.
    """
    printed = checkpointed(fingerprints(documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")),
        shingle_words))
    first = checkpointed(printed.groupBy("print").agg(F.min("id").alias("first")))
    roots = checkpointed(components(linked_prints(first.select("print"), max_bits)))
    grouped = checkpointed(first.join(roots.withColumnRenamed("node", "print"), "print", "left")
                           .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = checkpointed(grouped.join(smallest, "root").select("print", "component_id"))
    return printed.join(named, "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
