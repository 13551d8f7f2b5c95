"""Approximate nearest neighbours by cosine, with stable projections and kd-trees.

Unit vectors are projected on a few Gaussian directions.  The squared projected
distance over the squared true distance then follows a chi-square law, so a
kd-tree over the projections can be read outwards from a query, checking true
distances, until the law says that anything nearer would very likely have been
seen: the stopping test.

The top of the tree, fitted on a bounded sample, deals the vectors into cells.  A
query is first answered in its own cell and then only visits the cells that the
stopping test doesn't rule out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salecast.llm.common import checkpointed, read_table

NEIGHBOURS = 5
# Projected dimensions (even), and the chance to have seen a nearer vector when a search stops.
DIRECTIONS = 8
CONFIDENCE = 0.97
CELL_VECTORS = 8_000
LEAF_VECTORS = 64
SAMPLE_ROWS = 20_000

FOUND = "key long, ids array<long>, score double"


def chi_square_reach(share: float, freedom: int = DIRECTIONS) -> float:
    """The value that a chi-square variable of even ``freedom`` stays below with chance ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = ((low + high) / 2, high) if below < share else (low, (low + high) / 2)
    return high


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def as_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


class Cells:
    """The top levels of a kd-tree: halves of space, cut at the sample's medians."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.cut = np.zeros(2 ** levels, np.int64), np.zeros(2 ** levels)
        dims = sample.shape[1]
        self.low, self.high = np.full((2 ** (levels + 1), dims), -np.inf), np.full((2 ** (levels + 1), dims), np.inf)
        parts = {1: sample}
        for node in range(1, 2 ** levels):
            part = parts.pop(node)
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            self.axis[node], self.cut[node] = axis, cut
            for child, side in ((2 * node, part[:, axis] <= cut), (2 * node + 1, part[:, axis] > cut)):
                parts[child] = part[side]
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = cut
        self.low, self.high = self.low[2 ** levels:], self.high[2 ** levels:]

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - 2 ** self.levels

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to every cell."""
        return box_distances(point, self.low, self.high)


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    gap = np.maximum(np.maximum(low - point, point - high), 0.0)
    return (gap * gap).sum(axis=1)


def leaf_order(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points in each leaf of a kd-tree over them."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        own = waiting.pop()
        if len(own) <= LEAF_VECTORS:
            leaves.append(own)
            continue
        axis, half = int(np.argmax(np.ptp(points[own], axis=0))), len(own) // 2
        own = own[np.argpartition(points[own, axis], half)]
        waiting += [own[:half], own[half:]]
    return leaves


def search_cell(vectors: np.ndarray, queries: np.ndarray, bounds: np.ndarray, directions: np.ndarray,
                reach: float, wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, positions and cosines of the nearest vectors found, nearest first.

    ``bounds`` are squared distances beyond which nothing is wanted.
    """
    if not len(vectors):
        return [(np.empty(0, np.int64), np.empty(0))] * len(queries)
    units, asked = unit(vectors), unit(queries)
    points, at = units @ directions, asked @ directions
    leaves = leaf_order(points)
    low = np.array([points[x].min(axis=0) for x in leaves])
    high = np.array([points[x].max(axis=0) for x in leaves])
    out = []
    for query, original, point, bound in zip(asked, queries, at, bounds):
        gaps = box_distances(point, low, high)
        near, places = np.empty(0), np.empty(0, np.int64)
        for leaf in np.argsort(gaps):
            if gaps[leaf] > reach * bound:
                break
            near = np.concatenate((near, 2 - 2 * (units[leaves[leaf]] @ query)))
            places = np.concatenate((places, leaves[leaf]))
            if len(near) > wanted:
                # Some more than wanted stay, for ties in the last digits.
                kept = np.argpartition(near, wanted - 1)[:2 * wanted]
                kept = kept[np.argsort(near[kept])] if len(near) <= 2 * wanted else np.argsort(near)[:2 * wanted]
                near, places = near[kept], places[kept]
                bound = min(bound, max(near[wanted - 1], 0.0) + 1e-12)
        own = vectors[places]
        cosine = (own * original).sum(axis=1) / np.sqrt(
            (own * own).sum(axis=1) * (original * original).sum())
        order = np.argsort(-cosine, kind="stable")
        out.append((places[order], cosine[order]))
    return out


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: finite, complete and not zero."""
    vector = F.col(vector_column).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
            .filter(fine & F.exists("vector", lambda x: x != 0)))


def nearest(vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the nearest other vectors of every query, by cosine.

    ``is_query`` is a condition on ``id``.  Vectors that are null or zero, hold
    null or non-finite numbers, or differ in length from most, take no part.
    Ties go to the smaller id.  Of equal vectors only the smallest ids can be
    among the nearest, so a crowd of copies is reduced before it is shuffled.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    lengths = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("width")).first()
    width = usual["width"] if usual else 1
    rows = rows.filter(F.size("vector") == width)
    wanted = neighbours + 1  # a query finds itself, too
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = checkpointed(rows.withColumn("copy", copy).filter(F.col("copy") <= wanted)
                            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    queries = checkpointed(rows.filter(is_query))
    asked = checkpointed(queries.groupBy("vector").agg(F.min("id").alias("key")))

    directions = np.random.default_rng(7).standard_normal((width, DIRECTIONS))
    reach = chi_square_reach(CONFIDENCE)
    total = distinct.count()
    sample = distinct.select("vector").sample(min(1.0, SAMPLE_ROWS / max(total, 1)), seed=7).toArrow()
    cells = Cells(unit(as_matrix(sample["vector"], width)) @ directions,
                  max(0, math.ceil(math.log2(max(total, 1) / CELL_VECTORS))))

    def deal(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            cell = cells.of(unit(as_matrix(table["vector"], width)) @ directions)
            yield from table.append_column("cell", pa.array(cell)).to_batches()

    def visit(batches):
        """Send each query, with the distance reached so far, to the other cells worth a visit."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            bounds, home = (table[c].to_numpy() for c in ("bound", "cell"))
            points = unit(as_matrix(table["vector"], width)) @ directions
            pairs = [(i, c) for i, point in enumerate(points)
                     for c in np.flatnonzero(cells.distances(point) <= reach * bounds[i]) if c != home[i]]
            rows, to = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
            yield from table.take(pa.array(rows)).set_column(
                table.column_names.index("cell"), "cell", pa.array(to)).to_batches()

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = search_cell(as_matrix(data["vector"], width), as_matrix(asked["vector"], width),
                            asked["bound"].to_numpy(), directions, reach, wanted)
        places = np.concatenate([p for p, _ in found] or [np.empty(0, np.int64)])
        return pa.table({
            "key": pa.array(np.repeat(asked["key"].to_numpy(), [len(p) for p, _ in found]), pa.int64()),
            "ids": data["ids"].take(pa.array(places)).cast(pa.list_(pa.int64())),
            "score": pa.array(np.concatenate([s for _, s in found] or [np.empty(0)]))})

    data = checkpointed(distinct.mapInArrow(deal, "vector array<double>, ids array<long>, cell long"))
    home = checkpointed(asked.withColumn("bound", F.lit(4.0)).mapInArrow(
        deal, "vector array<double>, key long, bound double, cell long"))
    first = checkpointed(data.groupBy("cell").cogroup(home.groupBy("cell")).applyInArrow(search, FOUND))
    best = Window.partitionBy("key").orderBy(F.desc("score"))
    limit = (first.withColumn("place", F.sum(F.size("ids")).over(best)).filter(F.col("place") >= wanted)
             .groupBy("key").agg((2 - 2 * F.max("score") + 1e-12).alias("bound")))
    away = (home.drop("bound").join(limit, "key", "left")
            .select("vector", "key", F.coalesce("bound", F.lit(4.0)).alias("bound"), "cell")
            .mapInArrow(visit, "vector array<double>, key long, bound double, cell long"))
    second = data.groupBy("cell").cogroup(away.groupBy("cell")).applyInArrow(search, FOUND)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    answers = first.union(second).select("key", "score", F.explode("ids").alias("id"))
    top = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    answers = answers.withColumn("place", F.row_number().over(top)).filter(F.col("place") <= wanted)
    return (queries.withColumnRenamed("id", "query_id").join(asked, "vector").select("query_id", "key")
            .join(answers.select("key", "id", "score"), "key").filter("id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0)
