"""Approximate nearest neighbours by stable projections and kd-trees.

Vectors are projected to a few dimensions with Gaussian (2-stable) weights. The
squared projected distance of two vectors over their squared distance then
follows a chi-square distribution with one degree of freedom a dimension. A
kd-tree over the projections returns candidates in order of projected distance,
which are verified on the original vectors. The search stops once a vector
nearer than the k-th found would, with the stated confidence, have been
projected nearer than the next candidate.

The upper levels of the tree divide the vectors into cells, one task's work
each. A query first searches its own cell. The distance found there decides by
the same test which other cells it has to visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.operators.joins import materialize

NEIGHBOURS = 10
PROJECTIONS = 8  # even, so that the chi-square distribution has a closed form
CONFIDENCE = 0.97
ROWS_PER_CELL = 8192
ROWS_PER_LEAF = 64
# Vectors that the cells' borders are fitted on.
SAMPLE_ROWS = 10_000
QUERIES_PER_BLOCK = 20_000
SEED = 42
QUERY_EVERY = 100


def chi_square_cdf(x: np.ndarray, freedom: int) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.minimum(np.asarray(x, dtype=float) / 2, 700)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, freedom // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box, by row and column."""
    gap = np.maximum(np.maximum(low - points[:, None], points[:, None] - high), 0)
    return np.square(gap).sum(axis=2)


def surely_further(squared: np.ndarray, kth: np.ndarray, freedom: int, confidence: float) -> np.ndarray:
    """Whether what lies at these projected distances is, with the stated confidence, beyond the k-th distance."""
    ratio = np.divide(squared, np.square(kth), out=np.full(np.broadcast(squared, kth).shape, np.inf), where=kth > 0)
    return np.where(squared > 0, chi_square_cdf(ratio, freedom) >= confidence, False)


@dataclass
class Cells:
    """The upper levels of the kd-tree: a projected vector's cell, and each cell's box."""

    weights: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, weights: np.ndarray, levels: int) -> Cells:
        points = sample @ weights
        axis, cut = np.zeros(2**levels - 1, dtype=int), np.zeros(2**levels - 1)
        low = np.full((2 ** (levels + 1) - 1, points.shape[1]), -np.inf)
        high = -low
        inside = {0: points}
        for node in range(2**levels - 1):
            own = inside.pop(node)
            if len(own):
                axis[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
                cut[node] = np.median(own[:, axis[node]])
            for child, right in ((2 * node + 1, False), (2 * node + 2, True)):
                low[child], high[child] = low[node], high[node]
                (low if right else high)[child, axis[node]] = cut[node]
                inside[child] = own[(own[:, axis[node]] > cut[node]) == right]
        return cls(weights, axis, cut, low[2**levels - 1 :], high[2**levels - 1 :])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        points, node = vectors @ self.weights, np.zeros(len(vectors), dtype=int)
        for _ in range((len(self.axis) + 1).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)


def leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of each kd-tree leaf, halving the widest dimension at its median."""
    if len(rows) <= ROWS_PER_LEAF:
        yield rows
        return
    own = points[rows]
    order = np.argpartition(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], len(rows) // 2)
    yield from leaves(points, rows[order[: len(rows) // 2]])
    yield from leaves(points, rows[order[len(rows) // 2 :]])


def search_cell(queries: pd.DataFrame, rows: pd.DataFrame, weights: np.ndarray, k: int, confidence: float) -> pd.DataFrame:
    """The k nearest rows of one cell for each query; `bound` is a k-th distance already known."""
    found = []
    if len(queries) and len(rows):
        vectors, ids = np.stack(rows["vector"].to_numpy()), rows["vec_id"].to_numpy()
        points, asked = vectors @ weights, np.stack(queries["vector"].to_numpy())
        leaf = list(leaves(points, np.arange(len(rows))))
        low, high = np.stack([points[r].min(axis=0) for r in leaf]), np.stack([points[r].max(axis=0) for r in leaf])
        for query_id, vector, bound in zip(queries["query_id"], asked, queries["bound"], strict=True):
            gaps = box_distances((vector @ weights)[None], low, high)[0]
            order = np.argsort(gaps)
            best_ids, best, at, step = ids[:0], np.empty(0), 0, 2
            while at < len(order):
                kth = min(bound, best[k - 1] if len(best) >= k else np.inf)
                if surely_further(gaps[order[at]], np.float64(kth), weights.shape[1], confidence):
                    break
                near = np.concatenate([leaf[i] for i in order[at : at + step]])
                near = near[ids[near] != query_id]
                best_ids = np.concatenate([best_ids, ids[near]])
                best = np.concatenate([best, np.sqrt(np.square(vectors[near] - vector).sum(axis=1))])
                top = np.lexsort((best_ids, best))[:k]
                best_ids, best, at, step = best_ids[top], best[top], at + step, step * 2
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="float64")


def usable(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `vector` (doubles) of the vectors that take part.

    Left out are NULL and zero vectors, those with a NULL or non-finite
    component, and those of another length than most.
    """
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is above infinity

    sound = given.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    lengths = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size("vector") == (lengths["length"] if lengths else 0))


def nearest_neighbours(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """The k nearest other vectors of each vector that `is_query` selects.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the Euclidean
    distance; ties go to the smaller id. A query's own id is never returned, and
    with fewer than k others all are. An id repeated among the queries is asked
    once, with its smallest vector; rows repeated among the candidates each
    count. Of equal vectors only the k + 1 smallest ids can be in a result, so
    the index keeps those. An empty table gives an empty result.
    """
    sound = usable(vectors)
    same = Window.partitionBy("vector").orderBy("vec_id")
    kept, n = materialize(spark, sound.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"), "vectors")
    asked, n_queries = materialize(
        spark, sound.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")), "queries"
    )
    schema = "query_id long, vec_id long, score double"
    if not n or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = kept.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)) < SAMPLE_ROWS).limit(2 * SAMPLE_ROWS)
    fitted = np.array([r[0] for r in sample.select("vector").collect()] or [kept.first()["vector"]])
    weights = np.random.default_rng(seed).standard_normal((fitted.shape[1], PROJECTIONS))
    cells = Cells.fit(fitted, weights, max(0, ceil(log2(n / ROWS_PER_CELL))))
    blocks = ceil(n_queries / QUERIES_PER_BLOCK)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=cells.of(np.stack(batch["vector"].to_numpy())))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                gaps = box_distances(np.stack(batch["vector"].to_numpy()) @ weights, cells.low, cells.high)
                skip = surely_further(gaps, batch["bound"].to_numpy()[:, None], PROJECTIONS, confidence)
                skip[np.arange(len(batch)), batch["cell"]] = True
                row, cell = np.nonzero(~skip)
                yield batch.iloc[row].assign(cell=cell)

    def search(queries: DataFrame) -> DataFrame:
        routed = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        return routed.groupBy("cell", "block").cogroup(index.groupBy("cell", "block")).applyInPandas(
            lambda q, rows: search_cell(q, rows, weights, k, confidence), schema
        )

    index = kept.mapInPandas(place, "vec_id long, vector array<double>, cell long").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    columns = "query_id long, vector array<double>, bound double, cell long"
    home = asked.withColumn("bound", F.lit(float("inf"))).mapInPandas(place, columns)
    first, _ = materialize(spark, search(home), "home-neighbours")
    bounds = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.max("score")).alias("found"))
    onward = home.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("found", "bound")).drop("found")
    both = first.union(search(onward.mapInPandas(visit, columns)))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest neighbours of every vector whose id is a multiple of QUERY_EVERY, among all vectors."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(spark, vectors, F.col("vec_id") % QUERY_EVERY == 0)
