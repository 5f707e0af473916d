"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are dealt into shards.  A task puts a shard's vectors into a ball tree and looks
up a block of queries in it: nodes in order of the highest inner product that their ball
allows, until no ball can reach the k-th score known so far.  Each query first searches
one shard, and takes the k-th score found there along to all others.

Components x count as floor(1024 * x), so scores are exact integers.  A vector that is
null, or has a null or non-finite component, takes no part.  Of two vectors of different
length, the shorter counts as filled up with zeros.  Ties go to the smaller id; rows with a
query's own id are no candidates for it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicode.session import written

SCALE = 1024
SHARD_ROWS = 16_384
BLOCK_QUERIES = 2_048
LEAF_ROWS = 256


class BallTree:
    """Nodes are halves of their parent, cut along the axis on which it is widest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.vectors = ids, vectors
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        self._add(np.arange(len(ids)), leaf_rows)

    def _add(self, rows: np.ndarray, leaf_rows: int) -> int:
        own = self.vectors[rows].astype(np.float64)
        center = own.mean(0)
        radius = float(np.sqrt(((own - center) ** 2).sum(1).max()))
        at = len(self.nodes)
        self.nodes.append((center, radius, rows, -1, -1))
        if len(rows) > leaf_rows and radius > 0:
            axis = int(np.ptp(own, axis=0).argmax())
            order = rows[np.argsort(own[:, axis], kind="stable")]
            left = self._add(order[:len(rows) // 2], leaf_rows)
            right = self._add(order[len(rows) // 2:], leaf_rows)
            self.nodes[at] = (center, radius, None, left, right)
        return at

    def search(self, own_id: int, query: np.ndarray, k: int, least: int | None) -> list[tuple[int, int]]:
        """Up to k (score, id), best first, of those that score least or more."""
        wide = query.astype(np.float64)
        length = float(np.sqrt(wide @ wide))

        def bound(node: int) -> float:
            center, radius = self.nodes[node][:2]
            high = float(wide @ center) + length * radius
            return high + 1 + 1e-9 * (abs(high) + length * float(np.abs(center).sum()))

        best: list[tuple[int, int]] = []
        waiting = [(-bound(0), 0)]
        while waiting:
            high, node = heapq.heappop(waiting)
            if least is not None and -high < least:
                break
            _, _, rows, left, right = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    heapq.heappush(waiting, (-bound(child), child))
                continue
            scores = self.vectors[rows] @ query
            good = self.ids[rows] != own_id
            if least is not None:
                good &= scores >= least
            best += zip(scores[good].tolist(), self.ids[rows[good]].tolist())
            best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
            if len(best) == k:
                least = best[-1][0] if least is None else max(least, best[-1][0])
        return best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _searcher(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            width = max(rows.vector.map(len).max(), queries.vector.map(len).max())
            tree = BallTree(rows.vec_id.to_numpy(), _matrix(rows.vector, width))
            for query, vector, least in zip(queries.query_id, _matrix(queries.vector, width), queries.least):
                best = tree.search(query, vector, k, None if pd.isna(least) else int(least))
                found += [(query, vec_id, score) for score, vec_id in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def whole_numbers(vector: Column) -> Column:
    """floor(SCALE * x) of each component; null if one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * SCALE).cast("long")))


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 10,
                       shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best rows for each query.

    rows and queries have vec_id and vector, an array of long.  Queries meet all shards in
    blocks of bounded size, which is the work that an exact search of all rows takes.
    """
    rows = written(rows.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
                   .select("vec_id", "vector"), "vectors")
    queries = written(queries.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
                      .select(F.col("vec_id").alias("query_id"), "vector").distinct(), "queries")
    shards = -(-max(rows.count(), 1) // shard_rows)
    blocks = -(-max(queries.count(), 1) // block_queries)
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id", "vector"), F.lit(blocks)))
    home = F.pmod(F.col("block"), F.lit(shards))
    every = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))

    def search(part: DataFrame, asked: DataFrame) -> DataFrame:
        asked = asked.select("shard", "block", "query_id", "vector", "least")
        return (part.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
                .applyInPandas(_searcher(k), "query_id long, vec_id long, score long"))

    copies = dealt.withColumn("block", F.explode(every))
    first = written(search(copies.where(F.col("shard") == home),
                           queries.withColumn("shard", home).withColumn("least", F.lit(None).cast("long"))),
                    "first_scores")
    known = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    known = known.select("query_id", F.when(F.col("n") >= k, F.col("score")).alias("least"))
    others = (queries.join(known, "query_id", "left")
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
              .where(F.col("shard") != home))
    found = first.unionByName(search(copies.where(F.col("shard") != home), others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best partners, by inner product, of every hundredth embedding."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_inner_products(rows, rows.where(F.col("vec_id") % 100 == 0))
