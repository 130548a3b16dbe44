"""Nearest neighbours by cosine similarity, with collision-counting hashing.

Unit vectors are projected on random directions, and each projection is a sorted array. A
window centred on the query grows on every array at once; a vector in the window of at least
NEEDED of the PROJECTIONS arrays has collided often enough, and its exact similarity is
computed. A query is done when the windows are so wide that a vector nearer than its k-th
neighbour so far would have collided with near certainty.

The vectors are dealt into shards of bounded size, each with its own arrays, and queries
meet the shards in blocks; only the k best of a shard leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.linking import saved

PROJECTIONS, NEEDED = 48, 30
#: Vectors per shard, and queries that meet it at a time.
SHARD_ROWS, QUERY_ROWS = 16_384, 1024
#: Half width of the first window, as a share of a projection's spread, and its growth.
FIRST, GROWTH = 0.6, 1.4
#: A vector at distance d lies within d * REACH spreads of the query on NEEDED projections with near certainty.
REACH = 1.05


class Shard:
    """Sorted projections of some vectors (one per row, any length but zero)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.directions = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
        projected = (self.vectors / self.norms[:, None]) @ self.directions
        self.order = [np.argsort(p, kind="stable") for p in projected.T]
        self.sorted = [p[order] for p, order in zip(projected.T, self.order)]

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest vectors but the query's own, ties to smaller ids."""
        norm = np.sqrt((query * query).sum())
        centre = (query / norm) @ self.directions
        low = [int(np.searchsorted(column, c)) for column, c in zip(self.sorted, centre)]
        high = list(low)
        hits = np.zeros(len(self.ids), np.int64)
        checked = self.ids == query_id
        ids, cosines = np.empty(0, np.int64), np.empty(0)
        width = FIRST
        while True:
            reached = []
            for p, (column, order) in enumerate(zip(self.sorted, self.order)):
                a, b = column.searchsorted(centre[p] - width), column.searchsorted(centre[p] + width, "right")
                reached += [order[a:low[p]], order[high[p]:b]]
                low[p], high[p] = a, b
            hits += np.bincount(np.concatenate(reached), minlength=len(hits))
            new = np.flatnonzero((hits >= NEEDED) & ~checked)
            checked[new] = True
            ids = np.concatenate([ids, self.ids[new]])
            cosines = np.concatenate([cosines, (self.vectors[new] * query).sum(axis=1) / (self.norms[new] * norm)])
            best = np.lexsort((ids, -cosines))[:k]
            ids, cosines = ids[best], cosines[best]
            if checked.all() or len(ids) == k and width >= REACH * np.sqrt(max(0.0, 2 - 2 * cosines[-1])):
                return ids, cosines
            width *= GROWTH


def usable(vectors: DataFrame) -> DataFrame:
    """id and vector of the rows whose vector is not null, empty or zero and has finite numbers only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vector is not null").where(finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score, the cosine, of the k nearest vectors of each query.

    vectors, queries: id (long) and vector (array of numbers). Vectors that are null, zero or
    hold null or non-finite numbers take no part. All vectors must have the same length. A
    query's own id is no candidate. Fewer than k candidates give fewer rows.
    """
    columns = [F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")]
    vectors, queries = (saved(usable(t.select(columns))) for t in (vectors, queries))
    shards, blocks = vectors.count() // SHARD_ROWS + 1, queries.count() // QUERY_ROWS + 1
    # each query goes to every shard, each shard to every block of queries
    dealt = (vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(asked):
            shard = Shard(own["id"].to_numpy(), np.stack(own["vector"].to_numpy()).astype(float))
            for query_id, query in zip(asked["id"], asked["vector"]):
                ids, cosines = shard.nearest(query_id, np.asarray(query, float), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": cosines}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("id % 50 = 0"))
