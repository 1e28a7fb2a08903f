"""Exact search for the vectors with the largest inner products, with ball trees.

The vectors are dealt into shards, each with a ball tree.  A query first
searches one shard; its k-th score there is a floor for all others.  A node is
skipped once the largest inner product that its ball allows is below the floor,
and nodes that allow more are visited first, which raises the floor early.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.common import stored

LEAF = 128


class Ball(NamedTuple):
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, Ball] | None


def ball_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Halve the rows along the line through two distant ones until LEAF or fewer are left."""
    own = vectors[rows]
    centre = own.mean(axis=0)
    away = ((own - centre) ** 2).sum(axis=1)
    ball = Ball(rows, centre, float(np.sqrt(away.max())), None)
    if len(rows) <= LEAF or ball.radius == 0:
        return ball
    far = own[away.argmax()]
    other = own[((own - far) ** 2).sum(axis=1).argmax()]
    order = np.argsort(own @ (other - far), kind="stable")
    half = len(rows) // 2
    return ball._replace(parts=(ball_tree(vectors, rows[order[:half]]), ball_tree(vectors, rows[order[half:]])))


class Best:
    """The k best (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.vectors, self.floor = ids, vectors, floor.copy()
        self.norms = np.sqrt((vectors ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def limit(self, ball: Ball, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that the ball allows, with room for rounding."""
        most = self.vectors[queries] @ ball.centre + self.norms[queries] * ball.radius
        return most + 1e-9 * (np.abs(most) + self.norms[queries] * ball.radius) + 1e-6

    def add(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[queries] @ vectors.T
        scores[self.ids[queries][:, None] == ids[None, :]] = -np.inf
        better = (scores >= self.floor[queries][:, None]).any(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        found = np.concatenate([self.found[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(found, order, axis=1)
        self.floor[queries] = np.maximum(self.floor[queries], self.scores[queries, -1])

    def search(self, ball: Ball, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> None:
        queries = queries[self.limit(ball, queries) >= self.floor[queries]]
        if not len(queries):
            return
        if ball.parts is None:
            for i in range(0, len(ball.rows), LEAF):
                rows = ball.rows[i:i + LEAF]
                self.add(queries, ids[rows], vectors[rows])
            return
        left, right = ball.parts
        first = self.limit(left, queries) >= self.limit(right, queries)
        for near, far, own in ((left, right, queries[first]), (right, left, queries[~first])):
            self.search(near, ids, vectors, own)
            self.search(far, ids, vectors, own)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks() if isinstance(vectors, list) else vectors.combine_chunks()
    return flat.flatten().to_numpy().astype(float).reshape(len(flat), -1)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 16_384,
                     block_rows: int = 4_096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query, exactly.

    Both tables hold vec_id and vector, an array of whole numbers.  A vector is
    compared with those of its own length, but not with its own vec_id.  Equal
    scores go to the smaller vec_id; a query with fewer than k partners gets
    fewer rows.  Null and empty vectors, and those with a null in them, take no
    part.  Products must stay below 2**53.

    Shards of about ``shard_rows`` vectors meet blocks of about ``block_rows``
    queries, so a task holds one of each, however large the tables are.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.where("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
                # New names for the columns: both tables may stem from the same one.
                .select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"),
                        F.size("vector").alias("length")))
    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["length", "shard", "block"]
    held = vectors.withColumn("shard", home).withColumn("block", every(blocks))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        result = {"query_id": [], "vec_id": [], "score": []}
        if shard.num_rows and block.num_rows:
            ids, own = shard["vec_id"].to_numpy(), _matrix(shard["vector"])
            best = Best(block["vec_id"].to_numpy(), _matrix(block["vector"]), block["floor"].to_numpy(), k)
            best.search(ball_tree(own, np.arange(len(ids))), ids, own, np.arange(len(best.ids)))
            rows, places = np.nonzero(best.scores > -np.inf)
            result = {"query_id": best.ids[rows], "vec_id": best.found[rows, places],
                      "score": best.scores[rows, places].astype(np.int64)}
        return pa.table({c: pa.array(v, pa.int64()) for c, v in result.items()})

    def run(asked: DataFrame) -> DataFrame:
        return held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
            search, "query_id long, vec_id long, score long")

    asked = queries.withColumn("block", block)
    near = stored(run(asked.withColumn("shard", home).withColumn("floor", F.lit(float("-inf")))), "search-near")
    floors = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    floor = F.when(F.col("n") == k, F.col("least").cast("double")).otherwise(F.lit(float("-inf")))
    far = run(asked.withColumn("home", home).withColumn("shard", every(shards)).where("shard <> home")
              .join(floors, F.col("vec_id") == F.col("query_id"), "left")
              .select("vec_id", "vector", *key, floor.alias("floor"))) if shards > 1 else near.limit(0)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(far).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
