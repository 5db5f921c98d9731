"""Exact top-k inner-product search with ball trees.

Vectors are dealt into shards of bounded size, and each shard builds a ball tree. No
vector of a ball with centre c and radius r scores more than q.c + |q| r against a
query q. A search goes down the side with the larger bound first and leaves out balls
that cannot reach the query's k-th best score so far. Every query first searches one
shard; the k-th score found there is shared with the searches of all others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import materialise

LEAF = 256
#: Largest sum that double precision adds up exactly.
EXACT = 2.0 ** 53
LONG = np.iinfo(np.int64)


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors rounded down, as rows of ``width`` numbers; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = np.floor(vector)
    return out


def inner(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held at the limits of a bigint."""
    size = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * queries.shape[1]
    if size < EXACT:
        return (queries @ points.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    found = whole(queries) @ whole(points).T
    return np.clip(found, int(LONG.min) + 1, int(LONG.max)).astype(np.int64)


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Node, Node] | None = None


def build(points: np.ndarray, rows: np.ndarray) -> Node:
    """A ball around ``rows`` of ``points``, halved along its longest axis down to leaves."""
    own = points[rows]
    centre = own.mean(0)
    node = Node(rows, centre, float(np.sqrt(((own - centre) ** 2).sum(1).max())))
    if len(rows) > LEAF:
        axis = np.ptp(own, axis=0).argmax()
        order = rows[np.argsort(own[:, axis], kind="stable")]
        node.parts = build(points, order[:len(rows) // 2]), build(points, order[len(rows) // 2:])
    return node


class Search:
    """The ``k`` best points of one shard for many queries at once; ties go to smaller ids."""

    def __init__(self, point_ids, points, query_ids, queries, floors, k: int):
        self.point_ids, self.points, self.query_ids, self.queries, self.k = point_ids, points, query_ids, queries, k
        self.norms = np.sqrt((queries ** 2).sum(1))
        self.floors = floors
        self.scores = np.full((len(queries), k), LONG.min)
        self.ids = np.full((len(queries), k), LONG.max)
        if len(points) and len(queries):
            self.visit(build(points, np.arange(len(points))), np.arange(len(queries)))

    def bound(self, node: Node, rows: np.ndarray) -> np.ndarray:
        reach = self.norms[rows] * node.radius
        centre = self.queries[rows] @ node.centre
        return centre + reach + 1e-9 * (np.abs(centre) + reach + self.norms[rows] * np.sqrt((node.centre ** 2).sum()))

    def visit(self, node: Node, rows: np.ndarray) -> None:
        rows = rows[self.bound(node, rows) >= np.maximum(self.scores[rows, -1], self.floors[rows])]
        if not len(rows):
            return
        if not node.parts:
            return self.scan(node.rows, rows)
        left, right = node.parts
        first = self.bound(left, rows) >= self.bound(right, rows)
        self.visit(left, rows[first])
        self.visit(right, rows)
        self.visit(left, rows[~first])

    def scan(self, points: np.ndarray, rows: np.ndarray) -> None:
        scores = inner(self.queries[rows], self.points[points])
        ids = np.broadcast_to(self.point_ids[points], scores.shape)
        last, last_id = self.scores[rows, -1:], self.ids[rows, -1:]
        better = ((scores > last) | (scores == last) & (ids < last_id)) & (scores >= self.floors[rows, None])
        better &= ids != self.query_ids[rows, None]
        some = better.any(1)
        rows, better = rows[some], better[some]
        scores = np.hstack([self.scores[rows], np.where(better, scores[some], LONG.min)])
        ids = np.hstack([self.ids[rows], np.where(better, ids[some], LONG.max)])
        order = np.lexsort((ids, ~scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def _search(k: int):
    def run(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, [*points["vector"], *queries["vector"]]), default=0)
        found = Search(points["vec_id"].to_numpy(), matrix(points["vector"], width), queries["vec_id"].to_numpy(),
                       matrix(queries["vector"], width), queries["floor"].to_numpy(), k)
        rows, places = np.nonzero(found.ids != LONG.max)
        return pd.DataFrame({"query_id": found.query_ids[rows], "vec_id": found.ids[rows, places],
                             "score": found.scores[rows, places]})
    return run


def whole_vectors(table: DataFrame, vector: str, scale: int = 64) -> DataFrame:
    """``vec_id, vector`` with components ``scale * x``, for vectors that can take part.

    Left out are null vectors, those holding a null or non-finite component, and rows
    without an id. Of rows that share an id one takes part, the smallest vector.
    """
    values = table[vector].cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(values.isNotNull() & finite).select(table["vec_id"].cast("bigint").alias("vec_id"), values.alias("vector"))
    scaled = F.transform("vector", lambda x: x * scale)
    return rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")).select(
        "vec_id", scaled.alias("vector"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, shard: int = 20_000, block: int = 5_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, itself left out.

    ``vectors`` holds ``vec_id`` (unique) and ``vector``, whose components
    are rounded down to whole numbers;
    ``is_query`` picks the queries. Returns ``query_id, rank, vec_id, score``, ranks
    from 1, ties to smaller ids, all other vectors if there are fewer than ``k``.
    Vectors of unequal length are compared as if the shorter ended in zeros. Tasks hold
    about ``shard`` vectors and ``block`` queries.
    """
    rows = materialise(vectors.withColumn("is_query", is_query), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, math.ceil(total / shard)), max(1, math.ceil(asked / block))
    place = lambda seed, n: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    points = rows.select("vec_id", "vector", place(1, shards).alias("shard"))
    queries = rows.where("is_query").select(
        F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), place(1, shards).alias("home"),
        place(2, blocks).alias("block"))
    result = "query_id bigint, vec_id bigint, score bigint"

    own = queries.select("vec_id", "vector", F.col("home").alias("shard"), F.lit(LONG.min).alias("floor"))
    first = materialise(points.groupBy("shard").cogroup(own.groupBy("shard")).applyInPandas(_search(k), result),
                        "nearest")
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(LONG.min).alias("floor"))

    others = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(LONG.min))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    dealt = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rest = dealt.groupBy("shard", "block").cogroup(others.groupBy("shard", "block")).applyInPandas(_search(k), result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
