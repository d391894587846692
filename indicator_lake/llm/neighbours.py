"""Approximate nearest neighbours by largest inner product, with learned partitions.

A neighbour graph of sampled vectors is cut into parts of equal size with few
edges between them. A small classifier learns which parts a vector's neighbours
are in. It puts every vector of the table into one part, and sends each query
to its most probable parts, where all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.llm.tables import meetings, read_table, stored

# Rows that the partitions are learned from: so many, or more where many parts need them.
SAMPLE = 6000
SAMPLE_OF_PART = 24
GRAPH_NEIGHBOURS = 10
PART_ROWS = 4000
WANTED_RECALL = 0.97
MOST_PARTS = 512
HIDDEN = 64


def _nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the largest inner product for every row, itself left out."""
    out = []
    for start in range(0, len(vectors), 1000):
        scores = vectors[start:start + 1000] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def cut_graph(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Part of each node: halved again and again at the median of a smooth function on the graph.

    Averaging a random function over neighbours, with its mean taken out, leaves
    one that changes little along edges, so few edges cross its median. Parts
    differ by one node at most at each halving.
    """
    place = np.zeros(len(near), np.int64)
    nodes = [np.arange(len(near))]
    while len(nodes) < parts:
        halves = []
        for own in nodes:
            inside = np.full(len(near), -1)
            inside[own] = np.arange(len(own))
            edges = inside[near[own]]
            a, b = np.repeat(np.arange(len(own)), near.shape[1])[edges.ravel() >= 0], edges.ravel()[edges.ravel() >= 0]
            degree = np.bincount(a, minlength=len(own)) + np.bincount(b, minlength=len(own)) + 1.0
            f = rng.standard_normal(len(own))
            for _ in range(60):
                f = (f + np.bincount(a, f[b], len(own)) + np.bincount(b, f[a], len(own))) / degree
                f -= (f * degree).sum() / degree.sum()
                f /= max(np.abs(f).max(), 1e-300)
            order = np.argsort(f, kind="stable")
            halves += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
        nodes = halves
    for part, own in enumerate(nodes):
        place[own] = part
    return place


@dataclass
class Router:
    """A classifier with one hidden layer, and the number of parts that queries visit."""

    layers: list[np.ndarray]
    visits: int

    def chances(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        scores = np.maximum(x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12) @ a + b, 0) @ c + d
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train_router(vectors: np.ndarray, parts: int, k: int = 20, seed: int = 3) -> Router:
    """Partition the graph of a sample and learn it; visit as many parts as the wanted recall takes in the sample."""
    rng = np.random.default_rng(seed)
    width = vectors.shape[1]
    if parts < 2 or len(vectors) < 4 * parts:
        return Router([np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)
    near = _nearest(vectors, min(GRAPH_NEIGHBOURS, len(vectors) - 1))
    place = cut_graph(near, parts, rng)
    wanted = np.zeros((len(vectors), parts))
    for column in [np.arange(len(vectors)), *near.T]:
        wanted[np.arange(len(vectors)), place[column]] += 1 / (1 + near.shape[1])
    layers = [rng.standard_normal((width, HIDDEN)) * np.sqrt(2 / width) * 3, np.zeros(HIDDEN), rng.standard_normal((HIDDEN, parts)) / np.sqrt(HIDDEN), np.zeros(parts)]
    router = Router(layers, parts)
    x = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, 1201):
        rows = rng.integers(0, len(x), 512)
        hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
        error = (router.chances(vectors[rows]) - wanted[rows]) / len(rows)
        back = error @ layers[2].T * (hidden > 0)
        for i, g in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] -= 0.01 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    chances = router.chances(vectors)
    own = chances.argmax(axis=1)
    rank = np.argsort(np.argsort(-chances, axis=1), axis=1)
    tried = rng.permutation(len(vectors))[:1000]
    deep = np.sort(rank[tried[:, None], own[_nearest(vectors, min(k, len(vectors) - 1))[tried]]].ravel())
    router.visits = int(deep[int(np.ceil(WANTED_RECALL * len(deep))) - 1]) + 1
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(query: np.ndarray, near: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the k best rows for a query, equal scores by smaller id."""
    other = np.flatnonzero(ids != own)
    if len(other) > k:
        kth = -np.partition(-near[other], k - 1)[k - 1]
        other = other[near[other] >= kth - 1e-9 * max(1.0, abs(kth))]  # rounding must not decide between equals
    exact = np.einsum("ij,j->i", rows[other], query)
    order = np.lexsort((ids[other], -exact))[:k]
    return ids[other][order], exact[order]


def _compare(k: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members, rows, ids = None, [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("group", "block", "copy", "role")])
            vectors, names = _matrix(batch.column("vector")), batch.column("id").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]]))
            for a, b in zip(edges[:-1], edges[1:]):
                *place, role = keys[:, a]
                if place != now:
                    now, members, rows = place, [], None
                if not role:
                    members.append((vectors[a:b], names[a:b]))
                    continue
                if not members:
                    continue
                if rows is None:
                    rows, ids = np.concatenate([m[0] for m in members]), np.concatenate([m[1] for m in members])
                for start in range(a, b, 256):
                    part = slice(start, min(b, start + 256))
                    scores = vectors[part] @ rows.T
                    found = [_best(q, s, rows, ids, own, k) for q, s, own in zip(vectors[part], scores, names[part])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(names[part], [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                         pa.array(np.concatenate([f[1] for f in found]))], names=["query", "found", "score"])

    return compare


def nearest(table: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, ``key`` and ``score``.

    ``is_query`` is a SQL condition on ``id``, the row's key; queries are
    searched among all rows but those with their own key. Nearness is the inner
    product in double precision; of equals the smaller key comes first. Rows
    without a key, and vectors that are null, zero, hold a null or non-finite
    number, or are not of the table's commonest length take no part. Rows that
    repeat a key count as one, with the vector of any of them. A query gets ``k``
    rows wherever the table has so many others.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").collect()
    if not lengths:
        return rows.selectExpr("id as query_id", "1 as rank", f"id as `{key}`", "cast(0 as double) as score").limit(0)
    rows = rows.where(F.size("vector") == lengths[0]["n"])

    parts = 1
    while parts < MOST_PARTS and parts * PART_ROWS < lengths[0]["rows"]:
        parts *= 2
    sample = rows.orderBy(F.xxhash64("id", F.lit(7)), "id").limit(max(SAMPLE, SAMPLE_OF_PART * parts)).select("vector")
    router = table.sparkSession.sparkContext.broadcast(train_router(_matrix(sample.toArrow()["vector"].combine_chunks()), parts, k))

    def settle(batches):
        for batch in batches:
            own = router.value.chances(_matrix(batch.column("vector"))).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own.astype(np.int32))], names=["id", "group"])

    members = stored(rows.mapInArrow(settle, "id long, group int").distinct(), "members")
    held = np.zeros(parts, np.int64)
    for group, n in members.groupBy("group").count().collect():
        held[group] = n

    def visit(batches):
        """The most probable parts of each query: as many as recall takes, and more until they hold k others."""
        for batch in batches:
            order = np.argsort(-router.value.chances(_matrix(batch.column("vector"))), axis=1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            visited = (before <= k) | (np.arange(order.shape[1]) < router.value.visits)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("id").to_numpy(), visited.sum(axis=1))), pa.array(order[visited].astype(np.int32))],
                                             names=["id", "group"])

    queries = stored(rows.where(is_query).mapInArrow(visit, "id long, group int").distinct(), "visits")
    content = rows.dropDuplicates(["id"]) if lengths[0]["rows"] > rows.select("id").distinct().count() else rows
    found = meetings(queries, members, content, PART_ROWS, 2000).mapInArrow(_compare(k), "query long, found long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("found").alias(key), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, folder, "embeddings"), "id % 20 = 0")
