"""Exact top-k search by inner product with a pair of cover trees.

The queries stand in one tree and every task's vectors in another.  A node covers its
vectors with a centre and a radius, which bounds every inner product between two nodes.  A
pair of nodes is skipped when that bound is below the worst k-th score that any query of
the group has so far.  Queries are taken in blocks of limited size, each broadcast to the
tasks that hold the vectors, so the vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.tables import table_path

QUERY_BLOCK = 20_000
_TREE_ROWS = 32_768
_LEAF = 64
_CHILDREN = 48
# So few pairs of vectors cost less in one matrix product than bounds for the children of their nodes.
_PRODUCT = 32_768
_LOWEST = np.iinfo(np.int64).min


@dataclass
class Node:
    """Rows of a matrix within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    norm: float
    radius: float
    children: list[Node] = field(default_factory=list)


def build(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A cover tree: a node's children cover it with half its radius, as far as ``_CHILDREN`` suffice, from centres further apart than that."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own[np.square(own - own.mean(axis=0)).sum(axis=1).argmin()]
    nearest = np.sqrt(np.square(own - centre).sum(axis=1))
    node = Node(rows, centre, float(np.sqrt(np.square(centre).sum())), float(nearest.max()))
    if len(rows) <= _LEAF or node.radius == 0:
        return node
    covered, nearest = np.zeros(len(rows), np.int64), nearest.copy()
    for i in range(1, _CHILDREN):
        furthest = nearest.argmax()
        if nearest[furthest] <= node.radius / 2:
            break
        away = np.sqrt(np.square(own - own[furthest]).sum(axis=1))
        closer = away < nearest
        covered[closer], nearest[closer] = i, away[closer]
    node.children = [build(vectors, rows[covered == i]) for i in np.unique(covered)]
    return node


def _bound(a: Node, b: Node) -> float:
    """No inner product between vectors of the two nodes is larger."""
    most = float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
    return most + 1e-9 * (a.norm + a.radius) * (b.norm + b.radius) + 1e-6


class Search:
    """Keeps each query's k best of the vectors it has been compared with."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.tree = build(queries.astype(float))
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(queries), k), _LOWEST)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        floats = vectors.astype(float)
        largest = np.abs(floats).max(initial=0) * np.abs(self.queries.astype(float)).max(initial=0) * vectors.shape[1]
        # Sums below 2^53 are exact in floating point, where matrix products are fast.
        self.left, self.right = (self.queries.astype(float), floats) if largest < 2**53 else (self.queries, vectors)
        self.vector_ids = ids
        self._visit(self.tree, build(floats))

    def _visit(self, group: Node, node: Node) -> None:
        if _bound(group, node) < self.scores[group.rows, -1].min():
            return
        if len(group.rows) * len(node.rows) <= _PRODUCT or not group.children and not node.children:
            self._compare(group.rows, node.rows)
        elif node.children and (not group.children or node.radius >= group.radius):
            for child in sorted(node.children, key=lambda x: -_bound(group, x)):
                self._visit(group, child)
        else:
            for child in group.children:
                self._visit(child, node)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = (self.left[queries] @ self.right[rows].T).astype(np.int64)
        ids = self.vector_ids[rows]
        scores[self.query_ids[queries][:, None] == ids] = _LOWEST
        better = scores >= self.scores[queries, -1:]
        some, near = better.any(axis=1), better.any(axis=0)
        queries, ids, scores = queries[some], ids[near], scores[some][:, near]
        if len(queries):
            scores = np.hstack((self.scores[queries], scores))
            ids = np.hstack((self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))))
            ids = np.where(scores == _LOWEST, np.iinfo(np.int64).max, ids)
            best = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
            self.scores[queries], self.ids[queries] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, for each vector length apart."""
    ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    for n in np.unique(lengths).tolist():
        at = lengths == n
        yield ids[at], values[np.repeat(at, lengths)].reshape(int(at.sum()), n)


def _searcher(queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {q.shape[1]: Search(ids, q, k) for ids, q in queries.value}
        waiting: dict[int, list] = {}

        def add(n: int) -> None:
            ids, vectors = zip(*waiting.pop(n), strict=True)
            searches[n].add(np.concatenate(ids), np.concatenate(vectors))

        for batch in batches:
            for ids, vectors in _matrices(batch):
                n = vectors.shape[1]
                if n in searches:
                    waiting.setdefault(n, []).append((ids, vectors))
                    if sum(len(x) for x, _ in waiting[n]) >= _TREE_ROWS:
                        add(n)
        for n in list(waiting):
            add(n)
        for s in searches.values():
            found = s.scores > _LOWEST
            yield pa.record_batch([np.repeat(s.query_ids, found.sum(axis=1)), s.ids[found], s.scores[found]], names=["query_id", "vec_id", "score"])
    return search


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with each component x as floor(scale * x); rows without id, vector or finite components are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product: ``(query_id, rank, vec_id, score)``.

    Both tables have vec_id and vector, an array of whole numbers.  A query isn't compared with rows of its
    own id, nor with vectors of another length.  Ties go to the smaller vec_id.  A query with fewer partners
    has fewer rows.  A repeated query row counts once; a query id with several vectors gets the best matches of
    all of them.  A repeated row of ``vectors`` is a match of its own each time.
    """
    spark = vectors.sparkSession
    blocks = max(1, -(-queries.count() // query_block))
    found = []
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).select("vec_id", "vector").distinct().toArrow().combine_chunks()
        held = [m for batch in block.to_batches() for m in _matrices(batch)]
        found.append(vectors.select("vec_id", "vector").mapInArrow(_searcher(spark.sparkContext.broadcast(held), k), "query_id long, vec_id long, score long"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(table_path(root, "embeddings")))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
