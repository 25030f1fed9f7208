"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is grown on a bounded sample and has a bounded number of leaves; every
vector is then filed in its leaf. A query walks the tree best bin first: a priority
queue holds the branches seen so far, nearest centre first, and yields leaf after
leaf. How many leaves a query visits is calibrated: the visits widen until sampled
queries find the wanted share of their true neighbours.

Queries meet vectors in blocks, one for each visited leaf. Leaves with very many vectors
or queries are split into several blocks, so no task holds more than a block of each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editflow.llm.tables import settle

BRANCHES = 8
LEAF_ROWS = 128
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 1_024


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def centres(rows: np.ndarray, draw: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Up to BRANCHES centres of ``rows`` by Lloyd's algorithm; empty ones are dropped."""
    found = rows[draw.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
    for _ in range(rounds):
        near = nearest(rows, found)
        found = np.stack([rows[near == i].mean(axis=0) for i in np.unique(near)])
    return found


def nearest(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.argmin((points ** 2).sum(axis=1) - 2 * rows @ points.T, axis=1)


class Tree:
    """Centres by node; ``children`` holds node numbers, or the negated leaf number less one."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self.grow(rows, np.random.default_rng(seed))

    def grow(self, rows: np.ndarray, draw: np.random.Generator) -> int:
        points = centres(rows, draw) if len(rows) > LEAF_ROWS else rows[:0]
        if len(points) < 2:  # few rows, or all alike
            self.leaves += 1
            return -self.leaves
        node, near = len(self.points), nearest(rows, points)
        self.points.append(points)
        self.children.append([])
        self.children[node] = [self.grow(rows[near == i], draw) for i in range(len(points))]
        return node

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """The leaf in which each row is filed."""
        out, todo = np.zeros(len(rows), np.int64), [(self.root, np.arange(len(rows)))]
        while todo:
            node, members = todo.pop()
            if node < 0:
                out[members] = -node - 1
            elif len(members):
                near = nearest(rows[members], self.points[node])
                todo += [(child, members[near == i]) for i, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first walk."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
                continue
            away = ((self.points[node] - query) ** 2).sum(axis=1)
            for distance, child in zip(away.tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))


def closest(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest vectors, ties to the smaller id; rows with the id ``own`` stay out."""
    away = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    others = np.flatnonzero(ids != own)
    if len(others) > k:
        others = others[away[others] <= np.partition(away[others], k - 1)[k - 1]]
    best = others[np.lexsort((ids[others], away[others]))[:k]]
    return ids[best], away[best]


def calibrated_visits(tree: Tree, rows: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """The fewest leaf visits with which sampled queries find ``recall`` of their neighbours."""
    ids, leaf = np.arange(len(rows)), tree.leaf(rows)
    needed = []
    for q in range(0, len(rows), max(1, len(rows) // queries)):
        true, _ = closest(rows, ids, rows[q], q, k)
        place = np.empty(tree.leaves, np.int64)
        place[list(tree.visits(rows[q]))] = np.arange(1, tree.leaves + 1)
        needed += place[leaf[true]].tolist()
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.985,
                       sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``score`` is the Euclidean distance. Null, zero and
    non-finite vectors, rows without an id, and vectors of another length than most of the sample
    take no part. Ties go to the smaller id; rows that repeat a query's id are not its
    neighbours. An empty table gives an empty result. ``sample_rows`` bounds what the tree is fitted on.
    """
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sample = (good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()).column("embedding")
    lengths = np.array([len(x) for x in sample.to_pylist()]) if len(sample) else np.zeros(0, int)
    if not len(lengths):
        return vectors.sparkSession.createDataFrame([], schema)
    size = int(np.bincount(lengths).argmax())
    rows = matrix(sample.filter(pa.array(lengths == size)))
    tree = Tree(rows)
    visits = calibrated_visits(tree, rows, k, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.leaf(matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "embedding", "is_query", "leaf"])

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [[leaf for leaf, _ in zip(shared.value.visits(q), range(visits))] for q in matrix(batch.column("embedding"))] \
                if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, pa.list_(pa.int64()))], ["vec_id", "embedding", "leaves"])

    index = settle(good.where(F.size("embedding") == size)
                   .mapInArrow(filed, "vec_id bigint, embedding array<double>, is_query boolean, leaf bigint"))
    asked = settle(index.where("is_query").select("vec_id", "embedding")
                   .mapInArrow(walked, "vec_id bigint, embedding array<double>, leaves array<bigint>")
                   .select("vec_id", "embedding", F.explode("leaves").alias("leaf")))
    # One row for each leaf of the tree: into how many blocks its vectors and its queries go.
    parts = F.broadcast(index.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("parts"))
                        .join(asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("asks")), "leaf"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    filed_in = (index.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).withColumn("ask", every("asks"))
                .select("leaf", "part", "ask", "vec_id", "embedding"))
    asked_in = (asked.join(parts, "leaf").withColumn("ask", F.pmod(F.xxhash64("vec_id"), "asks")).withColumn("part", every("parts"))
                .select("leaf", "part", "ask", "vec_id", "embedding"))

    def searched(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and block.num_rows:
            ids, data = block.column("vec_id").to_numpy(), matrix(block.column("embedding"))
            for own, query in zip(queries.column("vec_id").to_pylist(), matrix(queries.column("embedding"))):
                out += [(own, i, d) for i, d in zip(*(x.tolist() for x in closest(data, ids, query, own, k)))]
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    keys = ["leaf", "part", "ask"]
    found = (asked_in.groupBy(*keys).cogroup(filed_in.groupBy(*keys))
             .applyInArrow(searched, "query_id bigint, vec_id bigint, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
