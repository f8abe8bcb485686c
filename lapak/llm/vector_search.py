"""Nearest neighbours by inner product, with a tree of k-means cells.

The tree is fitted on a bounded sample of the vectors; every vector is then
filed under a leaf.  A query takes the leaves in the order of a priority queue:
it always opens the node whose centre has the largest inner product with it.
How many leaves a query visits is calibrated: for some queries the true
neighbours are found by comparing all vectors, and visits are widened until the
leaves visited hold the wanted share of them.

Neighbouring queries are searched as one block.  A task compares a block with a
slice of the vectors that it visits and returns only the best of them, so what
is passed on grows with the number of queries, not with that of leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapak.llm.rows import checkpoint_root

SAMPLE = 20_000
"""Vectors on which the tree is fitted, at most (about)."""
LEAF_ROWS = 200
"""Vectors wanted in a leaf, unless that takes leaves of under 8 sampled vectors."""
BRANCHES = 12
CALIBRATION = 200
"""Queries whose true neighbours are found for calibration (about)."""
RECALL = 0.97
BLOCK = 4096
"""About as many neighbouring queries are searched together."""
SLICES = 8
SLICE_ROWS = 1_000_000
"""What a block of queries visits is dealt to SLICES tasks, and one more for each SLICE_ROWS vectors."""
CHUNK = 1024
"""Vectors compared at once."""
PAIRS = 1 << 16
"""Pairs scored exactly at once."""


@dataclass
class Tree:
    """Cells within cells: a node has the centres of its parts, and each part is a node or a leaf number."""

    centres: np.ndarray
    parts: list = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf_size: float, seed: int = 0) -> Tree:
        rng, leaves = np.random.default_rng(seed), 0

        def grow(rows: np.ndarray) -> Tree | int:
            nonlocal leaves
            k = int(min(BRANCHES, np.ceil(len(rows) / leaf_size)))
            if k > 1:
                centres = rows[rng.choice(len(rows), k, replace=False)].copy()
                for _ in range(10):
                    cell = nearest(rows, centres)
                    for i in np.unique(cell):
                        centres[i] = rows[cell == i].mean(axis=0)
                cell = nearest(rows, centres)
                used = np.unique(cell)
                if len(used) > 1:
                    return cls(centres[used], [grow(rows[cell == i]) for i in used])
            leaves += 1
            return leaves - 1

        root = grow(vectors)
        if isinstance(root, int):
            root = cls(np.zeros((1, vectors.shape[1])), [root])
        root.leaves = leaves
        return root

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        cell = nearest(vectors, self.centres)
        leaf = np.zeros(len(vectors), np.int64)
        for i in np.unique(cell):
            part = self.parts[i]
            leaf[cell == i] = part if isinstance(part, int) else part.file(vectors[cell == i])
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best first."""
        queue, count = [(0.0, 0, self)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            for score, part in zip(node.centres @ query, node.parts):
                count += 1
                heapq.heappush(queue, (-score, count, part))


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Search:
    """The ``k`` best vectors so far for each of a block of queries, ties to the smaller id.

    ``visited`` says for each query and leaf whether the query looks there.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, visited: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.visited, self.k = ids, queries, visited, k
        self.least = np.full(len(ids), -np.inf)
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def see(self, ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray) -> None:
        """Compare vectors with the queries that visit their leaves.

        The product of matrices only preselects, as its rounding depends on a row's
        place: equal vectors have to get equal scores.
        """
        for low in range(0, len(ids), CHUNK):
            own, held = ids[low : low + CHUNK], vectors[low : low + CHUNK]
            used, leaf = np.unique(leaves[low : low + CHUNK], return_inverse=True)
            open_ = self.visited[:, used]
            asking = np.flatnonzero(open_.any(axis=1))
            allowed = open_[asking][:, leaf] & (own != self.ids[asking, None])
            rough = np.where(allowed, self.queries[asking] @ held.T, -np.inf)
            least = self.least[asking]
            if len(own) > self.k:
                least = np.maximum(least, np.partition(rough, -self.k, axis=1)[:, -self.k])
            query, at = np.nonzero(allowed & (rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None]))
            query = asking[query]
            parts = [slice(i, i + PAIRS) for i in range(0, len(at), PAIRS)]
            scores = [(held[at[part]] * self.queries[query[part]]).sum(axis=1) for part in parts]
            if scores:
                self._keep(query, own[at], np.concatenate(scores))

    def _keep(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        query, found, score = (np.concatenate(x) for x in ((self.query, query), (self.found, found), (self.score, score)))
        order = np.lexsort((found, -score, query))
        query = query[order]
        first = np.searchsorted(query, np.arange(len(self.ids)))
        best = np.arange(len(query)) - first[query] < self.k
        self.query, self.found, self.score = query[best], found[order][best], score[order][best]
        ends = np.searchsorted(self.query, np.arange(len(self.ids)), side="right")
        full = np.bincount(self.query, minlength=len(self.ids)) == self.k
        self.least[full] = self.score[ends[full] - 1]

    def result(self) -> pa.RecordBatch:
        return pa.record_batch([self.ids[self.query], self.found, self.score], ["query_id", "vec_id", "score"])


def _marks(visits: pa.Array, leaves: int) -> np.ndarray:
    """For each query, which leaves it visits, from one bit a leaf."""
    packed = np.frombuffer(b"".join(visits.to_pylist()), np.uint8).reshape(len(visits), -1)
    return np.unpackbits(packed, axis=1, count=leaves).astype(bool)


_FOUND = "query_id bigint, vec_id bigint, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part.

    Not those with a null id, or a vector that is null, zero, of another length
    than most, or holds a null or a number that isn't finite.
    """
    vectors = rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    vectors = vectors.where(F.col("vec_id").isNotNull() & sound)
    length = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    return vectors.where(F.size("vector") == (length or 0))


def nearest_neighbours(rows: DataFrame, is_query, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Nearest is the largest inner product, ties to the smaller id.
    Rows that ``usable`` leaves out are neither queries nor results.  A repeated
    id is one row for each of its vectors, and none of them finds another.
    """
    vectors = usable(rows).distinct()
    n, queries = vectors.count(), vectors.where(is_query)
    n_queries = queries.count()
    if not n_queries:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    take = lambda df, size, all_: df.sample(min(1.0, size / all_), seed=11) if all_ > size else df
    arrow = take(vectors, SAMPLE, n).toArrow().combine_chunks().sort_by("vec_id")
    tree = Tree.fit(_matrix(arrow["vector"].combine_chunks()), max(8.0, LEAF_ROWS * len(arrow) / n))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.file(_matrix(batch["vector"])) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "vector", "leaf"])

    filed = vectors.mapInArrow(file, "vec_id bigint, vector array<double>, leaf bigint")

    known = take(queries, CALIBRATION, n_queries).toArrow().combine_chunks()
    if not len(known):
        known = queries.limit(1).toArrow().combine_chunks()
    asked, asked_ids = _matrix(known["vector"].combine_chunks()), known["vec_id"].to_numpy()

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(asked_ids, asked, np.ones((len(asked), 1), bool), k)
        for batch in batches:
            search.see(batch["vec_id"].to_numpy(), _matrix(batch["vector"]), np.zeros(len(batch), np.int64))
        yield search.result()

    truth = _ranked(vectors.mapInArrow(compare_all, _FOUND), k)
    homes = truth.join(filed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    turn = {q: {leaf: i for i, leaf in enumerate(tree.visits(v))} for q, v in zip(asked_ids.tolist(), asked)}
    needed = np.sort([turn[q][leaf] + 1 for q, leaf in zip(homes["query_id"], homes["leaf"])])
    n_visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = [[leaf for leaf, _ in zip(tree.visits(q), range(n_visits))] for q in _matrix(batch["vector"])] if len(batch) else []
            marks = np.zeros((len(batch), tree.leaves), bool)
            for mark, leaves in zip(marks, visits):
                mark[leaves] = True
            columns = [pa.array([v[0] for v in visits], pa.int64()), pa.array([m.tobytes() for m in np.packbits(marks, axis=1)], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["vec_id", "vector", "home", "visits"])

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, marks = batch["block"].to_numpy(), _marks(batch["visits"], tree.leaves)
            for block in np.unique(blocks):
                leaves = np.flatnonzero(marks[blocks == block].any(axis=0))
                yield pa.record_batch([np.full(len(leaves), block), leaves], ["block", "leaf"])

    checkpoint_root(rows.sparkSession)
    planned = queries.mapInArrow(plan, "vec_id bigint, vector array<double>, home bigint, visits binary").checkpoint()
    # Queries of neighbouring leaves make a block.  The table of places has one row for each leaf of the tree.
    homes = planned.groupBy("home").agg(F.count(F.lit(1)).alias("here"))
    places = homes.withColumn("before", F.sum("here").over(Window.orderBy("home")) - F.col("here"))
    block = F.floor((F.col("before") + F.pmod(F.xxhash64("vec_id"), "here")) / BLOCK).alias("block")
    asking = planned.join(places, "home").select(block, "vec_id", "vector", "visits")
    wanted = asking.select("block", "visits").mapInArrow(visited, "block bigint, leaf bigint").distinct()
    sizes = filed.groupBy("leaf").agg(F.count(F.lit(1)).alias("held"))
    slices = wanted.join(sizes, "leaf").groupBy("block").agg((F.sum("held") / SLICE_ROWS + SLICES).cast("bigint").alias("slices"))
    wanted = wanted.join(slices, "block")
    held = filed.join(wanted, "leaf").select("block", F.pmod(F.xxhash64("vec_id"), "slices").alias("slice"), "leaf", "vec_id", "vector", F.lit(None).cast("binary").alias("visits"))
    dealt = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice")
    asking = asking.join(slices, "block").select("block", dealt, F.lit(-1).cast("bigint").alias("leaf"), "vec_id", "vector", "visits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by block, slice and leaf: the queries of a block, then the vectors of one slice."""
        current, asked, running = None, [], None
        for batch in batches:
            keys = np.stack([batch["block"].to_numpy(), batch["slice"].to_numpy(), batch["leaf"].to_numpy() >= 0], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(keys)]):
                if low == high:
                    continue
                part, key = batch.slice(low, high - low), tuple(keys[low, :2])
                if key != current:
                    if running:
                        yield running.result()
                    current, asked, running = key, [], None
                ids, vectors = part["vec_id"].to_numpy(), _matrix(part["vector"])
                if not keys[low, 2]:
                    asked.append((ids, vectors, _marks(part["visits"], tree.leaves)))
                    continue
                running = running or Search(*(np.concatenate(x) for x in zip(*asked)), k)
                running.see(ids, vectors, part["leaf"].to_numpy())
        if running:
            yield running.result()

    key = ["block", "slice"]
    return _ranked(asking.union(held).repartition(*key).sortWithinPartitions(*key, "leaf").mapInArrow(search, _FOUND), k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
