"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Each tree halves the vectors level by level, at the median of their projections
on a direction between two sampled vectors. Every vector is filed under one leaf
of each tree. A query visits leaves of all trees in the order of one shared
priority queue, nearest splitting planes first, until the leaves it has seen
should hold ``search_share`` times as many vectors as there are. The vectors
found there are ranked by their exact inner products.

The forest and a lower bound for each query's last neighbour come from a bounded
sample; every vector is indexed. Leaves are processed in blocks of bounded size,
so neither a crowded leaf nor a popular one has to fit into one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.llm.tables import column, read_table, stored

BLOCK_ROWS = 4096


@dataclass
class Forest:
    """``directions`` by tree and level; ``thresholds`` by tree, level and node of that level."""

    directions: np.ndarray
    thresholds: list[list[np.ndarray]]
    largest_norm: float
    sample: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def projected(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Projections by tree, row and level. One more coordinate gives all vectors the same
        norm, so that the nearest one is also the one with the largest inner product."""
        norms = np.einsum("ij,ij->i", vectors, vectors)
        last = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(0, self.largest_norm**2 - norms))
        return np.einsum("nd,tld->tnl", np.column_stack([vectors, last]), self.directions, optimize=True)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(self.thresholds), len(vectors)), np.int64)
        for tree, places in enumerate(self.projected(vectors, queries=False)):
            for level, limits in enumerate(self.thresholds[tree]):
                found[tree] = 2 * found[tree] + (places[:, level] > limits[found[tree] % len(limits)])
        return found

    def visits(self, places: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The ``leaves`` nearest ``(tree, leaf)`` for a query with these projections."""
        queue = [(0.0, tree, 0, 0) for tree in range(len(places))]
        found = []
        while queue and len(found) < leaves:
            margin, tree, level, node = heapq.heappop(queue)
            for at in range(level, self.depth):
                limits = self.thresholds[tree][at]
                past = places[tree, at] - limits[node % len(limits)]
                side = int(past > 0)
                heapq.heappush(queue, (max(margin, abs(past)), tree, at + 1, 2 * node + 1 - side))
                node = 2 * node + side
            found.append((tree, node))
        return found


def _matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists of doubles as a matrix."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def plant(sample: np.ndarray, rows: int, largest_norm: float, trees: int, leaf_rows: int, seed: int) -> Forest:
    """Fit a forest for ``rows`` vectors to ``sample``.

    The depth follows ``rows``. Nodes that the sample no longer fills share the
    thresholds of the last level that it did, so the forest itself stays small.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, rows) / leaf_rows))))
    random = np.random.default_rng(seed)
    norms = np.einsum("ij,ij->i", sample, sample)
    wide = np.column_stack([sample, np.sqrt(np.maximum(0, largest_norm**2 - norms))])
    trees = trees if depth else 1  # one leaf holds everything
    directions = np.zeros((trees, depth, wide.shape[1]))
    thresholds: list[list[np.ndarray]] = []
    for tree in range(trees):
        node, own = np.zeros(len(sample), np.int64), []
        for level in range(depth):
            one, other = wide[random.integers(len(wide), size=2)]
            way = one - other if (one != other).any() else random.normal(size=wide.shape[1])
            directions[tree, level] = way / np.linalg.norm(way)
            places = wide @ directions[tree, level]
            known = min(level, max(0, int(np.log2(max(1, len(sample)) / 16))))
            node %= 1 << known
            limits = np.full(1 << known, np.median(places))
            for at in np.unique(node):
                limits[at] = np.median(places[node == at])
            own.append(limits)
            node = 2 * node + (places > limits[node])
        thresholds.append(own)
    return Forest(directions, thresholds, largest_norm, sample)


def _file_vectors(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, leaves in enumerate(forest.leaves(_matrix(batch.column("vector")))) if len(batch) else ():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), tree)), pa.array(leaves), *batch.columns],
                    ["tree", "leaf", *batch.schema.names],
                )

    return run


def _route_queries(forest: Forest, k: int, search_share: float):
    leaves = int(np.ceil(search_share * (1 << forest.depth)))
    sampled = forest.leaves(forest.sample)
    trees = np.arange(len(sampled))[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                vectors = _matrix(part.column("vector"))
                places = forest.projected(vectors, queries=True).transpose(1, 0, 2)
                visits = [forest.visits(p, leaves) for p in places]
                # The sampled vectors in the visited leaves will be found there. Their (k + 1)th best
                # product, one of them perhaps with the query itself, bounds the kth neighbour's.
                products = vectors @ forest.sample.T
                floor = np.full(len(part), -np.inf)
                for row, found in enumerate(visits):
                    seen = np.zeros((len(sampled), 1 << forest.depth), bool)
                    seen[tuple(np.transpose(found))] = True
                    met = products[row, seen[trees, sampled].any(axis=0)]
                    if len(met) > k:
                        floor[row] = np.partition(met, -k - 1)[-k - 1]
                rows = np.repeat(np.arange(len(part)), [len(v) for v in visits])
                tree, leaf = np.array([x for v in visits for x in v], np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree), pa.array(leaf), *part.take(pa.array(rows)).columns, pa.array(floor[rows] - 1e-9 * np.abs(floor[rows]))],
                    ["tree", "leaf", *part.schema.names, "floor"],
                )

    return run


def _rank_block(k: int):
    """The best ``k + 1`` vectors of a block for each of its queries, with exact products."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], []]
        if len(vectors) and len(queries):
            data, asked = _matrix(vectors.column("vector")), _matrix(queries.column("vector"))
            ids, names = vectors.column("ids").to_pylist(), queries.column("query_id").to_pylist()
            floors = queries.column("floor").to_numpy()
            for start in range(0, len(asked), 256):
                products = asked[start : start + 256] @ data.T
                for row, product in enumerate(products, start):
                    good = np.flatnonzero(product >= floors[row])
                    if len(good) > k + 1:
                        good = good[np.argpartition(-product[good], k)[: k + 1]]
                    columns[0] += [names[row]] * len(good)
                    columns[1] += [ids[i] for i in good]
                    # Summed row by row, a pair's product does not depend on the block it is in.
                    columns[2] += (data[good] * asked[row]).sum(axis=1).tolist()
        types = [queries.schema.field("query_id").type, vectors.schema.field("ids").type, pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "ids", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    trees: int = 4,
    leaf_rows: int = 1600,
    search_share: float = 1.5,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which the SQL condition ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the inner
    product in double precision. Ties go to the smaller id. A query with fewer
    than ``k`` candidates gets all that were found. Vectors that are NULL, zero
    or hold a NULL or non-finite component take no part, nor do those whose
    length is not the most common one, or rows without an id. Rows that repeat
    an id and vector count once. ``sample_rows`` bounds the sample that the
    trees are fitted to. Leaves of several trees overlap, so ``search_share``
    may exceed 1; 1.5 looks at about nine tenths of vectors without any structure.
    """
    values = F.transform(column(vectors, vector_col), lambda x: x.cast("double"))
    usable = (
        vectors.select(column(vectors, id_col).alias("id"), values.alias("vector"), F.expr(is_query).alias("asks"))
        .where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)")
        .withColumn("length", F.size("vector"))
    )
    usable = stored(usable, "vectors")
    length = usable.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    id_type = usable.schema["id"].dataType.simpleString()
    if length is None:
        return usable.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, `{id_col}` {id_type}, score double")
    usable = usable.where(F.col("length") == length["length"])

    # Of equal vectors the k + 1 smallest ids are all that any query can need.
    same = Window.partitionBy("vector").orderBy("id")
    distinct = stored(
        usable.select("id", "vector").withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")),
        "distinct-vectors",
    )
    rows, norm = distinct.agg(
        F.count(F.lit(1)), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    ).first()
    sample = distinct.orderBy(F.xxhash64("vector", F.lit(seed)), "ids").limit(sample_rows).select("vector").toArrow()
    forest = plant(_matrix(sample.column("vector")), rows, norm, trees, leaf_rows, seed)

    filed = distinct.mapInArrow(
        _file_vectors(forest), f"tree long, leaf long, vector array<double>, ids array<{id_type}>"
    )
    asked = usable.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
    routed = asked.mapInArrow(
        _route_queries(forest, k, search_share), f"tree long, leaf long, query_id {id_type}, vector array<double>, floor double"
    )
    leaf = ["tree", "leaf"]
    blocks = lambda table, name: table.groupBy(*leaf).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
    filed, routed = stored(filed, "filed-vectors"), stored(routed, "routed-queries")
    parts = stored(blocks(filed, "vector_blocks").join(blocks(routed, "query_blocks"), leaf), "leaf-blocks")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    block = [*leaf, "vector_block", "query_block"]
    filed = (
        filed.join(parts, leaf)
        .withColumn("vector_block", F.pmod(F.xxhash64("vector"), "vector_blocks"))
        .withColumn("query_block", every("query_blocks"))
        .select(*block, "vector", "ids")
    )
    routed = (
        routed.join(parts, leaf)
        .withColumn("query_block", F.pmod(F.xxhash64("query_id"), "query_blocks"))
        .withColumn("vector_block", every("vector_blocks"))
        .select(*block, "vector", "query_id", "floor")
    )
    found = (
        filed.groupBy(*block)
        .cogroup(routed.groupBy(*block))
        .applyInArrow(_rank_block(k), f"query_id {id_type}, ids array<{id_type}>, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.select("query_id", F.explode("ids").alias("id"), "score")
        .where("id <> query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every one whose ``vec_id`` is divisible by 20."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), "vec_id % 20 = 0")
