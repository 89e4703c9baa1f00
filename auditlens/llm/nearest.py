"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Both halves of the vectors are quantised on their own, so few centroids make many cells. A query
visits cells in the order of its summed distances to their two centroids, found with a heap, until
they hold a fixed share of all vectors. Its candidates are then ranked on the original vectors.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens.llm.common import bounded_sample
from auditlens.sources.tables import read_table


@dataclass(frozen=True)
class IndexSettings:
    """neighbours: returned for each query. sample: vectors (about) that the index is fitted on; the driver and each task
    hold them. recall: share of the sample's own neighbours that the visited cells must hold. cell: vectors per cell
    aimed at. block: vectors, and queries, compared in one task.
    """

    neighbours: int = 20
    sample: int = 4000
    recall: float = 0.97
    cell: int = 1000
    block: int = 4096


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * points @ centroids.T).argmin(1)


def fit_centroids(points: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """Centroids by repeated averaging, from evenly spaced points."""
    centroids = points[np.linspace(0, len(points) - 1, number).astype(int)].copy()
    for _ in range(rounds):
        near = nearest_centroids(points, centroids)
        for k in np.unique(near):
            centroids[k] = points[near == k].mean(0)
    return centroids


def visit_order(first: np.ndarray, second: np.ndarray):
    """Pairs of centroids by rising sum of their distances, one of each half."""
    by_first, by_second = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap, reached = [(first[by_first[0]] + second[by_second[0]], 0, 0)], [0] * len(by_first)
    while heap:
        _, i, j = heapq.heappop(heap)
        yield by_first[i], by_second[j]
        # Row i goes on to its next column; row i + 1 begins once row i has.
        if j + 1 < len(by_second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))


@dataclass
class MultiIndex:
    """Centroids of both halves, the number of vectors in each cell, and how many a query has to reach."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    reach: int
    sample_ids: np.ndarray
    sample: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return (nearest_centroids(vectors[:, :half], self.first) * len(self.second)
                + nearest_centroids(vectors[:, half:], self.second))

    def visited(self, query: np.ndarray, reach: int) -> list[int]:
        """The cells to visit until they hold ``reach`` vectors; a larger inner product is a smaller distance."""
        half, found, cells = self.first.shape[1], 0, []
        for i, j in visit_order(-self.first @ query[:half], -self.second @ query[half:]):
            if found >= reach:
                break
            cell = i * len(self.second) + j
            if self.counts[cell]:
                cells.append(cell)
                found += int(self.counts[cell])
        return cells

    def floor(self, query_id, query: np.ndarray, neighbours: int) -> float:
        """The last neighbour's score within the sample: the true one can't be lower."""
        scores = (self.sample @ query)[self.sample_ids != query_id]
        return float(np.partition(scores, -neighbours)[-neighbours]) - 1e-9 if len(scores) >= neighbours else -np.inf


def sample_depth(index: MultiIndex, neighbours: int, recall: float, queries: int = 200) -> float:
    """Share of all vectors that queries from the sample must reach to find ``recall`` of their neighbours there."""
    sample, depths = index.sample, []
    counts = np.bincount(index.cells(sample), minlength=len(index.counts))
    cell = index.cells(sample)
    for k in range(0, len(sample), max(1, len(sample) // queries)):
        scores = sample @ sample[k]
        scores[k] = -np.inf
        order = [i * len(index.second) + j for i, j in visit_order(-index.first @ sample[k][:index.first.shape[1]],
                                                                   -index.second @ sample[k][index.first.shape[1]:])]
        before = np.empty(len(order))
        before[order] = np.cumsum(counts[order])
        depths += before[cell[np.argsort(-scores)[:neighbours]]].tolist()
    return float(np.quantile(depths, recall)) / len(sample)


def usable(vector_col: str) -> Column:
    """Whether a vector is there, finite, without nulls and not zero."""
    return F.expr(f"""coalesce(size({vector_col}) > 0
        AND forall({vector_col}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))
        AND exists({vector_col}, x -> x != 0), false)""")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(float).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       settings: IndexSettings = IndexSettings()) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for each query, ties by the smaller id.

    Every row with an id and a usable vector is indexed; vectors of another length than most take no part. A query
    isn't its own neighbour. Other columns play no part; an empty table has no result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & usable("vector"))
    schema = "query_id {0}, vec_id {0}, score double".format(rows.schema["id"].dataType.simpleString())
    size = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.count_if("query").alias("queries")) \
        .orderBy(F.desc("rows"), "n").first()
    if size is None:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    rows = rows.where(F.size("vector") == size.n)

    chosen = sorted(tuple(row) for row in bounded_sample(rows.select("id", "vector"), settings.sample, "id").collect())
    sample, half = np.array([vector for _, vector in chosen], float), (size.n + 1) // 2
    number = int(np.clip(np.ceil(np.sqrt(size.rows / settings.cell)), 4, min(256, max(4, len(sample) // 8))))
    index = MultiIndex(fit_centroids(sample[:, :half], number), fit_centroids(sample[:, half:], number), np.zeros(number ** 2),
                       0, np.array([vec_id for vec_id, _ in chosen]), sample)
    shared = spark.sparkContext.broadcast(index)

    def assign(batches):
        for batch in batches:
            cells = shared.value.cells(_matrix(batch.column(1))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], [*batch.schema.names, "cell"])

    element = rows.schema["vector"].dataType.simpleString()
    id_type = rows.schema["id"].dataType.simpleString()
    indexed = rows.mapInArrow(assign, f"id {id_type}, vector {element}, query boolean, cell long")
    index.counts = np.zeros(number ** 2, np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():
        index.counts[cell] = n
    index.reach = int(np.ceil(sample_depth(index, settings.neighbours, settings.recall) * size.rows)) + settings.neighbours
    fitted = spark.sparkContext.broadcast(index)
    cells = spark.createDataFrame([(cell, -(-int(n) // settings.block)) for cell, n in enumerate(index.counts) if n],
                                  "cell long, blocks int")
    query_blocks = int(-(-size.queries // settings.block)) or 1

    def visit(batches):
        for batch in batches:
            for k, query in enumerate(_matrix(batch.column(1)) if batch.num_rows else []):
                query_id = batch.column(0)[k].as_py()
                cells = fitted.value.visited(query, fitted.value.reach)
                floor = fitted.value.floor(query_id, query, settings.neighbours)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(k, 1), batch.column(1).slice(k, 1), pa.array([floor]), pa.array([cells], pa.list_(pa.int64()))],
                    ["id", "vector", "floor", "cells"])

    def spread(number: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), number - 1))

    # Each cell is cut into blocks, as one may hold very many vectors; so are the queries.
    visits = (rows.where("query").select("id", "vector")
              .mapInArrow(visit, f"id {id_type}, vector {element}, floor double, cells array<long>")
              .select("id", "vector", "floor", F.explode("cells").alias("cell")).join(cells, "cell")
              .select("*", spread(F.col("blocks")).alias("block"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("part")))
    entries = (indexed.join(cells, "cell")
               .select("id", "vector", "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
               .select("*", spread(F.lit(query_blocks)).alias("part")))

    def rank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(queries) and len(candidates):
            ids, points, asked = candidates["id"].to_numpy(), _matrix(candidates["vector"]), _matrix(queries["vector"])
            for k, (query_id, floor) in enumerate(zip(queries["id"].to_pylist(), queries["floor"].to_pylist())):
                rough = points @ asked[k]
                keep = np.flatnonzero((rough >= floor) & (ids != query_id))
                if len(keep) > settings.neighbours:
                    keep = keep[rough[keep] >= np.partition(rough[keep], -settings.neighbours)[-settings.neighbours] - 1e-9]
                scores = (points[keep] * asked[k]).sum(1)  # equal vectors get equal scores
                keep, scores = (x[np.lexsort((ids[keep], -scores))[:settings.neighbours]] for x in (keep, scores))
                found[0] += [query_id] * len(keep)
                found[1] += ids[keep].tolist()
                found[2] += scores.tolist()
        return pa.table({"query_id": pa.array(found[0], queries["id"].type), "vec_id": pa.array(found[1], queries["id"].type),
                         "score": pa.array(found[2], pa.float64())})

    cell = ["cell", "block", "part"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (visits.groupBy(*cell).cogroup(entries.groupBy(*cell)).applyInArrow(rank, schema)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= settings.neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
