"""Exact integer k-means with an n-simplex filter.

Distances from a vector to a few pivots fix the apex of a simplex over these pivots. Two apexes bound the
distance of their vectors from below and above, so most centroids are ruled out in a few dimensions. Only
those that remain are compared on the whole vectors, in integers, which makes every assignment exact.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import integer_vectors, largest_long, written
from auditlens.sources.tables import read_table


@dataclass(frozen=True)
class ClusterSettings:
    """scale: a component x counts as floor(scale * x). rounds: of assigning all vectors and moving the centroids.

    open: once the filter leaves more centroids open than this, on average, the next round gets new pivots.
    """

    clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    open: float = 3.0


class Simplex:
    """The simplex over some pivots, and the apexes of vectors above it."""

    def __init__(self, points: np.ndarray):
        """Pivots are taken from ``points``, each the farthest from the span of those before, until all lie in it."""
        points = points.astype(float)
        self.pivots, directions = points[:1], []
        above = points - self.pivots[0]
        heights = start = (above ** 2).sum(1)
        while len(self.pivots) < len(points) and heights.max() > 1e-6 * start.max():
            far = int(heights.argmax())
            self.pivots = np.vstack([self.pivots, points[far]])
            directions.append(above[far] / np.sqrt(heights[far]))
            above = above - np.outer(above @ directions[-1], directions[-1])
            heights = (above ** 2).sum(1)
        edges = self.pivots[1:] - self.pivots[0]
        self._edges = (edges ** 2).sum(1)
        base = edges @ np.array(directions).reshape(-1, points.shape[1]).T  # lower triangular: the pivots' own coordinates
        self._inverse = np.linalg.inv(base) if len(base) else base

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to all pivots."""
        vectors = vectors.astype(float)
        return np.stack([((vectors - pivot) ** 2).sum(1) for pivot in self.pivots], 1)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' span, then the height above it."""
        along = (distances[:, :1] + self._edges - distances[:, 1:]) / 2 @ self._inverse.T
        height = np.sqrt(np.maximum(distances[:, 0] - (along ** 2).sum(1), 0))
        return np.hstack([along, height[:, None]])


def nearest_exact(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Per vector: its nearest centroid (ties to the first), and how many centroids were compared with it exactly."""
    lower = np.stack([((apexes - other) ** 2).sum(1) for other in centroid_apexes], 1)
    upper = lower + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    # A height is the root of a difference of squares: it can be off by a few hundred-millionths of the whole distance.
    slack = 1e-6 * ((apexes ** 2).sum(1, keepdims=True) + (centroid_apexes ** 2).sum(1).max()) + 1e-6
    open_ = lower <= upper.min(1, keepdims=True) + slack
    compared = open_.sum(1)
    compared[compared == 1] = 0
    nearest = open_.argmax(1)
    row, centroid = np.nonzero(open_ & (compared > 0)[:, None])
    exact = np.full(open_.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = ((vectors[row] - centroids[centroid]) ** 2).sum(1)
    unsure = compared > 0
    nearest[unsure] = exact[unsure].argmin(1)
    return nearest, compared


def _matrix(column: pa.Array, kind=np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, start_order: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    settings: ClusterSettings = ClusterSettings()) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance, compared) for each vector, and the final centroids.

    The first vectors by ``start_order`` start the centroids. distance is the squared one, in integers; compared is the
    number of centroids that the filter left open in the last assignment (0: it decided alone). Vectors of other
    dimensions, and null ones or those with null, infinite or NaN components, take no part. Repeated rows count as often
    as they occur; an empty table has no centroids. Components beyond 2^27 after scaling count as 2^27, so that sums
    stay exact in 64 bits.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, id_col, vector_col, settings.scale, settings.dimensions, order=start_order)
    first = rows.orderBy("order", "vector").limit(settings.clusters).select("vector").collect()
    id_type = rows.schema["vec_id"].dataType.simpleString()
    ddl = f"vec_id {id_type}, cluster int, distance long, compared int"
    if not first:
        return spark.createDataFrame([], ddl), []
    centroids = np.array([row.vector for row in first], np.int64)

    def cache(rows: DataFrame, simplex: Simplex) -> DataFrame:
        def with_apexes(batches):
            for batch in batches:
                apexes = simplex.apexes(simplex.distances(_matrix(batch["vector"])))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(list(apexes), pa.list_(pa.float64()))],
                                                 ["vec_id", "vector", "apex"])

        return written(rows.mapInArrow(with_apexes, f"vec_id {id_type}, vector array<int>, apex array<double>"), "apexes")

    def assigned(batch, centroids: np.ndarray, simplex: Simplex):
        points = _matrix(batch["vector"])
        return points, *nearest_exact(points, _matrix(batch["apex"], float), centroids, simplex.apexes(simplex.distances(centroids)))

    def sums(centroids: np.ndarray, simplex: Simplex):
        def totals(batches):
            number, compared = np.zeros((2, len(centroids)), np.int64)
            total = np.zeros_like(centroids)
            for batch in batches:
                points, nearest, open_ = assigned(batch, centroids, simplex)
                number += np.bincount(nearest, minlength=len(centroids))
                compared[0] += open_.sum()
                for k in np.unique(nearest):
                    total[k] += points[nearest == k].sum(0)
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(centroids)), pa.int32()), "n": number,
                                              "compared": compared, "total": total.tolist()})
        return totals

    # Centroids among the pivots are told apart by the apexes alone; they drift away from them slowly.
    simplex = Simplex(centroids)
    cached = cache(rows.select("vec_id", "vector"), simplex)
    for _ in range(settings.rounds):
        parts = (cached.mapInArrow(sums(centroids, simplex), "cluster int, n long, compared long, total array<long>").groupBy("cluster")
                 .agg(F.sum("n").alias("n"), F.sum("compared").alias("compared"),
                      F.array(*[F.sum(F.col("total")[k]) for k in range(settings.dimensions)]).alias("total"))).collect()
        moved = centroids.copy()
        for part in parts:
            if part.n:
                moved[part.cluster] = np.array(part.total, np.int64) // part.n
        if (moved == centroids).all():
            break  # nothing can change any more
        if sum(part.compared for part in parts) > settings.open * sum(part.n for part in parts):
            simplex = Simplex(np.vstack([moved, centroids]))
            cached = cache(cached, simplex)
        centroids = moved

    def label(batches):
        for batch in batches:
            points, nearest, compared = assigned(batch, centroids, simplex)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(((points - centroids[nearest]) ** 2).sum(1)),
                                              pa.array(compared, pa.int32())], ["vec_id", "cluster", "distance", "compared"])

    return cached.mapInArrow(label, ddl), centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in eight clusters, with each cluster's and the whole inertia and a digest of its centroid."""
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"), start)
    found = written(found, "clusters")
    inertia = {row.cluster: int(row.inertia) for row in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    total = largest_long(sum(inertia.values()))
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    clusters = spark.createDataFrame([(k, largest_long(inertia.get(k, 0)), total, digest) for k, digest in enumerate(digests)],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(clusters), "cluster")  # one row per cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "compared"))
