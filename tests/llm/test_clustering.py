import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlens.llm.clustering import ClusterSettings, Simplex, cluster_vectors, embedding_clusters, nearest_exact

SETTINGS = ClusterSettings(clusters=4, rounds=5, dimensions=6, scale=100)


def plain_clusters(points, settings):
    centroids = points[:settings.clusters].copy()
    for _ in range(settings.rounds + 1):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
        nearest, final = distances.argmin(1), centroids.copy()
        for k in np.unique(nearest):
            centroids[k] = points[nearest == k].sum(0) // (nearest == k).sum()
    return nearest.tolist(), distances.min(1).tolist(), final.tolist()


@pytest.mark.parametrize("spread", [0.05, 1.0, 5000.0])
def test_equals_plain_loop(spark, spread):
    draw = np.random.default_rng(3)
    points = draw.normal(0, 1, (5, 6))[draw.integers(0, 5, 300)] + draw.normal(0, spread, (300, 6))
    points[100:120] = points[7]  # repeated vectors
    rows = [(k, point.tolist(), "clash") for k, point in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(5)
    found, centroids = cluster_vectors(table, F.col("vec_id"), settings=SETTINGS)
    rows = sorted((row.vec_id, row.cluster, row.distance) for row in found.collect())
    nearest, distances, final = plain_clusters(np.floor(100 * points).astype(np.int64), SETTINGS)
    assert rows == list(zip(range(300), nearest, distances))
    assert centroids == final


def test_filter_decides_alone_for_centroids_among_the_pivots():
    draw = np.random.default_rng(4)
    points, centroids = draw.integers(-500, 500, (200, 8)), draw.integers(-500, 500, (5, 8))
    simplex = Simplex(centroids)
    nearest, compared = nearest_exact(points, simplex.apexes(simplex.distances(points)), centroids, simplex.apexes(simplex.distances(centroids)))
    assert (nearest == ((points[:, None] - centroids[None]) ** 2).sum(2).argmin(1)).all()
    assert (compared == 0).mean() > 0.9


def test_odd_rows(spark):
    good, nan = [1.0] * 6, [float("nan")] + [1.0] * 5
    rows = [(1, good), (1, good), (2, None), (3, nan), (4, [None] + [1.0] * 5), (5, [1.0]), (6, []), (None, [2.0] * 6), (7, [1e300] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, _ = cluster_vectors(table, F.col("vec_id"), settings=SETTINGS)
    assert sorted((row.vec_id or 0) for row in found.collect()) == [0, 1, 1, 7]
    found, centroids = cluster_vectors(table.limit(0), F.col("vec_id"), settings=SETTINGS)
    assert found.count() == 0 and centroids == []


def test_inertia_adds_up(spark, small_dir):
    rows = embedding_clusters(spark, small_dir).toPandas()
    assert set(rows.inertia) == {rows.distance.sum()}
    assert (rows.groupby("cluster").distance.transform("sum") == rows.cluster_inertia).all()
    assert rows.groupby("cluster").centroid_sha256.nunique().max() == 1
