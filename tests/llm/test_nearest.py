"""Nearest neighbours: traversal order, recall against brute force, odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from auditlens.llm.nearest import IndexSettings, nearest_neighbours, visit_order

SCHEMA = "vec_id long, embedding array<float>, rank string"


def test_pairs_come_by_summed_distance():
    draw = np.random.default_rng(0)
    first, second = draw.normal(size=6), draw.normal(size=9)
    pairs = list(visit_order(first, second))
    assert len(set(pairs)) == 54
    assert np.all(np.diff([first[i] + second[j] for i, j in pairs]) >= -1e-12)


def search(spark, vectors, **settings):
    docs = spark.createDataFrame([(k, v, "x") for k, v in vectors], SCHEMA)
    found = {}
    for row in nearest_neighbours(docs, F.col("vec_id") % 20 == 0, settings=IndexSettings(**settings)).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def plain(points, query, n=20):
    scores = {k: float((v * points[query]).sum()) for k, v in points.items() if k != query}
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:n]


def test_recall_and_hot_cell(spark):
    draw = np.random.default_rng(1)
    values = draw.normal(size=(1500, 8)).astype(np.float32)
    values[500:900] = values[500]  # many equal vectors: ties go to the smaller id
    found = search(spark, list(enumerate(values.tolist())), sample=300, cell=50, block=100)
    points = dict(enumerate(values.astype(float)))
    expected = {k: plain(points, k) for k in range(0, 1500, 20)}
    assert found.keys() == expected.keys()
    recall = np.mean([len({v for v, _ in found[k]} & {v for v, _ in expected[k]}) / 20 for k in expected])
    assert recall >= 0.9
    assert [v for v, _ in found[500]] == [v for v, _ in expected[500]]


def test_odd_vectors(spark):
    good = [(k, [float(k), 1.0, 0.5]) for k in range(1, 12)]
    odd = [(20, [1.0, 0.0, 0.0]), (40, None), (41, []), (42, [0.0, 0.0, 0.0]), (43, [1.0, None, 0.0]), (44, [1.0, float("nan"), 0.0]),
           (45, [float("inf"), 0.0, 0.0]), (46, [1.0]), (None, [9.0, 9.0, 9.0])]
    found = search(spark, good + odd)
    assert [v for v, _ in found.pop(20)] == list(range(11, 0, -1))
    assert not found
    assert search(spark, []) == {}
    assert search(spark, [(20, [1.0, 2.0])]) == {}
