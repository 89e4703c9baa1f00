import numpy as np
import pytest

from auditlens.llm.vector_codes import CodeSettings, compress_vectors, embedding_codes, nearest_by_bounds, nearest_of_all

SETTINGS = CodeSettings(parts=3, entries=20, scale=50, rounds=3, keep=6)


def plain_codes(points, settings):
    parts = points.reshape(len(points), settings.parts, -1)
    books = parts[:settings.entries].transpose(1, 0, 2).copy()
    for _ in range(settings.rounds + 1):
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        codes, final = distances.argmin(2), books.copy()
        for part, entry in np.ndindex(*books.shape[:2]):
            if (mine := codes[:, part] == entry).any():
                books[part, entry] = parts[mine, part].sum(0) // mine.sum()
    return codes, distances.min(2).sum(1), final


@pytest.mark.parametrize("spread", [0.1, 2.0, 1000.0])
def test_equals_plain_loop(spark, spread):
    draw = np.random.default_rng(5)
    points = draw.normal(0, 1, (15, 6))[draw.integers(0, 15, 400)] + draw.normal(0, spread, (400, 6))
    points[50:70] = points[3]
    rows = [(k, point.tolist(), k % 3, "clash") for k, point in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    coded, books = compress_vectors(table, settings=SETTINGS)
    rows = sorted((row.vec_id, bytes(row.code), row.error) for row in coded.collect())
    codes, errors, final = plain_codes(np.floor(50 * points).astype(np.int64), SETTINGS)
    assert rows == [(k, bytes(code.tolist()), error) for k, (code, error) in enumerate(zip(codes, errors))]
    assert (books == final).all()


def test_bounds_hold_and_settle_most_after_small_moves():
    draw = np.random.default_rng(6)
    points, book = draw.integers(-400, 400, (500, 4)), draw.integers(-400, 400, (64, 4))
    _, _, near, bounds = nearest_of_all(points, book, 8)
    moved = book + draw.integers(-3, 4, book.shape)
    distances = np.sqrt(((points[:, None] - moved[None]) ** 2).sum(2))
    best, least, near, bounds, needed = nearest_by_bounds(points, moved, np.sqrt(((moved - book) ** 2).sum(1)), near, bounds)
    assert (best == distances.argmin(1)).all() and (near[:, 0] == best).all()
    assert (np.take_along_axis(distances, near, 1) >= bounds[:, :-1]).all()
    others = np.ones(distances.shape, bool)
    np.put_along_axis(others, near, False, 1)
    assert (np.where(others, distances, np.inf).min(1) >= bounds[:, -1]).all()
    assert (needed > 0).mean() > 0.9


def test_odd_rows(spark):
    good = [1.0] * 7  # three parts don't divide seven components
    rows = [(1, good, None), (1, good, None), (2, None, 1), (3, [float("inf")] * 7, 1), (4, [1.0], 1), (None, [2.0] * 7, 1), (5, [-1e300] * 7, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    coded, _ = compress_vectors(table, settings=SETTINGS)
    assert sorted(((row.vec_id or 0), row.error) for row in coded.collect())[1:] == [(1, 0), (1, 0), (5, 0)]
    assert compress_vectors(table.limit(0), settings=SETTINGS)[0].count() == 0


def test_errors_by_label(spark, small_dir):
    rows = embedding_codes(spark, small_dir).toPandas().merge(spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "label").toPandas())
    assert (rows.groupby("label", dropna=False).error.transform("sum") == rows.label_error).all()
    assert rows.code.str.fullmatch("([0-3][0-9a-f]){16}").all()
