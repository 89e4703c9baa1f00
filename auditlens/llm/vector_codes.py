"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined by exact integer k-means. Between rounds every part keeps its closest entries with lower
bounds of their distances, and one outer bound for all other entries. Once the entries have moved, these bounds
settle most parts; the others are verified in integers, against the kept entries if the outer bound allows it
and else against all. How many entries are kept follows from how many were needed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import integer_vectors, largest_long, written
from auditlens.sources.tables import read_table


@dataclass(frozen=True)
class CodeSettings:
    """parts of a vector, each with a codebook of ``entries`` (256 at most). scale: a component x counts as floor(scale * x).

    rounds: of assigning all parts and moving the entries. keep: entries kept for each part at first, and at most.
    """

    parts: int = 16
    entries: int = 64
    scale: int = 256
    rounds: int = 2
    keep: int = 16


def rounded_down(bounds: np.ndarray) -> np.ndarray:
    """Bounds in 16 bits, never above the true ones."""
    short = np.clip(bounds, 0, 65504).astype(np.float16)
    return np.where(short > bounds, np.nextafter(short, np.float16(0)), short).astype(np.float16)


def nearest_of_all(points: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per point: its nearest entry (ties to the first), the squared distance, the ``keep`` closest entries, and their bounds.

    Bounds rise; the last one, the outer bound, holds for all entries that aren't kept.
    """
    exact = ((points[:, None] - book[None]) ** 2).sum(2)
    order = exact.argsort(1, kind="stable")[:, :keep + 1]
    bounds = np.sqrt(np.take_along_axis(exact, order, 1).astype(float)) * (1 - 1e-9)
    if len(book) <= keep:
        bounds = np.hstack([bounds, np.full((len(points), 1), np.inf)])
    return order[:, 0], exact[np.arange(len(points)), order[:, 0]], order[:, :keep], rounded_down(bounds)


def nearest_by_bounds(points: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``nearest_of_all``, from the entries and bounds kept before each entry moved by the distance ``moved``.

    Also how many of the kept entries each point needed; 0 if it needed all entries.
    """
    rows, keep = np.arange(len(points)), near.shape[1]
    moves = np.hstack([moved[near], np.full((len(points), 1), moved.max())]) * (1 + 1e-9)
    lower = bounds.astype(float) - moves
    place = np.zeros(len(points), int)  # of the best entry so far
    least = ((points - book[near[:, 0]]) ** 2).sum(1)
    open_ = lower[:, 1:keep] <= np.sqrt(least.astype(float))[:, None] * (1 + 1e-9)
    needed = np.where(open_.any(1), keep - open_[:, ::-1].argmax(1), 1) if keep > 1 else np.ones(len(points), int)
    lower[:, 0] = np.sqrt(least.astype(float)) * (1 - 1e-9)
    for column in range(1, keep):
        chosen = rows[open_[:, column - 1]]
        entry = near[chosen, column]
        exact = ((points[chosen] - book[entry]) ** 2).sum(1)
        lower[chosen, column] = np.sqrt(exact.astype(float)) * (1 - 1e-9)
        closer = (exact < least[chosen]) | (exact == least[chosen]) & (entry < near[chosen, place[chosen]])
        place[chosen[closer]], least[chosen[closer]] = column, exact[closer]

    leads = lower[:, :keep].copy()
    leads[rows, place] = -np.inf
    order = leads.argsort(1, kind="stable")
    near = np.take_along_axis(near, order, 1)
    lower[:, :keep] = np.take_along_axis(lower[:, :keep], order, 1)
    best, bounds = near[:, 0].copy(), rounded_down(lower)
    beyond = rows[lower[:, -1] <= np.sqrt(least.astype(float)) * (1 + 1e-9)]  # an entry that isn't kept may be as near
    if len(beyond):
        needed[beyond] = 0
        best[beyond], least[beyond], near[beyond], bounds[beyond] = nearest_of_all(points[beyond], book, keep)
    return best, least, near, bounds, needed


def fewer_kept(near: np.ndarray, bounds: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Only the first ``keep`` entries; the bounds of the others join the outer bound."""
    return near[:, :keep], np.hstack([bounds[:, :keep], bounds[:, keep:].min(1, keepdims=True)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _bytes(column: pa.Array, kind, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), parts, -1)


STATE = "vector array<int>, code binary, error long, near binary, bounds binary, needed int, searched int"


def assign_codes(rows: DataFrame, books: np.ndarray, keep: int, moved: np.ndarray | None = None) -> DataFrame:
    """The rows with codes by the codebooks ``books`` (part, entry, position), and what was kept and needed for them.

    Without ``moved`` (how far each entry went since the rows' bounds were kept), all entries are compared.
    """
    parts, width = books.shape[0], books.shape[2]

    def assign(batches):
        for batch in batches:
            points = _matrix(batch["vector"])
            points = np.pad(points, ((0, 0), (0, parts * width - points.shape[1]))).reshape(len(points), parts, width)
            if moved is not None:
                old_near, old_bounds = (_bytes(batch[name], kind, parts) for name, kind in (("near", np.uint8), ("bounds", np.float16)))
            codes, error, near, bounds = [], np.zeros(len(points), np.int64), [], []
            needed, searched = np.zeros((2, len(points)), np.int32)
            for part in range(parts):
                if moved is None:
                    best, least, closest, lower = nearest_of_all(points[:, part], books[part], keep)
                    searched += 1
                else:
                    kept = fewer_kept(old_near[:, part].astype(int), old_bounds[:, part], min(keep, old_near.shape[2]))
                    best, least, closest, lower, used = nearest_by_bounds(points[:, part], books[part], moved[part], *kept)
                    needed = np.maximum(needed, used)
                    searched += used == 0
                codes.append(best)
                error += least
                near.append(closest)
                bounds.append(lower)
            packed = {"code": np.stack(codes, 1).astype(np.uint8), "near": np.stack(near, 1).astype(np.uint8), "bounds": np.stack(bounds, 1)}
            packed = {name: pa.array([row.tobytes() for row in values], pa.binary()) for name, values in packed.items()}
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["vector"], packed["code"], pa.array(error),
                                              packed["near"], packed["bounds"], pa.array(needed, pa.int32()), pa.array(searched, pa.int32())],
                                             ["vec_id", "label", "vector", "code", "error", "near", "bounds", "needed", "searched"])

    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    return rows.mapInArrow(assign, f"vec_id {types['vec_id']}, label {types['label']}, {STATE}")


def moved_books(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the rounded-down mean of its parts; unused entries stay."""
    parts, entries, width = books.shape

    def totals(batches):
        number, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            points = _matrix(batch["vector"])
            points = np.pad(points, ((0, 0), (0, parts * width - points.shape[1]))).reshape(len(points), parts, width)
            codes = _bytes(batch["code"], np.uint8, parts)[:, :, 0]
            for part in range(parts):
                np.add.at(number[part], codes[:, part], 1)
                np.add.at(total[part], codes[:, part], points[:, part])
        part, entry = np.nonzero(number)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(number[part, entry]),
                                          pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    sums = (coded.select("vector", "code").mapInArrow(totals, "part int, entry int, n long, total array<long>").groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total")))
    books = books.copy()
    for part, entry, n, total in sums.collect():  # at most one row per entry of the codebooks
        books[part, entry] = np.array(total, np.int64) // n
    return books


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     settings: CodeSettings = CodeSettings()) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error, searched) for each vector, and the codebooks (part, entry, position).

    code has one byte per part; error is the squared distance to the coded vector, in integers; searched is the number
    of parts for which the bounds didn't suffice in the last assignment, so that all entries were compared. The first
    vectors by id start the codebooks.
    Vectors that are null or hold null, infinite or NaN components take no part, nor do those of another length than
    most. If the parts don't divide the length, the last ones are filled up with zeros. Repeated rows count as often as
    they occur; rows without an id are coded but start no entry. An empty table has no codes.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, id_col, vector_col, settings.scale, label=F.col(label_col))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    if length is None:
        return spark.createDataFrame([], f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long, searched int"), np.zeros((0, 0, 0), int)
    rows = rows.where(F.size("vector") == length.n)
    width = -(-length.n // settings.parts)
    first = rows.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").limit(settings.entries).select("vector").collect()
    start = np.array([row.vector for row in first], np.int64).reshape(-1, length.n)
    start = start if len(start) else np.zeros((1, length.n), np.int64)
    start = np.pad(start, ((0, 0), (0, settings.parts * width - length.n)))
    books = start.reshape(len(start), settings.parts, width).transpose(1, 0, 2).copy()

    keep = min(settings.keep, len(start))
    coded = written(assign_codes(rows, books, keep), "codes")
    for _ in range(settings.rounds):
        before, books = books, moved_books(coded, books)
        moved = np.sqrt(((books - before) ** 2).sum(2).astype(float))
        coded = written(assign_codes(coded, books, keep, moved), "codes")
        # As many as settled nine of ten vectors' parts, where the bounds sufficed at all.
        needed = coded.where("needed > 0").agg(F.percentile_approx("needed", 0.9)).first()[0]
        keep = max(2, min(keep, needed or keep))
    return coded.select("vec_id", "label", "code", "error", "searched"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings as codes of 16 bytes, with the error of each one and of all with its label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    total = F.sum(F.col("error").cast("decimal(38,0)"))
    by_label = written(coded.groupBy(F.col("label").alias("of")).agg(F.least(total, F.lit(largest_long(1 << 63))).cast("long").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "searched"))
