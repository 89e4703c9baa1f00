"""Quality classifier: which texts read like prose worth training on.

A ridge regression on random Fourier features, which approximate a Gaussian kernel over simple
statistics of a text. Its normal equations are sums over documents, so each partition adds up
its own part. Isotonic regression then turns the raw values into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import (in_fold, labels_by_id, outside_fold, read_documents, text_function, written)
from auditlens.sources.tables import read_table

# Kinds of bytes whose shares are statistics of a text.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|<>[]{}\\/_=~^`", b"#$%&*@+", b"\"'()-", b"\n",
         bytes(range(128, 256))]
OF_KIND = np.array([[byte in kind for kind in KINDS] for byte in range(256)], float)


def text_statistics(text: str | None) -> list[float]:
    """Size, word lengths, repetition and shares of kinds of characters; all zero for an empty or null text."""
    raw = (text or "").encode()
    words, lines = raw.split(), raw.split(b"\n")
    if not words:
        return [0.0] * (7 + len(KINDS))
    n = len(words)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ OF_KIND / len(raw)
    repeated = sum(map(eq, words, words[1:])) / n
    distinct = sum(len(set(words[at:at + 200])) for at in range(0, n, 200)) / n  # within stretches, so that it is no matter of size
    return [np.log(n), len(raw) / n, repeated, len(set(words)) / n ** 0.9, distinct, len(set(lines)) / len(lines),
            min(1.0, 20 / n), *np.sqrt(shares).tolist()]


@dataclass
class QualityModel:
    """Random Fourier features of standardised statistics, their weights, and the steps of the calibration."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        return np.hstack([np.cos(scaled @ self.directions + self.phases), np.ones((len(scaled), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(statistics) @ self.weights, self.knots, self.chances)


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function closest to the labels: constant on steps, straight lines between them.

    Returns the first and last value of each step, and the mean label there.
    """
    steps: list[list[float]] = []  # count, sum of labels, first and last value
    for k in np.lexsort((-labels, values)).tolist():
        steps.append([1, labels[k], values[k], values[k]])
        while len(steps) > 1 and steps[-2][1] * steps[-1][0] >= steps[-1][1] * steps[-2][0]:
            count, label, _, last = steps.pop()
            steps[-1] = [steps[-1][0] + count, steps[-1][1] + label, steps[-1][2], last]
    table = np.array(steps)
    return table[:, 2:].ravel(), np.repeat(table[:, 1] / table[:, 0], 2)


def fit_quality(docs: DataFrame, labels: dict, id_col: str = "doc_id", text_col: str = "text", features: int = 256,
                width: float = 4.0, ridge: float = 1.0, seed: int = 7) -> QualityModel | None:
    """A model of the labels (0 or 1 by id) of documents; None if no document has a label.

    Two thirds of the documents fit the regression, the others the calibration.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(labels)

    def describe(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(known.value[doc_id], text_statistics(batch.column(1)[k].as_py()), k % 3 == 0)
                    for k, doc_id in enumerate(ids) if doc_id in known.value]
            label, statistics, calibrates = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_pydict({"label": pa.array(label, pa.float64()),
                                              "statistics": pa.array(statistics, pa.list_(pa.float64())),
                                              "calibrates": pa.array(calibrates, pa.bool_())})

    rows = written(docs.select(id_col, text_col).mapInArrow(
        describe, "label double, statistics array<double>, calibrates boolean").repartition(16), "quality-sample")
    size = 7 + len(KINDS)
    moments = rows.select([F.col("statistics")[k].alias(f"s{k}") for k in range(size)]).agg(
        *[f(f"s{k}") for f in (F.avg, F.stddev_pop) for k in range(size)]).first()
    if moments[0] is None:
        return None
    mean, spread = np.array(moments[:size]), np.array(moments[size:])
    draw = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), draw.normal(size=(size, features)) / width,
                         draw.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.zeros(1))
    shared = spark.sparkContext.broadcast(model)

    def sums(batches):
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                z = shared.value.fourier(np.array(batch.column(1).to_pylist()))
                total += z.T @ np.column_stack([z, batch.column(0).to_numpy()])
        yield pa.RecordBatch.from_pydict({"total": [total.ravel()]})

    fitted = rows.where("NOT calibrates") if rows.where("NOT calibrates").take(1) else rows
    total = sum(np.array(row.total) for row in fitted.select("label", "statistics").mapInArrow(sums, "total array<double>").collect())
    total = total.reshape(features + 1, features + 2)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(features + 1), total[:, -1])
    held = rows.where("calibrates").toPandas()
    if held.empty:
        held = rows.toPandas()
    model.knots, model.chances = isotonic(model.fourier(np.stack(held["statistics"])) @ model.weights, held["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", into: str = "quality_score") -> DataFrame:
    """Add a column with the chance that a text has label 1; 0.5 for all if there is no model.

    Null and empty texts have statistics too, so they get the score of their like. Rows and other columns stay
    as they are; a column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def per_text(texts):
            if shared.value is None:
                return [0.5] * len(texts)
            return shared.value.score(np.array([text_statistics(text) for text in texts])).tolist()

        return per_text

    return docs.withColumn(into, text_function("double", start)(F.col(text_col)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 30_000) -> QualityModel | None:
    """A model fitted to about ``sample`` labelled documents, none of them from fold 0 of 5."""
    return fit_quality(docs, labels_by_id(labels, "doc_id", "quality", outside_fold("doc_id", 5, 0), sample))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that its text is of good quality."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs, read_table(spark, data_dir, "labels")), into="score")
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
