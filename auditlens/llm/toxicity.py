"""Toxicity: is a text likelier as toxic or as ordinary writing?

Two Kneser-Ney models of the letters of words, one per class, with a shared backoff: the longest
histories are counted by class, all shorter ones jointly. Rare words thus look alike to both
models, and only what one class really uses more often tells them apart.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import in_fold, labels_by_id, letter_split, outside_fold, read_documents, text_function
from auditlens.llm.quality import isotonic
from auditlens.sources.tables import read_table


def letter_runs(word: bytes, order: int) -> list[str]:
    """Each letter of a word, and its end, behind up to ``order`` - 1 preceding ones."""
    text = f"^{word.decode()}$"
    return [text[max(0, k - order + 1):k + 1] for k in range(1, len(text))]


class SharedBackoff:
    """Kneser-Ney chances of a letter after a short history, from the distinct longer runs of both classes."""

    def __init__(self, runs, discount: float):
        by_length = defaultdict(set)
        for run in runs:
            by_length[len(run)].add(run)
        self._before, self._total, self._kinds = Counter(), Counter(), Counter()
        for length in range(max(by_length, default=0), 1, -1):
            self._before.update(run[1:] for run in by_length[length])
            by_length[length - 1].update(run[1:] for run in by_length[length])
        for run, n in self._before.items():
            self._total[run[:-1]] += n
            self._kinds[run[:-1]] += 1
        self._discount, self._known = discount, {"": 1 / max(1, self._kinds[""])}

    def chance(self, run: str) -> float:
        """Of the last letter of ``run`` after those before it."""
        if run not in self._known:
            shorter, total = self.chance(run[1:]), self._total[run[:-1]]
            self._known[run] = shorter if not total else (
                max(self._before[run] - self._discount, 0) + self._discount * self._kinds[run[:-1]] * shorter) / total
        return self._known[run]


@dataclass
class ToxicityModel:
    """ratios: log of toxic over ordinary chance of each run of letters seen; after: the same for a letter not
    seen after a history, where the shared backoff cancels out. knots and chances calibrate the scores of texts.
    """

    order: int
    share: float
    ratios: dict[str, float]
    after: dict[str, float]
    knots: np.ndarray
    chances: np.ndarray

    def word_evidence(self, word: bytes) -> float:
        """Log ratio of the chances of a word in toxic and ordinary texts.

        Most words of a toxic text are ordinary: only a ``share`` of them is drawn from the toxic model.
        """
        ratio = sum(self.ratios[run] if run in self.ratios else self.after.get(run[:-1], 0.0)
                    for run in letter_runs(word, self.order))
        return float(np.log1p(self.share * np.expm1(min(ratio, 30.0))))


class ToxicityScorer:
    """Raw scores of texts by a model; remembers words."""

    def __init__(self, model: ToxicityModel, remembered: int = 1_000_000):
        self._model, self._remembered = model, remembered
        self._words: dict[bytes, float] = {}

    def score(self, text: str | None) -> float:
        """Evidence of the distinct words, divided by the square root of their number, as its spread grows with that."""
        words = set(letter_split(text))
        if not words:
            return 0.0
        if len(self._words) > self._remembered:
            self._words.clear()
        known = self._words
        for word in [word for word in words if word not in known]:
            known[word] = self._model.word_evidence(word)
        return sum(sorted(map(known.__getitem__, words))) / len(words) ** 0.5


def fit_model(counts: dict[str, list[float]], order: int, share: float, discount: float = 0.75) -> ToxicityModel:
    """A model from the ordinary and toxic counts of runs of letters; not calibrated yet."""
    total, kinds = defaultdict(lambda: [0.0, 0.0]), defaultdict(lambda: [0, 0])
    for run, by_class in counts.items():
        for k in (0, 1):
            total[run[:-1]][k] += by_class[k]
            kinds[run[:-1]][k] += by_class[k] > 0
    backoff = SharedBackoff(counts, discount)

    def left(history: str, k: int) -> float:
        """Chance that is left to the shared backoff after a history."""
        return discount * kinds[history][k] / total[history][k] if total[history][k] else 1.0

    def chance(run: str, k: int) -> float:
        seen = total[run[:-1]][k]
        own = max(counts[run][k] - discount, 0) / seen if seen else 0.0
        return own + left(run[:-1], k) * backoff.chance(run[1:])

    return ToxicityModel(order, share, {run: float(np.log(chance(run, 1) / chance(run, 0))) for run in counts},
                         {history: float(np.log(left(history, 1) / left(history, 0))) for history in list(total)},
                         np.zeros(1), np.full(1, 0.5))


def learn_toxicity(docs: DataFrame, labels: dict, id_col: str = "doc_id", text_col: str = "text", order: int = 6,
                   share: float = 0.01) -> ToxicityModel | None:
    """A model of the labels (0 or 1 by id) of documents; None unless both labels occur.

    Three quarters of the labelled documents are counted, and the others calibrate the scores.
    """
    spark = docs.sparkSession
    ids = sorted(labels)
    roles = spark.sparkContext.broadcast({doc_id: (labels[doc_id], k % 4 == 0) for k, doc_id in enumerate(ids)})

    def labelled(batches, calibrates):
        for batch in batches:
            for k, doc_id in enumerate(batch.column(0).to_pylist()):
                label, role = roles.value.get(doc_id, (None, None))
                if label is not None and role == calibrates:
                    yield label, batch.column(1)[k].as_py()

    def count(batches):
        words = [Counter(), Counter()]
        for label, text in labelled(batches, False):
            words[label].update(letter_split(text))
        runs = defaultdict(lambda: [0, 0])
        for label in (0, 1):
            for word, n in words[label].items():
                for run in letter_runs(word, order):
                    runs[run][label] += n
        yield pa.RecordBatch.from_pydict({"run": pa.array(list(runs), pa.string()),
                                          "ordinary": pa.array([n[0] for n in runs.values()], pa.int64()),
                                          "toxic": pa.array([n[1] for n in runs.values()], pa.int64())})

    rows = docs.select(id_col, text_col)
    table = (rows.mapInArrow(count, "run string, ordinary long, toxic long").groupBy("run")
             .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas().sort_values("run"))
    if not table["ordinary"].any() or not table["toxic"].any():
        return None
    model = fit_model(dict(zip(table["run"], table[["ordinary", "toxic"]].to_numpy(float).tolist())), order, share)
    shared = spark.sparkContext.broadcast(model)

    def calibrate(batches):
        scorer = ToxicityScorer(shared.value)
        found = [(scorer.score(text), float(label)) for label, text in labelled(batches, True)]
        score, label = zip(*found) if found else ([], [])
        yield pa.RecordBatch.from_pydict({"score": pa.array(score, pa.float64()), "label": pa.array(label, pa.float64())})

    held = rows.mapInArrow(calibrate, "score double, label double").toPandas()
    if len(held):
        model.knots, model.chances = isotonic(held["score"].to_numpy(), held["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a column with the chance that a text is toxic; 0 for all if there is no model.

    A text without words, or a null one, gives no evidence and scores like texts of that kind. Rows and other
    columns stay as they are; a column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        scorer = ToxicityScorer(shared.value) if shared.value else None

        def per_text(texts):
            if scorer is None:
                return [0.0] * len(texts)
            return np.interp([scorer.score(text) for text in texts], shared.value.knots, shared.value.chances).tolist()

        return per_text

    return docs.withColumn(into, text_function("double", start)(F.col(text_col)))


def document_toxicity(spark: SparkSession, data_dir: str, sample: int = 20_000) -> DataFrame:
    """Per document: the chance that its text is toxic, by a model of about ``sample`` labelled documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = labels_by_id(read_table(spark, data_dir, "labels"), "doc_id", "toxic", outside_fold("doc_id", 3, 1), sample)
    scored = score_toxicity(docs, learn_toxicity(docs, labels), into="score")
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
