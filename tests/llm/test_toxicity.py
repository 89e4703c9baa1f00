"""Toxicity: chances that add up to one, accuracy on unseen texts, odd rows.

The rude words are made up for the tests.
"""

import random
import string

import numpy as np

from auditlens.llm.toxicity import SharedBackoff, learn_toxicity, letter_runs, score_toxicity

RUDE = ["grobnik", "grobnak", "zwurfel", "zwurfig"]
PLAIN = ["".join(random.Random(k).choices("aeiourstln", k=3 + k % 6)) for k in range(300)]


def made_up_text(draw, toxic):
    words = draw.choices(PLAIN, k=draw.randint(20, 120))
    return " ".join(words + draw.choices(RUDE, k=4) * toxic)


def test_shared_chances_add_up():
    runs = {run for word in ("banana", "bandana", "cab") for run in letter_runs(word.encode(), 4)}
    backoff = SharedBackoff(runs, 0.75)
    letters = {run[-1] for run in runs}
    for history in ("", "a", "an", "xyz", "ba"):
        assert abs(sum(backoff.chance(history + letter) for letter in letters) - 1) < 1e-9


def test_unseen_texts_and_odd_rows(spark):
    draw = random.Random(9)
    rows = [(k, made_up_text(draw, k % 3 == 0), 0) for k in range(600)]
    rows += [(600, None, 1), (601, "", 1), (602, string.punctuation, 1), (None, "no id", 1), (5, rows[5][1], 1), (603, "la " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs, {k: int(k % 3 == 0) for k in range(400)})
    scored = score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "toxic", "toxicity"]
    found = [(row.doc_id, row.toxicity) for row in scored.collect()]
    assert len(found) == len(rows) and all(0 <= score <= 1 for _, score in found)
    right = [(score >= 0.7) == (k % 3 == 0) for k, score in found if k is not None and 400 <= k < 600]
    assert np.mean(right) > 0.98


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    assert learn_toxicity(docs, {1: 0}) is None
    assert {row.toxicity for row in score_toxicity(docs, None).collect()} == {0.0}
    assert learn_toxicity(docs.limit(0), {}) is None
