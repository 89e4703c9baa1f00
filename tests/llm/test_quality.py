"""Quality classifier: calibration against a plain search, accuracy on unseen texts, odd rows."""

import itertools
import random

import numpy as np

from auditlens.llm.quality import fit_quality, isotonic, score_quality, text_statistics


def made_up_text(draw, good):
    words = draw.choices("river stone light under paper window carry seven morning quiet".split(), k=draw.randint(30, 200))
    return " ".join(words).capitalize() + "." if good else " | ".join(w + draw.choice(["%%%", "$$", "&"]) for w in words)


def test_isotonic_is_closest_non_decreasing_function():
    draw = np.random.default_rng(2)
    for _ in range(30):
        labels = draw.integers(0, 2, 7).astype(float)
        values, chances = isotonic(np.arange(7.0), labels)
        fitted = np.interp(np.arange(7.0), values, chances)
        assert (np.diff(fitted) >= -1e-12).all()
        levels = sorted({np.mean(labels[a:b]) for a, b in itertools.combinations(range(8), 2)})
        best = min(((np.array(f) - labels) ** 2).sum() for f in itertools.combinations_with_replacement(levels, 7))
        assert abs(((fitted - labels) ** 2).sum() - best) < 1e-9


def test_repetition_counts_wherever_it_stands():
    varied, repeated = [f"word{k}" for k in range(200)], ["same"] * 200
    late, early = (text_statistics(" ".join(words)) for words in (varied + repeated, repeated + varied))
    assert np.allclose(late, early) and 201 / 400 in late


def test_unseen_texts_and_odd_rows(spark):
    draw = random.Random(4)
    rows = [(k, made_up_text(draw, k % 2), "clash") for k in range(300)]
    rows += [(300, None, None), (301, "", None), (302, "word " * 30_000, None), (None, "no id here", None), (7, rows[7][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    model = fit_quality(docs, {k: k % 2 for k in range(200)})
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "label", "quality_score"]
    found = [(row.doc_id, row.quality_score) for row in scored.collect()]
    assert len(found) == len(rows) and all(0 <= score <= 1 for _, score in found)
    assert all((score > 0.5) == k % 2 for k, score in found if k is not None and 200 <= k < 300)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert fit_quality(docs, {}) is None
    assert [row.quality_score for row in score_quality(docs, None).collect()] == [0.5]
    assert score_quality(docs.limit(0), None).count() == 0
    assert len(text_statistics(None)) == len(text_statistics("Some words, here."))
