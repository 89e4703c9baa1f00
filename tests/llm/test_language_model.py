"""Language-model scores against plain counting."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from auditlens.llm.language_model import ModelSettings, score_texts


def plain_scores(rows, prior):
    words, pairs = Counter(), Counter()
    split = [(text or "").encode().lower().split() + ["end"] for _, _, text in rows]
    for (_, learn, _), tokens in zip(rows, split):
        if learn:
            words.update(tokens)
            pairs.update(zip(["start", *tokens], tokens))
    total, starts = sum(words.values()), sum(bool(learn) for _, learn, _ in rows)
    result = []
    for tokens in split:
        chance = [(words[w] + 0.1) / (total + 0.1 * (len(words) + 1)) for w in tokens]
        before = [starts, *(words[w] for w in tokens)]
        steps = [(pairs[pair] + prior * p) / (n + prior) for pair, p, n in zip(zip(["start", *tokens], tokens), chance, before)]
        result.append((len(tokens), sum(words[w] > 0 for w in tokens), total, sum(map(math.log10, chance)), sum(map(math.log10, steps))))
    return result


@pytest.mark.parametrize("settings", [ModelSettings(), ModelSettings(chunk=50, cell=40)])
def test_equals_plain_counting(spark, settings):
    draw = random.Random(6)
    texts = [" ".join(draw.choices(["the", "The", "of", "ünï", "start", "end", "x" * 5, "a,b"], k=draw.randrange(30))) for _ in range(60)]
    texts += [None, "", " \n", "new words here", "word " * 3000]
    rows = [(k, k % 3 != 0, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, chunk boolean, text string")
    found = {row.doc_id: tuple(row[1:]) for row in score_texts(docs, F.col("chunk"), settings=settings).collect()}
    for k, expected in enumerate(plain_scores(rows, settings.prior)):
        assert found[k] == pytest.approx(expected)


def test_nothing_learned_and_empty(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(rows) == 3 and all(row.n_known == 0 and row.train_tokens == 0 and row.score == pytest.approx(0) for row in rows)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
