"""Decontamination against a plain search for every window of every item."""

import random

from auditlens.llm.common import letter_split
from auditlens.llm.decontamination import covered_words, find_contamination


def plain(text, items, window):
    words, hit, found = letter_split(text), set(), set()
    for item_id, item in items:
        own = letter_split(item)
        size = min(window, len(own))
        for run in {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) == run:
                    hit.update(range(at, at + size))
                    found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


def compare(spark, texts, items, **settings):
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, item_id int")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, table, window=5, **settings)
    assert found.columns == ["doc_id", "text", "item_id", "contamination"]
    rows = found.select("doc_id", "contamination.n_words", covered_words("contamination.spans"),
                        "contamination.items").collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == {k: plain(text, items, 5) for k, text in enumerate(texts)}


def test_equals_plain_search(spark):
    draw = random.Random(5)
    items = [(k, " ".join(draw.choices("abc", k=draw.randint(0, 9)))) for k in range(30)]
    items += [(3, "a b c a b"), (None, "b b b b b b"), (90, None), (91, "Über-Straße, 7"), (10, "c")]
    texts = [" ".join(draw.choices("abcd", k=n)) for n in [0, 1, 2, 4, 5, 6, 40, 40, 300]]
    texts += [None, "", "x ÜBER über Straße 7 über STRASSE 7", "A,B;c a.b", "A,B;c a.b"]
    compare(spark, texts, items)
    compare(spark, texts, items, block_bytes=60)


def test_empty_tables(spark):
    compare(spark, ["a b", None], [])
    compare(spark, [], [(1, "a b c d e f")])
