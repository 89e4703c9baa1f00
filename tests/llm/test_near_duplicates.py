"""Near-duplicate groups against all pairs of a small table."""

import random
from dataclasses import replace

from auditlens.llm.near_duplicates import MatchSettings, group_near_duplicates, shingle_set, similar


def plain_groups(rows):
    sets = {k: shingle_set(text, 2) for k, text in rows}
    group = {k: {k} for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and similar(sets[a], sets[b], 80) and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[a]:
                    group[k] = group[a]
    return {k: (len(sets[k]), min(group[k]), min(group[k]) == k) for k in sets}


def made_up_rows():
    """Chains of edits, so that the ends of a group aren't similar themselves, beside a passage that many share."""
    draw = random.Random(8)
    words = [f"w{k}" for k in range(500)]
    passage = draw.choices(words, k=25)
    texts = [None, "", " \t", "one", "ONE", "one two", "two one"]
    for _ in range(6):
        text = draw.choices(words, k=60)
        for _ in range(14):
            text[draw.randrange(60)] = draw.choice(words)
            texts += [" ".join(text)] * draw.choice([1, 1, 3])
    texts += [" ".join(draw.choices(words, k=20) + passage) for _ in range(40)]
    texts += ["x " * 3000, "X\n" * 2000, "ünï cödé straße", "ÜNÏ cödé straße"]
    draw.shuffle(texts)
    return list(enumerate(texts))


def groups(docs, settings=MatchSettings()):
    return {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in group_near_duplicates(docs, settings=settings).collect()}


def test_equals_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, text, "x") for k, text in rows], "doc_id long, text string, component_id string")
    expected = plain_groups(rows)
    assert groups(docs) == expected
    # Broad bands put nearly all in shared buckets, and small blocks cut these into many parts.
    assert groups(docs, replace(MatchSettings(), rows=1, bands=8, block=7)) == expected


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c"), (9, "a b c"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(row) for row in group_near_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 2, None, True), (None, 0, None, True), (4, 2, 4, True), (4, 2, 4, True),
                            (9, 2, 4, False), (9, 0, 9, True)], key=str)
    assert group_near_duplicates(docs.limit(0)).count() == 0
