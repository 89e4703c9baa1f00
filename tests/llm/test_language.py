"""Language identification: automata and phrase counts against plain string search, odd rows."""

import random

import numpy as np

from auditlens.llm.language import STRETCH, fit_languages, identify_languages, learn_languages, suffix_automaton

WORDS = {"aa": "tol kest marun vilo sept hadra".split(), "bb": "quibble oozy fjuxo zzamp whyly".split()}


def made_up_text(draw, language, n=30):
    return " ".join(draw.choices(WORDS[language], k=n))


def test_automaton_accepts_exactly_the_substrings():
    draw = np.random.default_rng(3)
    codes = draw.integers(1, 4, 60)
    table = suffix_automaton(codes, 4)
    text = "".join(map(str, codes))
    for _ in range(500):
        part = draw.integers(1, 4, draw.integers(1, 9))
        state = 1
        for code in part:
            state = table[state, code]
        assert (state != 0) == ("".join(map(str, part)) in text)


def plain_count(text, sample):
    """Phrases: the longest match in the sample and the letter that ends it."""
    total, phrase = 0, ""
    for letter in text:
        phrase += letter
        if phrase not in sample:
            total, phrase = total + 1, ""
    return total + bool(phrase)


def test_phrase_counts_equal_plain_parsing():
    draw = random.Random(1)
    samples = {language: made_up_text(draw, language, 80) for language in WORDS}
    model = fit_languages(samples)
    texts = [made_up_text(draw, "aa", n) + made_up_text(draw, "bb", n) for n in (0, 1, 5, 200)] + ["tol ü 7 tol", ""]
    texts += [samples["aa"], samples["aa"][3:] * 4, " ".join([texts[3]] * 9)]  # phrases that span several stretches
    assert len(samples["aa"]) > STRETCH
    expected = [[plain_count(text, samples[language]) for language in model.languages] for text in texts]
    assert model.count_phrases(texts).tolist() == expected


def test_languages_of_many_scripts(spark):
    """Made-up words from the letters of ten scripts, some of them with many characters."""
    draw, scripts = random.Random(5), {"latin": (97, 26), "greek": (945, 25), "cyrillic": (1072, 32), "armenian": (1377, 38), "hebrew": (1488, 27),
                                       "arabic": (1569, 26), "hindi": (2325, 37), "thai": (3585, 46), "korean": (44032, 900), "han": (19968, 3000)}
    rows = []
    for name, (first, size) in scripts.items():
        words = ["".join(chr(first + int(size * draw.random() ** 3)) for _ in range(draw.randint(2, 7))) for _ in range(300)]
        rows += [(len(rows) + k, " ".join(draw.choices(words, k=40)), name) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id % 3 = 0"), learn_languages(docs.where("doc_id % 3 > 0"))).collect()
    assert len(found) == 100 and all(row.language.lang == row.lang for row in found)


def test_samples_come_from_whole_texts(spark):
    """Every text begins alike; only what follows tells the languages apart."""
    draw = random.Random(6)
    rows = [(k, "lorem ipsum " * 400 + made_up_text(draw, "ab"[k % 2] * 2, 3000), "ab"[k % 2] * 2) for k in range(20)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), characters=4000)
    phrases = model.count_phrases([made_up_text(draw, "aa"), made_up_text(draw, "bb")])
    assert phrases[0, 0] < phrases[0, 1] / 2 and phrases[1, 1] < phrases[1, 0] / 2


def test_rows(spark):
    draw = random.Random(2)
    rows = [(k, made_up_text(draw, "aa" if k % 2 else "bb"), "aa" if k % 2 else "bb", 1) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    odd = [(None, rows[1][1], None, 1), (61, None, "aa", 1), (62, " 12, 3!", "aa", 1), (63, "", None, 1), (64, rows[1][1] * 900, "bb", 1)]
    more = docs.union(spark.createDataFrame(odd, docs.schema))
    found = identify_languages(more, learn_languages(docs))
    assert found.columns == [*docs.columns, "language"]
    result = {row.doc_id: (row.language.lang, row.language.score) for row in found.collect()}
    assert all(result[k][0] == rows[k][2] and 0.5 <= result[k][1] <= 1 for k in range(60))
    assert result[None][0] == "aa" and result[64][0] == "aa"
    assert result[61] == result[62] == result[63] == ("und", 0.0)
    assert learn_languages(docs.limit(0)) is None
    assert {row.language.lang for row in identify_languages(docs, None).collect()} == {"und"}
