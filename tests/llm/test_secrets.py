"""Secret scan: fixed patterns, exact decoding, and a tagger that learns from the patterns' matches.

All credentials here are made up for the tests.
"""

import base64
import itertools
import random
import string

import numpy as np

from auditlens.llm.secrets import (Scanner, file_features, find_secrets, fit_tagger, learn_tagger, pattern_spans, redact_secrets,
                                   training_windows, viterbi)

HEX = "0123456789abcdef"


def made_up_texts(n):
    draw = random.Random(3)
    texts = []
    for k in range(n):
        words = draw.choices("the of and it Card 2669109448945250 was lines, end.".split(), k=60)
        if k % 3 == 0:
            words[30:30] = ["token", "=", '"' + "".join(draw.choices(HEX, k=40)) + '"']
        texts.append(" ".join(words))
    return texts


def test_patterns():
    def kinds(text):
        return [(kind, text[a:b]) for a, b, kind in pattern_spans(text)]

    assert kinds('é PassWord = "hunter22" x') == [("assign", 'PassWord = "hunter22')]
    assert kinds("secret=token:abcdef") == []  # the first match takes "token" and is too short
    assert kinds("api_key: " + "a" * 30) == [("assign", "api_key: " + "a" * 30), ("hex", "a" * 30)]
    assert kinds("AKIA" + "X" * 15) == []
    assert kinds("xAKIA" + "7" * 16) == [("access", "AKIA" + "7" * 16)]
    assert kinds("ſecret=abcdefgh") == []  # only ASCII letters in either case


def test_digits_count_in_texts_of_any_length():
    for n in (50, 200_000):
        assert file_features("é 12 " * n, 2 * n).tolist() == [0, 1, 0, 1]
        assert file_features("é two " * n, 2 * n).tolist() == [0, 1, 0, 0]


def test_viterbi_equals_exhaustive_search():
    draw = np.random.default_rng(1)
    for _ in range(20):
        scores, transitions = draw.normal(size=(5, 3)), draw.normal(size=(3, 3))

        def total(tags):
            return sum(scores[range(5), tags]) + sum(transitions[a, b] for a, b in zip(tags, tags[1:]))

        assert total(viterbi(scores, transitions).tolist()) == max(total(t) for t in itertools.product(range(3), repeat=5))


def test_tagger_finds_unseen_secrets_and_equals_full_decoding():
    texts = made_up_texts(120)
    model = fit_tagger([w for text in texts[:90] for w in training_windows(text)])
    scanner = Scanner(model)
    for text in texts[90:]:
        expected = [text[a:b] for a, b, _ in pattern_spans(text)[:1]]
        found = [text[a:b] for a, b, _ in scanner.spans(text)]
        assert len(found) == len(expected)
        assert all(part in whole for part, whole in zip(expected, found))
        words = text.split()
        plain = np.array([[model.weights[0][model.numbers(model.names(w))].sum(0)] for w in words])[:, 0]
        before = np.array([model.weights[1][model.numbers(model.names(w))].sum(0) for w in words])
        after = np.array([model.weights[2][model.numbers(model.names(w))].sum(0) for w in words])
        plain[1:] += before[:-1]
        plain[:-1] += after[1:]
        whole = viterbi(plain + file_features(text, len(words)) @ model.whole, model.transitions)
        tags = scanner.tags(text, words)
        assert whole.tolist() == (tags.tolist() if tags is not None else [0] * len(words))


def test_tagger_finds_secrets_that_the_patterns_miss(spark):
    """Six kinds of made-up secrets in made-up sentences, none of which a fixed pattern matches; clean texts stay clean."""
    draw = random.Random(7)
    letters = string.ascii_letters + string.digits

    def url_text(n):
        return base64.urlsafe_b64encode(draw.randbytes(n)).decode().strip("=")

    kinds = {
        "issued token": lambda: "ghp_" + "".join(draw.choices(letters, k=36)),
        "signed token": lambda: f"eyJhbGciOiJIUzI1NiJ9.{url_text(40)}.{url_text(32)}",
        "base64 key": lambda: base64.b64encode(draw.randbytes(32)).decode(),
        "upper-case key": lambda: draw.randbytes(20).hex().upper(),
        "credential": lambda: "credential: " + "".join(draw.choices(letters, k=16)),
        "password": lambda: 'pwd = "' + "".join(draw.choices(letters + "!$", k=12)) + '"',
    }
    common = "the of and it was lines, end. Card 2669109448945250 from anna.b7@mail3.example.com at 10.20.30.40 on 2024-05-17 McDonald's".split()
    clean = [" ".join(draw.choices(common, k=draw.randint(3, 80))) for _ in range(400)]
    model = learn_tagger(spark.createDataFrame(enumerate(clean[:200]), "doc_id long, text string"))
    rows = []
    for k, text in enumerate(clean[200:]):
        rows.append((text, "clean", ""))
        kind = list(kinds)[k % len(kinds)]
        made_up = kinds[kind]()
        rows.append((f"{text} {made_up} {text}", kind, made_up.split()[-1]))
    found = find_secrets(spark.createDataFrame(rows, "text string, kind string, value string"), model).collect()
    hits = {kind: [] for kind in kinds}
    for row in found:
        marked = [row.text[s.start:s.end] for s in row.secrets]
        assert all(s.kind == "tagged" for s in row.secrets)
        if row.kind == "clean":
            assert not marked, marked
        else:
            hits[row.kind].append(any(row.value in part for part in marked))
    assert all(sum(own) >= 0.6 * len(own) for own in hits.values()), {kind: sum(own) / len(own) for kind, own in hits.items()}
    assert sum(map(sum, hits.values())) >= 0.85 * sum(map(len, hits.values()))


def test_short_texts_fill_a_window():
    words, tags, _ = training_windows("my token=abcdefgh end")[0]
    assert words[:4] == ["my", "token=abcdefgh", "end", "my"] and len(words) == 16 and tags[:4] == [0, 1, 0, 0]
    assert training_windows(" ") == []


def test_rows_and_redaction(spark):
    texts = [None, "", " ", "token=abcdefgh end", "a password: abcdef password: ghijkl", "clean", "clean"]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, kind string")
    found = redact_secrets(find_secrets(docs, learn_tagger(docs)))
    assert found.columns == ["doc_id", "text", "kind", "secrets"]
    assert {row.doc_id: row.text for row in found.collect()} == dict(enumerate(
        [None, "", " ", "[SECRET] end", "a [SECRET] [SECRET]", "clean", "clean"]))
    many = spark.createDataFrame(enumerate(made_up_texts(60)), "doc_id long, text string")
    assert learn_tagger(many) is not None
    assert find_secrets(many.limit(0), None).count() == 0
