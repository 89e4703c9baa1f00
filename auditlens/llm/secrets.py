"""Secret scan: fixed patterns for known kinds of credentials, and a tagger for those they miss.

The tagger is a linear-chain conditional random field over the words of a text, with the tags
outside, begin and inside of a secret. A word's scores come from its own shape, the two
neighbouring words and features of the whole text; the best tag sequence is found by the
Viterbi algorithm. It learns from the texts around the matches of the fixed patterns, and from made-up secrets
and harmless look-alikes that are planted in windows of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from random import Random
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens.llm.common import bounded_sample, read_documents, text_function
from auditlens.llm.planted_secrets import look_alike, secret

KINDS = ("assign", "access", "hex", "tagged")
# A credential assigned to a telling name; an access key id; a long hexadecimal string.
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_WORD = re.compile(r"[0-9a-f]+\Z|[0-9A-F]+\Z")
RUNS = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")  # of letters in one case, or of digits
NUMBER = re.compile(r"[0-9][0-9.,:/+-]*\Z")
LINK = re.compile(r"[a-z]+://|www\.|[~.]?/\w+/")
MAIL = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]+\Z")
NOT_DIGITS = bytes(b for b in range(256) if chr(b) not in "0123456789")
HEX_AS_H = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

OUTSIDE, BEGIN, INSIDE = range(3)
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) in code points of all matches of the fixed patterns."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"h" * 24 in text.encode().translate(HEX_AS_H):
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# --- the tagger -----------------------------------------------------------------------------------------------

def shape(word: str) -> tuple[str, ...]:
    """Features of a word's form."""
    core = word.strip(punctuation)
    if not core:
        kind = "none"
    elif core.isalpha():
        kind = "letters"
    elif core.isalnum():
        kind = "digits" if core.isdigit() else "hex" if HEX_WORD.match(core) else "mixed"
    else:
        kind = "number" if NUMBER.match(core) else "mail" if MAIL.match(core) else "link" if LINK.match(word) else "symbols"
    even = kind in ("none", "digits", "number") or kind == "letters" and (core.islower() or core[1:].islower() or core.isupper())
    runs = 0 if even else min(6, len(RUNS.findall(core)) // 2)
    size = min(6, len(core) // 6)
    return ("any", f"kind {kind}", f"size {size}", f"runs {runs}", f"{kind} {size}", f"{kind} runs {runs}",
            "quoted" if word[0] in "\"'" else "bare",
            "upper" if core.isupper() else "ascii" if core.isascii() else "wide",
            "assigns" if word[-1] in "=:" or "=" in word[:-1] else "plain")


def plain_word(word: str) -> str:
    """A word in lower case without signs around it, but with one mark for a colon or equals sign at its end."""
    plain = word.lower().strip(punctuation)
    return f"{plain}:" if plain and word[-1] in ":=" else plain or word


def file_features(text: str, n_words: int) -> np.ndarray:
    """Features of a whole text: short, one line, many assignments, many digits."""
    digits = len(text.encode().translate(None, NOT_DIGITS))
    return np.array([n_words < 30, "\n" not in text, text.count("=") * 50 > n_words, digits * 20 > len(text)], float)


@dataclass
class Tagger:
    """features: number of each word feature; vocabulary: words that are features themselves.

    weights: of each feature in the word itself, the one before and the one after, by tag; transitions: by tag
    and next tag; whole: of the features of the text, by tag.
    """

    features: dict[str, int]
    vocabulary: frozenset[str]
    weights: np.ndarray
    transitions: np.ndarray
    whole: np.ndarray

    def names(self, word: str) -> tuple[str, ...]:
        """A word's features: its form and, for a word of the vocabulary, itself."""
        plain = plain_word(word)
        return (*shape(word), f"word {plain}") if plain in self.vocabulary else shape(word)

    def numbers(self, names: tuple[str, ...]) -> list[int]:
        return [self.features[name] for name in names if name in self.features]


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fit_tagger(windows: list[tuple[list[str], list[int], list[float]]], steps: int = 100, rate: float = 0.1,
               decay: float = 3e-3) -> Tagger | None:
    """Weights that maximise the conditional likelihood of the tags of equally long windows of words.

    Without a window that holds a secret there is nothing to learn, and the result is None.
    """
    windows = sorted(windows)
    if not any(any(tags) for _, tags, _ in windows):
        return None
    near = Counter(plain_word(w) for words, tags, _ in windows for w, tag in zip(words, tags) if not tag or len(w) < 16
                   for _ in range(bool(any(tags))))
    vocabulary = frozenset(w for w, n in near.most_common(200) if n >= 3)
    names = sorted({s for words, _, _ in windows for w in words for s in shape(w)}) + [f"word {w}" for w in sorted(vocabulary)]
    model = Tagger({name: k for k, name in enumerate(names)}, vocabulary, np.zeros((3, len(names), 3)),
                   np.zeros((3, 3)), np.zeros((4, 3)))

    distinct = sorted({w for words, _, _ in windows for w in words})
    row = {w: k for k, w in enumerate(distinct)}
    has = np.zeros((len(distinct) + 1, len(names)))  # the last row stands for no neighbour
    for word, k in row.items():
        has[k, model.numbers(model.names(word))] = 1
    ids = np.array([[row[w] for w in words] for words, _, _ in windows])
    tags = np.array([tags for _, tags, _ in windows])
    whole = np.array([features for _, _, features in windows])
    n, length = ids.shape
    edge = np.full((n, 1), len(distinct))
    places = [ids, np.hstack([edge, ids[:, :-1]]), np.hstack([ids[:, 1:], edge])]
    # Each window counts twice, once without words as features: forms must be telling enough on their own.
    forms = has * np.array([not name.startswith("word ") for name in names])
    places = [np.vstack([place, place + len(has)]) for place in places]
    has, tags, whole, n = np.vstack([has, forms]), np.vstack([tags, tags]), np.vstack([whole, whole]), 2 * n
    truth = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])

    parameters = [model.weights, model.transitions, model.whole]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, steps + 1):
        scores = sum((has @ model.weights[k])[places[k]] for k in range(3)) + (whole @ model.whole)[:, None]
        ahead, back = np.zeros((n, length, 3)), np.zeros((n, length, 3))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + log_sum(ahead[:, t - 1, :, None] + model.transitions, 1)
        for t in range(length - 2, -1, -1):
            back[:, t] = log_sum(model.transitions + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + back - total[:, None, None])
        both = np.exp(ahead[:, :-1, :, None] + model.transitions + (scores + back)[:, 1:, None] - total[:, None, None, None])
        wrong = truth - chance
        by_word = [np.stack([np.bincount(place.ravel(), wrong[..., tag].ravel(), len(has)) for tag in range(3)], 1)
                   for place in places]
        slopes = [np.stack([has.T @ part for part in by_word]), pairs - both.sum((0, 1)), whole.T @ wrong.sum(1)]
        for p, slope, (mean, square) in zip(parameters, slopes, moments):
            slope = slope / n - decay * p
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            p += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The tag sequence with the largest sum of scores and transitions."""
    best, origin = scores[0], np.zeros(scores.shape, int)
    for t in range(1, len(scores)):
        options = best[:, None] + transitions
        origin[t] = options.argmax(0)
        best = options.max(0) + scores[t]
    tags = [int(best.argmax())]
    for t in range(len(scores) - 1, 0, -1):
        tags.append(int(origin[t][tags[-1]]))
    return np.array(tags[::-1])


class Scanner:
    """Tags texts with a fitted model; remembers the scores of words."""

    def __init__(self, model: Tagger, remembered: int = 400_000):
        self._model, self._remembered = model, remembered
        self._clear()
        # By how much the transitions on its two sides can at most favour another tag of a word over outside.
        steps = model.transitions
        self._margin = (np.maximum(0, (steps - steps[:, [OUTSIDE]]).max(0)) + np.maximum(0, (steps - steps[OUTSIDE]).max(1)))[1:]

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._forms: dict[tuple[str, ...], int] = {}
        self._scores = np.zeros((0, 9))

    def _learn(self, words: list[str]) -> None:
        """Remember each word's row of scores, which words of the same features share."""
        known = len(self._forms)
        for word in words:
            self._rows[word] = self._forms.setdefault(self._model.names(word), len(self._forms))
        if new := list(self._forms)[known:]:
            scores = [self._model.weights[:, self._model.numbers(names)].sum(1).ravel() for names in new]
            self._scores = np.vstack([self._scores, *scores])

    def tags(self, text: str, words: list[str]) -> np.ndarray | None:
        """The best tags of a text's words; None if all are outside."""
        if len(self._rows) > self._remembered:
            self._clear()
        self._learn(list({w for w in words if w not in self._rows}))
        own = self._scores[np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))]
        scores = own[:, :3] + file_features(text, len(words)) @ self._model.whole
        scores[1:] += own[:-1, 3:6]
        scores[:-1] += own[1:, 6:]
        unclear = scores[:, OUTSIDE] <= (scores[:, 1:] + self._margin).max(1)
        if not unclear.any():
            return None
        # Clear words cut the text into parts that can be decoded apart from each other.
        tags = np.zeros(len(words), int)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], unclear, [False]]).astype(int)))
        for start, end in edges.reshape(-1, 2).tolist():
            start, end = max(0, start - 1), min(len(words), end + 1)
            tags[start:end] = viterbi(scores[start:end], self._model.transitions)
        return tags if tags.any() else None

    def spans(self, text: str) -> list[Span]:
        """Stretches of words tagged as a secret, in code points."""
        words = text.split()
        if not words or (tags := self.tags(text, words)) is None:
            return []
        found = []
        for tag, match in zip(tags.tolist(), re.finditer(r"\S+", text)):
            if tag == INSIDE and found and found[-1][2]:
                found[-1][1] = match.end()
            elif tag:
                found.append([*match.span(), True])
            elif found:
                found[-1][2] = False
        return [(start, end, "tagged") for start, end, _ in found]


def training_windows(text: str, length: int = 16) -> list[tuple[list[str], list[int], list[float]]]:
    """Windows of words with tags: one around each match of the fixed patterns, one around the longest other word with a digit or
    sign inside, and one from anywhere. A text shorter than a window is repeated until it fills one."""
    words = len(text.split())
    if not words:
        return []
    features = file_features(text, words).tolist()
    if words < length:
        text = " ".join([text] * -(-length // words))
    places = [m.span() for m in re.finditer(r"\S+", text)]
    tags = [OUTSIDE] * len(places)
    middles = []
    for start, end, _ in pattern_spans(text):
        inside = [k for k, (a, b) in enumerate(places) if a < end and b > start]
        if not tags[inside[0]]:
            middles.append(inside[0])
            for k in inside:
                tags[k] = BEGIN if k == inside[0] else INSIDE
    odd = [(b - a, k) for k, (a, b) in enumerate(places) if not tags[k] and not text[a:b].strip(punctuation).isalpha()]
    middles += [max(odd)[1]] if odd else []
    starts = {min(max(0, m - 3 - m % 7), len(places) - length) for m in middles} | {len(text) % (len(places) - length + 1)}
    return [([text[a:b] for a, b in places[k:k + length]], tags[k:k + length], features) for k in sorted(starts)]


def planted_windows(windows: list[tuple[list[str], list[int], list[float]]], seed: int = 1) -> list[tuple[list[str], list[int], list[float]]]:
    """Each window without a secret, once with a made-up secret and once with a look-alike in place of some words."""
    draw, result = Random(seed), []
    for words, tags, features in windows:
        if any(tags):
            continue
        for make, marks in ((secret, (BEGIN, INSIDE)), (look_alike, (OUTSIDE, OUTSIDE))):
            new = make(draw)
            at = draw.randint(0, len(words) - len(new))
            mark = [marks[0], *[marks[1]] * (len(new) - 1)]
            result.append(([*words[:at], *new, *words[at + len(new):]], [*tags[:at], *mark, *tags[at + len(new):]], features))
    return result


def learn_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000,
                 windows: int = 1000) -> Tagger | None:
    """A tagger fitted to at most ``windows`` windows from about ``sample`` documents, up to half of them with matches of the fixed
    patterns, and to the others once more with planted words."""
    def cut(batches):
        for batch in batches:
            rows = [w for text in batch.column(0) for w in training_windows(text.as_py() or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(c) for c in column], kind) for column, kind in
                 zip(list(zip(*rows)) or [[]] * 3, (pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.float64())))],
                ["words", "tags", "features"])

    order = Window.partitionBy(F.array_max("tags") > 0).orderBy(F.xxhash64("words"), "words")
    found = (bounded_sample(docs.select(id_col, text_col), sample, id_col).select(text_col)
             .mapInArrow(cut, "words array<string>, tags array<int>, features array<double>")
             .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= windows // 2))
    rows = sorted((row.words, row.tags, row.features) for row in found.collect())
    return fit_tagger(rows + planted_windows(rows))


def find_secrets(docs: DataFrame, model: Tagger | None, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """Add a column with the secrets of each text: an array of (start, end, kind), sorted, ends exclusive.

    Kinds: assign, access and hex for the fixed patterns, whose matches may overlap; tagged for what the tagger
    finds beside them. Without a model only the patterns count. A null text has no secrets. Rows and other
    columns stay as they are; a column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        scanner = Scanner(shared.value) if shared.value else None

        def per_text(texts):
            result = []
            for text in texts:
                fixed = pattern_spans(text or "")
                more = [s for s in (scanner.spans(text or "") if scanner else [])
                        if not any(s[0] < end and start < s[1] for start, end, _ in fixed)]
                result.append([{"start": a, "end": b, "kind": kind} for a, b, kind in
                               sorted(fixed + more, key=lambda s: (s[0], KINDS.index(s[2])))])
            return result

        return per_text

    return docs.withColumn(into, text_function("array<struct<start: int, end: int, kind: string>>", start)(F.col(text_col)))


def redact_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets", mark: str = "[SECRET]") -> DataFrame:
    """Replace the spans of each text by a mark; overlapping spans become one."""
    pieces = F.expr(f"""aggregate({spans_col}, struct('' AS done, 0 AS upto),
        (s, x) -> struct(
            CASE WHEN x.start >= s.upto THEN concat(s.done, substring({text_col}, s.upto + 1, x.start - s.upto), '{mark}')
                 ELSE s.done END AS done,
            greatest(s.upto, x.end) AS upto),
        s -> concat(s.done, substring({text_col}, s.upto + 1)))""")
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, pieces).otherwise(F.col(text_col)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets the fixed patterns find, and where all secrets lie."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, learn_tagger(docs))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind != "tagged")
    return (found.select("doc_id", "secrets", base.alias("base"))
            .select("doc_id", *map(count, KINDS[:3]), F.sha2(listed("base"), 256).alias("base_sha256"), listed("secrets").alias("spans")))
