"""Language identification by cross-parsing entropy.

A text is parsed against sample text of each language: always the longest phrase that occurs
there, then one letter is skipped and the next phrase begins. The fewer phrases a text needs,
the closer it is to the language. Suffix automata of the samples yield the longest matches;
they are stored as tables, so that many stretches of text advance by one letter together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import in_fold, outside_fold, read_documents, text_function

UNKNOWN = "und"
STRETCH = 256  # letters of a text that are parsed in one go


def suffix_automaton(codes: np.ndarray, letters: int) -> np.ndarray:
    """Transitions of the automaton that accepts exactly the substrings of ``codes``.

    One row per state, one column per letter, 0 for no transition; state 0 is a sink, and 1 the start.
    """
    follow, link, length = [[0] * letters, [0] * letters], [0, 0], [0, 0]
    last = 1
    for code in codes.tolist():
        new = len(follow)
        follow.append([0] * letters)
        length.append(length[last] + 1)
        link.append(1)
        state = last
        while state and not follow[state][code]:
            follow[state][code] = new
            state = link[state]
        if state:
            known = follow[state][code]
            if length[known] == length[state] + 1:
                link[new] = known
            else:
                copy = len(follow)
                follow.append(follow[known][:])
                length.append(length[state] + 1)
                link.append(link[known])
                link[known] = link[new] = copy
                while state and follow[state][code] == known:
                    follow[state][code] = copy
                    state = link[state]
        last = new
    return np.array(follow, dtype=np.int32)


def parse_stretches(table: np.ndarray, letters: np.ndarray, lengths: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State after each stretch, and how many phrases ended in it.

    letters: one column per stretch, the longest first. state: where each stretch begins.
    """
    flat, width = table.ravel(), table.shape[1]
    state, phrases = state.copy(), np.zeros(len(lengths), np.int32)
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(len(letters)), "right")  # stretches that go on
    for letter, n in zip(letters, active.tolist()):
        if not n:
            break
        state[:n] = flat[state[:n] * width + letter[:n]]
        ended = state[:n] == 0
        phrases[:n] += ended
        state[:n] += ended  # back to the start
    return state, phrases


@dataclass
class LanguageModel:
    """alphabet: number of each code point, 0 for those that no sample has.

    columns, tables: per language, the column of each number (0 for a character that it lacks), and the transitions.
    """

    languages: list[str]
    alphabet: np.ndarray
    columns: list[np.ndarray]
    tables: list[np.ndarray]

    def codes(self, text: str) -> np.ndarray:
        """A text's letters as numbers: lower case, one space between words."""
        points = np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le", "replace"), "<u4")
        return self.alphabet[np.minimum(points, len(self.alphabet) - 1)]

    def count_phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases that each text needs in each language, by text and language.

        All stretches are parsed at once as if a phrase began with each. Those before which a phrase was still open are
        parsed again from there, until every stretch begins where the one before it ended.
        """
        parts = [self.codes(text) for text in texts]
        sizes = np.array([-(-len(part) // STRETCH) for part in parts])
        grid = np.zeros((int(sizes.sum()), STRETCH), self.alphabet.dtype)
        lengths = np.full(len(grid), STRETCH)
        lasts = np.cumsum(sizes) - 1
        for part, size, last in zip(parts, sizes.tolist(), lasts.tolist()):
            if size:
                grid[last + 1 - size:last + 1].ravel()[:len(part)] = part
                lengths[last] = len(part) - STRETCH * (size - 1)
        order = np.argsort(-lengths, kind="stable")
        place = np.argsort(order)
        letters, lengths = np.ascontiguousarray(grid[order].T), lengths[order]
        owner = np.repeat(np.arange(len(texts)), sizes)
        later = np.flatnonzero(np.diff(owner) == 0) + 1  # stretches that go on with a text
        filled = sizes > 0
        result = np.zeros((len(texts), len(self.tables)))
        for k, (columns, table) in enumerate(zip(self.columns, self.tables)):
            own = columns[letters]
            begin = np.ones(len(lengths), np.int32)
            end, phrases = parse_stretches(table, own, lengths, begin)
            while len(changed := np.sort(place[later[end[place[later - 1]] != begin[place[later]]]])):
                begin[changed] = end[place[order[changed] - 1]]
                end[changed], phrases[changed] = parse_stretches(table, own[:, changed], lengths[changed], begin[changed])
            result[:, k] = np.bincount(owner, phrases[place], len(texts))
            result[filled, k] += end[place[lasts[filled]]] != 1  # the phrase at the end of the text
        return result


def fit_languages(samples: dict[str, str], letters: int = 256) -> LanguageModel | None:
    """A model of sample text by language; in each, its ``letters`` - 1 most frequent characters are told apart."""
    if not samples:
        return None
    plain = {language: " ".join(text.lower().split()) for language, text in sorted(samples.items())}
    frequent = []
    for text in plain.values():
        values, counts = np.unique(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), return_counts=True)
        frequent.append(np.sort(values[np.argsort(-counts, kind="stable")[:letters - 1]]))
    known = np.unique(np.concatenate(frequent))
    alphabet = np.zeros(int(known.max(initial=0)) + 2, np.uint8 if len(known) < 256 else np.uint32)
    alphabet[known] = np.arange(1, len(known) + 1)
    model = LanguageModel(list(plain), alphabet, [], [])
    for text, own in zip(plain.values(), frequent):
        columns = np.zeros(len(known) + 1, np.int32)
        columns[alphabet[own]] = np.arange(1, len(own) + 1)
        table = suffix_automaton(columns[model.codes(text)], len(own) + 1)
        table[:, 0] = 0  # a character that the sample lacks ends a phrase
        model.columns.append(columns)
        model.tables.append(table)
    return model


def learn_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                    documents: int = 400, characters: int = 40_000) -> LanguageModel | None:
    """A model of the labelled rows of ``docs``.

    Each language's sample has at most ``characters`` letters, in stretches from anywhere in about ``documents`` texts. One pass
    counts the languages' rows, a second one takes all samples. Rows without a text, a language or an id aren't learned from.
    """
    known = docs.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (lang_col, id_col, text_col)))
    counts = {row[0]: row[1] for row in known.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    plan = F.create_map(*[F.lit(part) for language, n in counts.items() for part in (language, n)])
    rows_of_language = F.try_element_at(plan, F.col(lang_col))
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) * rows_of_language < (1 << 30) * documents
    length = F.ceil(4 * characters / F.least(rows_of_language, F.lit(documents))).cast("int")
    begin = F.pmod(F.xxhash64(F.lit("begin"), id_col), F.greatest(F.lit(1), F.length(text_col) - length + 1)).cast("int") + 1
    rows = (known.where(chosen | (rows_of_language <= documents))
            .select(F.col(lang_col).alias("language"), F.xxhash64(id_col).alias("place"), F.substring(text_col, begin, length).alias("part")))
    samples = {language: [] for language in counts}
    for language, _, part in sorted(map(tuple, rows.collect())):
        samples[language].append(part)
    joined = {language: " ".join(parts)[:characters] for language, parts in samples.items()}
    return fit_languages({language: text for language, text in joined.items() if text.strip()})


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", into: str = "language") -> DataFrame:
    """Add a column with the language of each whole text and how clear it is: lang, score (0 to 1).

    The score compares the phrases needed in the best and the second best language: 0.5 for a tie. A null text
    and one without letters are of language "und", with score 0; so are all texts if there is no model. Ties go to the
    first language by name. Rows and other columns stay as they are; a column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def per_text(texts):
            model = shared.value
            result = [{"lang": UNKNOWN, "score": 0.0} for _ in texts]
            lettered = [k for k, text in enumerate(texts) if model and text and any(map(str.isalpha, text))]
            for at in range(0, len(lettered), 128):
                rows = lettered[at:at + 128]
                phrases = model.count_phrases([texts[k] for k in rows])
                best = phrases.argmin(1)
                for k, lang, counts in zip(rows, best.tolist(), np.sort(phrases, 1).tolist()):
                    ratio = counts[0] / counts[1] if len(counts) > 1 and counts[1] else float(len(counts) > 1)
                    result[k] = {"lang": model.languages[lang], "score": 1 / (1 + ratio ** 4)}
            return result

        return per_text

    return docs.withColumn(into, text_function("struct<lang: string, score: double>", start)(F.col(text_col)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language of its text, learned from the labelled documents outside fold 1 of 3."""
    docs = read_documents(spark, data_dir)
    model = learn_languages(docs.where(outside_fold("doc_id", 3, 1)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
