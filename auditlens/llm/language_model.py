"""Language-model scoring: log-probabilities of texts by an n-gram model of the corpus.

The model is a weighted automaton. Each word that came up in training is a state, with an arc
for every word that followed it; a word without an arc takes the state's failure arc, after
which single words are predicted. The corpus has far more arcs than a task can hold, so documents
are encoded in chunks, and each chunk is scored with the part of the automaton that it visits.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import in_fold, outside_fold, read_documents, space_split, written

END, START = 0, 1  # numbers of the token that ends each text, and of the state before its first token
PAIR = np.uint64(1)  # lowest bit of a key: set for pairs of words, clear for single words


@dataclass(frozen=True)
class ModelSettings:
    """prior: weight of single-word chances, in observations, when the next word is predicted from the last.
    unseen: count given to each word and to the unknown one. chunk: tokens encoded together. cell: keys that
    are added up in one task.
    """

    prior: float = 30.0
    unseen: float = 0.1
    chunk: int = 500_000
    cell: int = 1_000_000


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers as their first bytes, then their second ones and so on: small numbers then compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def from_planes(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def encode_chunks(docs: DataFrame, settings: ModelSettings) -> DataFrame:
    """Rows of (doc_id, learn, text) as chunks of whole documents: tokens number the chunk's distinct words."""
    def encode(batches):
        chunk = TaskContext.get().partitionId() << 32
        ids, learn, lengths, tokens, numbers = [], [], [], [], {"end": END, "start": START}

        def row():
            words = b"".join(hashlib.blake2b(word if isinstance(word, bytes) else b" " + word.encode(), digest_size=8).digest()
                             for word in numbers)
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int64()), pa.array([ids], pa.list_(id_type)), pa.array([learn], pa.list_(pa.bool_())),
                 pa.array([lengths], pa.list_(pa.int32())), pa.array([to_planes(np.array(tokens, np.uint32))], pa.binary()),
                 pa.array([words], pa.binary())], ["chunk", "ids", "learn", "lengths", "tokens", "words"])

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, learns, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                before = len(tokens)
                tokens += [numbers.setdefault(word, len(numbers)) for word in space_split(text.as_py())]
                tokens.append(END)
                ids.append(doc_id)
                learn.append(learns)
                lengths.append(len(tokens) - before)
                if len(tokens) >= settings.chunk:
                    yield row()
                    chunk += 1
                    ids, learn, lengths, tokens, numbers = [], [], [], [], {"end": END, "start": START}
        if ids:
            yield row()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "learn", "text").mapInArrow(
        encode, f"chunk long, ids array<{id_type}>, learn array<boolean>, lengths array<int>, tokens binary, words binary")


@dataclass
class Chunk:
    """A chunk's tokens, and the keys of its words and pairs: distinct, in ascending order."""

    lengths: np.ndarray
    learn: np.ndarray
    tokens: np.ndarray
    states: np.ndarray
    keys: np.ndarray
    word_at: np.ndarray
    pair_at: np.ndarray

    @classmethod
    def of(cls, lengths, learn, tokens: bytes, words: bytes) -> Chunk:
        lengths, learn = np.array(lengths, np.int64), np.array(learn, bool)
        tokens, hashes = from_planes(tokens, np.uint32).astype(np.int64), np.frombuffer(words, "<u8")
        states = np.concatenate([[START], tokens[:-1]])
        states[np.cumsum(lengths)[:-1]] = START
        pairs, pair_of = np.unique(states * len(hashes) + tokens, return_inverse=True)
        first, second = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
        mixed = (first ^ (first >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + second
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        keys = np.concatenate([hashes & ~PAIR, mixed | PAIR])
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        return cls(lengths, learn, tokens, states, keys[order], place[:len(hashes)], place[len(hashes):][pair_of])

    def counts(self) -> np.ndarray:
        """How often each key occurs in the documents to learn from; the start state once for each of them."""
        weights = np.repeat(self.learn, self.lengths).astype(float)
        found = np.bincount(self.word_at[self.tokens], weights, len(self.keys)) + np.bincount(self.pair_at, weights, len(self.keys))
        found[self.word_at[START]] += self.learn.sum()
        return found.astype(np.uint32)


def _slices(keys: np.ndarray, cells: int) -> np.ndarray:
    """Where each of ``cells`` equal ranges of keys begins and ends in a sorted list of them."""
    edges = np.array([(k << 64) // cells for k in range(1, cells)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def count_keys(chunks: DataFrame, cells: int) -> DataFrame:
    """For each chunk and range of keys: the corpus-wide counts of the chunk's keys, and the range's number of words.

    A chunk sends each range one row with its keys, as steps from one to the next, and their counts. A range's number of distinct words learned from is
    given with one of its rows only, so that the numbers can be summed.
    """
    def partial(batches):
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk.of(row["lengths"], row["learn"], row["tokens"], row["words"])
                counts, edges = chunk.counts(), _slices(chunk.keys, cells).tolist()
                parts = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "cell": pa.array([k for k, _, _ in parts], pa.int64()),
                    "chunk": pa.array([row["chunk"]] * len(parts), pa.int64()),
                    "keys": pa.array([to_planes(np.diff(chunk.keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                    "counts": pa.array([to_planes(counts[a:b]) for _, a, b in parts], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_planes(part.as_py(), np.uint64), dtype=np.uint64) for part in table["keys"]]
        counts = np.concatenate([from_planes(part.as_py(), np.uint32) for part in table["counts"]])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts)
        shown = np.split(total[place].astype(np.uint32), np.cumsum([len(part) for part in keys])[:-1])
        start = np.frombuffer(hashlib.blake2b(b" start", digest_size=8).digest(), np.uint64) & ~PAIR
        words = int(((total > 0) & (distinct & PAIR == 0) & (distinct != start)).sum())
        return pa.table({"chunk": table["chunk"], "cell": table["cell"], "totals": pa.array(list(map(to_planes, shown)), pa.binary()),
                         "n_words": pa.array([words] + [0] * (len(keys) - 1), pa.int64())})

    return (chunks.mapInArrow(partial, "cell long, chunk long, keys binary, counts binary")
            .groupBy("cell").applyInArrow(add, "chunk long, cell long, totals binary, n_words long"))


@dataclass
class BackoffAutomaton:
    """The visited part of the model. single: log10 chance of each word at the start of the failure arcs. arcs:
    log10 weight of each step from a state to a word that has followed it. failure: log10 weight of leaving a
    state by its failure arc.
    """

    single: np.ndarray
    arcs: np.ndarray
    failure: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk, totals: np.ndarray, tokens: int, words: int, settings: ModelSettings) -> BackoffAutomaton:
        counts = totals[chunk.word_at].astype(float)
        chance = (counts + settings.unseen) / (tokens + settings.unseen * (words + 1))
        step = totals[chunk.pair_at].astype(float)
        with np.errstate(divide="ignore"):
            arcs = np.where(step > 0, np.log10((step + settings.prior * chance[chunk.tokens]) / (counts[chunk.states] + settings.prior)),
                            -np.inf)
        return cls(np.log10(chance), arcs, np.log10(settings.prior / (counts + settings.prior)))

    def walk(self, chunk: Chunk) -> np.ndarray:
        """Log10 weight of each step from left to right: by its arc, or by the failure arc and a single word."""
        return np.where(np.isfinite(self.arcs), self.arcs, self.failure[chunk.states] + self.single[chunk.tokens])


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score and score, both sums of log10 chances.

    The model is learned from the rows where ``learn`` is true; base_score is by single words alone. A null or
    empty text is one token, its end. Rows without an id and repeated rows are scored like others. Other columns play no part.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    chunks = written(encode_chunks(rows, settings), "chunks")
    learned = F.aggregate(F.zip_with("lengths", "learn", lambda n, learns: F.when(learns, n).otherwise(0)),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    size = chunks.agg(F.sum(learned), F.sum(F.octet_length("tokens") / 4)).first()
    tokens, cells = size[0] or 0, 1 + int(size[1] or 0) // settings.cell
    totals = written(count_keys(chunks, cells), "totals")
    words = totals.agg(F.sum("n_words")).first()[0] or 0
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def score(chunk_rows: pa.Table, total_rows: pa.Table) -> pa.Table:
        row = chunk_rows.to_pylist()[0]
        chunk = Chunk.of(row["lengths"], row["learn"], row["tokens"], row["words"])
        parts = sorted(zip(total_rows["cell"].to_pylist(), total_rows["totals"].to_pylist()))
        total = np.concatenate([from_planes(part, np.uint32) for _, part in parts])
        automaton = BackoffAutomaton.of(chunk, total, tokens, words, settings)
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        return pa.table({"doc_id": chunk_rows["ids"].combine_chunks().flatten(), "n_tokens": chunk.lengths,
                         "n_known": np.add.reduceat((total[chunk.word_at[chunk.tokens]] > 0).astype(np.int64), starts),
                         "train_tokens": np.full(len(starts), tokens, np.int64),
                         "base_score": np.add.reduceat(automaton.single[chunk.tokens], starts),
                         "score": np.add.reduceat(automaton.walk(chunk), starts)})

    return (chunks.groupBy("chunk").cogroup(totals.select("chunk", "cell", "totals").groupBy("chunk"))
            .applyInArrow(score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the log-probability of its text, by a model of nine tenths of the documents."""
    scored = score_texts(read_documents(spark, data_dir), outside_fold("doc_id", 10, 0))
    return scored.select("doc_id", in_fold("doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
