"""Packing: lay tokenized documents end to end and cut the stream into training sequences.

The order of documents is kept. Cuts are chosen by dynamic programming over the stream's
document ends and sentence ends: the cost of a sequence is the padding it needs plus a
penalty for the document that its end truncates. A sequence may start at any cut less than
a window before its end, so the best start is the minimum of a sliding window, which a
monotone queue yields in constant time.
"""

from __future__ import annotations

import gc
import os
import zlib
from collections import defaultdict, deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditlens.llm.common import read_documents

PIECES = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")

LATIN_END = "\u0250"  # the first character after the Latin letters, each of which is a single code point


@dataclass(frozen=True)
class PackingSettings:
    """window: tokens of a sequence. Costs are in padding tokens: sentence_cut for ending a sequence
    between two sentences of a document, hard_cut inside a sentence, sequence for each sequence.
    block: tokens that are planned together; the last sequence of a block ends with it.
    """

    window: int = 2048
    sentence_cut: int = 8
    hard_cut: int = 32
    sequence: int = 2
    block: int = 1 << 20
    end_id: int = 1


class WordTokenizer:
    """Token ids of texts, by a tokenizer whose tokens never span white space.

    A text's ids are then those of its words put together, so each distinct word is encoded once. The
    tokenizer also ignores case and parts letters from punctuation: "Word." is made of "word" and ".".
    """

    def __init__(self, definition: str, remembered: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        # Lower-case Latin words need none of the tokenizer's preparing steps but the one from letters to bytes.
        self._latin = Tokenizer(self._tokenizer.model)
        self._latin.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[[k for token, k in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._remembered = remembered
        self._ids: dict[str, bytes] = {}
        self._start()
        self._ends_sentence = np.zeros(len(self._ends_word), bool)
        self._ends_sentence[[np.frombuffer(self._ids[stop], "<u4")[-1] for stop in (".", "!", "?", "!!")]] = True

    def _start(self) -> None:
        self._ids.clear()
        self._ids[""] = b""
        self._add([".", ",", "!", "?", "!!"])

    def _add(self, words: list[str]) -> None:
        is_latin = [word.isalpha() and word.islower() and (word.isascii() or max(word) < LATIN_END) for word in words]
        latin = [word for word, plain in zip(words, is_latin) if plain]
        others = [word for word, plain in zip(words, is_latin) if not plain]
        if latin:  # encoded as one list: each word ends with its one token that ends words
            code = self._latin.encode_batch_fast([latin], is_pretokenized=True, add_special_tokens=False)[0]
            ids = np.array(code.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            ids = ids.tobytes()
            self._ids.update((word, ids[start:end]) for word, start, end in zip(latin, [0, *ends], ends))
        for word, code in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._ids[word] = np.array(code.ids, dtype="<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        ids, stems, ends = self._ids, [], []
        for word in words:
            stem = end = ""
            if "<|" not in word and (word.isascii() or max(word) < LATIN_END):  # special tokens are told apart by case
                stem = word.lower()
                if stem[-1] in ".,!?" and stem[:-1].isalpha():
                    stem, end = stem[:-1], stem[-1]
            stems.append(stem or word)
            ends.append(end)
        self._add(list({stem for stem in stems if stem not in ids}))
        for word, stem, end in zip(words, stems, ends):
            ids[word] = ids[stem] + ids[end] if end else ids[stem]

    def encode(self, texts: list[str]) -> list[tuple[bytes, np.ndarray]]:
        """Per text: its ids as little-endian unsigned 32-bit numbers, and the token counts at sentence ends."""
        if len(self._ids) > self._remembered:
            self._start()
        result = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            parts = list(map(self._ids.get, words))
            if new := [k for k, part in enumerate(parts) if part is None]:
                self._learn({words[k] for k in new})
                for k in new:
                    parts[k] = self._ids[words[k]]
            ids = b"".join(parts)
            result.append((ids, np.flatnonzero(self._ends_sentence[np.frombuffer(ids, "<u4")]) + 1))
        return result


def plan_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings) -> np.ndarray:
    """Ends of the cheapest sequences that cover a stream of tokens in order.

    doc_ends and sentence_ends are positions in the stream; the last document ends the stream. A sequence
    whose length is a power of two needs no padding, any other is padded to the window. Where sentences
    leave long gaps, and in the last two windows, cuts inside a sentence are possible too.
    """
    window, total = settings.window, int(doc_ends[-1])
    step = max(1, window // 32)
    kind = np.zeros(total + 1, np.int8)  # of a cut at each place: none, inside a sentence, between sentences, between documents
    kind[max(0, total - 2 * window) + (total - max(0, total - 2 * window)) % step:total:step] = 1
    kind[sentence_ends] = 2
    kind[doc_ends] = 3
    soft = np.flatnonzero(kind > 1)
    for k in np.flatnonzero(np.diff(soft, prepend=0) > 2 * step).tolist():
        gap = kind[(soft[k - 1] if k else 0) + step:soft[k]:step]
        gap[gap == 0] = 1
    kind[0] = 3
    places = np.flatnonzero(kind)
    penalty = np.array([0, settings.hard_cut, settings.sentence_cut, 0])[kind[places]] + settings.sequence

    number = np.cumsum(kind > 0, dtype=np.int32) - 1
    full = defaultdict(list)  # by the end of a sequence, the starts from which it needs no padding
    for power in (1 << k for k in range(window.bit_length())):
        ends = np.flatnonzero(places >= power)
        starts = places[ends] - power
        fits = kind[starts] > 0
        for k, j in zip(ends[fits].tolist(), number[starts[fits]].tolist()):
            full[k].append(j)

    at, extra = places.tolist(), penalty.tolist()
    cost, origin = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0, 0)])  # (cost + place, place, number), costs rising: the first is the best start
    for k in range(1, len(at)):
        end = at[k]
        while queue[0][1] < end - window:
            queue.popleft()
        least, _, start = queue[0]
        least += window - end
        for j in full.get(k, ()):
            if cost[j] < least:
                least, start = cost[j], j
        cost[k] = least = least + extra[k]
        origin[k] = start
        value = least + end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, k))
    ends, k = [], len(at) - 1
    while k:
        ends.append(at[k])
        k = origin[k]
    return np.array(ends[::-1], dtype=np.int64)


def _pack_block(docs: list[tuple], first_sequence: int, settings: PackingSettings) -> tuple[dict, int]:
    """The pieces of a block of (id, ids, sentence ends), and the number of its sequences."""
    sizes = np.array([len(ids) // 4 for _, ids, _ in docs], dtype=np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    sentences = np.concatenate([at + start for (_, _, at), start in zip(docs, starts)])
    sequence_ends = plan_cuts(ends, sentences[sentences > 0], settings)
    piece_ends = np.union1d(ends, sequence_ends)
    piece_starts = np.concatenate([[0], piece_ends[:-1]])
    doc = np.searchsorted(ends, piece_starts, "right")
    sequence = np.searchsorted(sequence_ends, piece_starts, "right")
    start = piece_starts - starts[doc]
    length = piece_ends - piece_starts
    views = [memoryview(ids) for _, ids, _ in docs]
    crc = [zlib.crc32(views[d][4 * a:4 * (a + n)]) for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
    return {"doc_id": [docs[d][0] for d in doc.tolist()], "start": start, "length": length, "ids_crc32": crc,
            "doc_tokens": sizes[doc], "sequence_id": first_sequence + sequence,
            "offset": piece_starts - np.concatenate([[0], sequence_ends])[sequence]}, len(sequence_ends)


def pack(docs: DataFrame, tokenizer_json: str, settings: PackingSettings = PackingSettings(),
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids, and where it lies in a sequence.

    Rows are packed in the order in which their partition is read; none are shuffled, and a task holds one
    batch of texts and one block of tokens. An empty or null text consists of the end id alone. Repeated rows
    are packed as often as they occur, rows without an id too. Other columns play no part.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([settings.end_id], dtype="<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def pieces(batches):
        gc.disable()  # nothing here makes cycles, and looking for them would walk all remembered words
        try:
            yield from packed(batches, WordTokenizer(definition.value))
        finally:
            gc.enable()

    def packed(batches, tokenizer):
        sequences = TaskContext.get().partitionId() << 32
        block, tokens = [], 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(ids), 256):
                coded = tokenizer.encode([text or "" for text in texts[at:at + 256].to_pylist()])
                for doc_id, (code, sentences) in zip(ids[at:at + 256], coded):
                    block.append((doc_id, code + end, sentences))
                    tokens += len(code) // 4 + 1
                    if tokens >= settings.block:
                        table, n = _pack_block(block, sequences, settings)
                        yield pa.RecordBatch.from_pydict(table, schema=schema)
                        sequences, block, tokens = sequences + n, [], 0
        if block:
            yield pa.RecordBatch.from_pydict(_pack_block(block, sequences, settings)[0], schema=schema)

    ddl = PIECES.format(id=rows.schema["doc_id"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return rows.mapInArrow(pieces, ddl)


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text, from a folder that defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(read_documents(spark, data_dir), tokenizer_definition())
