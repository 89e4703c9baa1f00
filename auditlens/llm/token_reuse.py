"""Tokenizing with reuse of content-defined chunks.

A rolling hash of the text chooses where it is cut, so a passage that many documents share is cut alike in each of
them, wherever it stands. Equal chunks are encoded once; what the cuts broke is repaired by encoding the text around
each join again. Chunks that repeat most are encoded once for all tasks, the others once in each task.
"""

from __future__ import annotations

import gc
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditlens.llm.common import read_documents
from auditlens.llm.packing import WordTokenizer, tokenizer_definition

WINDOW = 16  # bytes that decide about a cut after them
SPACES = b" \t\n\v\f\r"
EVEN_SPACES = bytes(32 if byte in SPACES else byte for byte in range(256))


@dataclass(frozen=True)
class ReuseSettings:
    """bits: a chunk has about 2^bits bytes. gap: bytes without a cut before each one; runs of one letter aren't cut.

    shared: chunks sent to all tasks, each of at most ``longest`` bytes. remembered, words: bytes of chunks, and number of
    words, that a task keeps.
    """

    bits: int = 11
    gap: int = 64
    shared: int = 4000
    longest: int = 2048
    remembered: int = 32 << 20
    words: int = 500_000


def cut_places(data: np.ndarray, settings: ReuseSettings) -> np.ndarray:
    """Where to cut UTF-8 text: each place depends only on the bytes close before it, and never splits a character."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    rolling, factor, size = data.astype(np.uint32), 0x9E3779B1, 1
    while size < WINDOW:  # hashes of windows twice as long, from two neighbouring ones
        rolling = rolling[:-size] * np.uint32(factor) + rolling[size:]
        factor, size = factor * factor & 0xFFFFFFFF, 2 * size
    places = np.flatnonzero(rolling * np.uint32(0x85EBCA6B) >> np.uint32(32 - settings.bits) == 0) + WINDOW
    places = places[np.diff(places, prepend=-settings.gap) >= settings.gap]
    places = places[places < len(data)]
    for _ in range(3):
        inside = (data[np.minimum(places, len(data) - 1)] & 0xC0) == 0x80
        places = places + inside
    return places[places < len(data)]


def chunks(texts: list[str], settings: ReuseSettings) -> Iterator[list[bytes]]:
    """The chunks of each text."""
    for text in texts:
        data = text.encode()
        ends = [*cut_places(np.frombuffer(data, np.uint8), settings).tolist(), len(data)]
        yield [data[start:end] for start, end in zip([0, *ends], ends)]


@dataclass(slots=True)
class Encoded:
    """A chunk's ids in bytes, and the text before its first white space and after its last one, each with the bytes of its ids."""

    ids: bytes
    head: bytes
    head_ids: int
    tail: bytes
    tail_ids: int
    spaced: bool


class ChunkWords(WordTokenizer):
    """Ids of many short texts: the words that are new in any of them are learned in one call."""

    def ids(self, texts: list[bytes]) -> list[bytes]:
        if len(self._ids) > self._remembered:
            self._start()
        words = [text.decode().replace("\n", " ").split(" ") for text in texts]
        found = [list(map(self._ids.get, own)) for own in words]
        new = [(codes, k, own[k]) for own, codes in zip(words, found) if None in codes for k, code in enumerate(codes) if code is None]
        if new:
            self._learn({word for _, _, word in new})
            for codes, k, word in new:
                codes[k] = self._ids[word]
        return list(map(b"".join, found))


class ChunkEncoder:
    """Token ids of texts from those of their chunks, by a tokenizer whose tokens never span white space."""

    def __init__(self, definition: str, settings: ReuseSettings, shared: dict[bytes, Encoded] | None = None):
        self._words, self._settings = ChunkWords(definition, settings.words), settings
        self._shared, self._own, self._size = shared or {}, {}, 0

    def learn(self, new: list[bytes]) -> dict[bytes, Encoded]:
        """Encode chunks that aren't known yet."""
        self._size += sum(map(len, new))
        ends = [(chunk.translate(EVEN_SPACES).split(b" ", 1)[0], chunk.translate(EVEN_SPACES).rsplit(b" ", 1)[-1]) for chunk in new]
        coded = self._words.ids([*new, *(head for head, _ in ends), *(tail for _, tail in ends)])
        for chunk, (head, tail), ids, head_ids, tail_ids in zip(new, ends, coded, coded[len(new):], coded[2 * len(new):]):
            self._own[chunk] = Encoded(ids, head, len(head_ids), tail, len(tail_ids), len(head) < len(chunk))
        return self._own

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text: its ids as little-endian unsigned 32-bit numbers."""
        if self._size > self._settings.remembered:
            self._own, self._size = {}, 0
        cut = list(chunks(texts, self._settings))
        self.learn(list({chunk for parts in cut for chunk in parts if chunk not in self._shared and chunk not in self._own}))
        joined = [self._joined([self._shared.get(chunk) or self._own[chunk] for chunk in parts]) for parts in cut]
        repaired = iter(self._words.ids([text for pieces in joined for text, ids in pieces if ids is None]))
        return [b"".join([next(repaired) if ids is None else ids for _, ids in pieces]) for pieces in joined]

    def _joined(self, parts: list[Encoded]) -> list[tuple[bytes, memoryview | None]]:
        """Consecutive chunks as pieces: (nothing, settled ids), or (text, None) around a join, to be encoded again.

        That text grows until it ends at white space on both sides, from where on its ids and the chunks' agree.
        """
        pieces, broken = [], []  # broken: text since the last white space, whose ids aren't settled
        for part in parts:
            if not part.spaced:
                broken.append(part.head)
                continue
            start = 0  # if the join lies beside white space
            if any(broken):
                pieces.append((b"".join([*broken, part.head]), None))
                start = part.head_ids
            pieces.append((b"", memoryview(part.ids)[start:len(part.ids) - part.tail_ids]))
            broken = [part.tail]
        return [*pieces, (b"".join(broken), None)]


def repeated_chunks(texts: DataFrame, definition, settings: ReuseSettings) -> dict[bytes, Encoded]:
    """The chunks whose repeats hold most text, encoded. ``shared`` and ``longest`` bound what the driver and tasks hold."""
    def count(batches):
        seen, size = Counter(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for parts in chunks([text or "" for text in batch.column(0)[at:at + 256].to_pylist()], settings):
                    seen.update(part for part in parts if settings.gap <= len(part) <= settings.longest)
                    size += sum(map(len, parts))
            if size > settings.remembered:
                yield repeats(seen)
                seen, size = Counter(), 0
        yield repeats(seen)

    def repeats(seen: Counter) -> pa.RecordBatch:
        found = {chunk: n for chunk, n in seen.items() if n > 1}
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["chunk", "n"])

    def encode(batches):
        for batch in batches:
            known = ChunkEncoder(definition.value, settings).learn(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pylist([{"chunk": chunk, "ids": code.ids, "head": code.head, "head_ids": code.head_ids, "tail": code.tail,
                                               "tail_ids": code.tail_ids, "spaced": code.spaced} for chunk, code in known.items()], schema=schema)

    most = (texts.mapInArrow(count, "chunk binary, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
            .orderBy(F.desc(F.col("n") * F.length("chunk")), "chunk").limit(settings.shared).select("chunk"))
    ddl = "chunk binary, ids binary, head binary, head_ids int, tail binary, tail_ids int, spaced boolean"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    spread = most.repartition(texts.sparkSession.sparkContext.defaultParallelism)
    return {bytes(chunk): Encoded(bytes(ids), bytes(head), head_ids, bytes(tail), tail_ids, spaced)
            for chunk, ids, head, head_ids, tail, tail_ids, spaced in spread.mapInArrow(encode, ddl).collect()}


def decoder(tokenizer_json: str):
    """A function from ids (little-endian unsigned 32-bit numbers) to the text they stand for, special tokens included."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
    tokens = np.array([tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())], object)
    return lambda ids: " ".join(tokens[np.frombuffer(ids, "<u4")])  # without a decoder, tokens are put side by side


def encode_texts(docs: DataFrame, tokenizer_json: str, settings: ReuseSettings = ReuseSettings(), id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for each row: the ids of its whole text as little-endian unsigned 32-bit numbers, and their text.

    A null or empty text has none. Repeated rows and rows without an id are encoded as often as they occur; other columns
    play no part. Rows stay where they are read. A task holds one batch of texts and a bounded number of chunks and words.
    """
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(tokenizer_json)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = context.broadcast(repeated_chunks(rows.select("text"), definition, settings))

    def encode(batches):
        gc.disable()  # nothing here makes cycles, and looking for them would walk all remembered chunks
        try:
            encoder, decode = ChunkEncoder(definition.value, settings, shared.value), decoder(definition.value)
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(map(decode, ids), pa.string())],
                                                     ["doc_id", "ids", "decoded"])
        finally:
            gc.enable()

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of the text decoded from them."""
    coded = encode_texts(read_documents(spark, data_dir), tokenizer_definition())
    return coded.select("doc_id", F.expr("CAST(length(ids) / 4 AS LONG)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
