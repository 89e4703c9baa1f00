import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from auditlens.llm.packing import tokenizer_definition
from auditlens.llm.token_reuse import ChunkEncoder, ReuseSettings, chunks, encode_texts, tokenized_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_definition())


def plain_ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


# Made-up texts: pieces that a cut must not tear apart for good, among them marks that join the letter before.
PIECES = ["a", "the", "ing ", "Word", " ", "\n", "\t", "é", "́", "Σ", "漢字", "<|endoftext|>", "<|END", "'ll", "12", "?!", " ", "\xa0", "İ"]


@pytest.mark.parametrize("settings", [ReuseSettings(bits=4, gap=2), ReuseSettings(bits=6, gap=8, remembered=1000), ReuseSettings()])
def test_ids_equal_those_of_whole_texts(tokenizer, settings):
    draw = random.Random(7)
    texts = ["".join(draw.choices(PIECES, k=draw.choice([0, 1, 9, 80, 900]))) for _ in range(60)] + ["x" * 20000, " " * 3000, "ab" * 9000]
    encoder = ChunkEncoder(tokenizer_definition(), settings)
    for at in range(0, len(texts), 20):
        assert encoder.encode(texts[at:at + 20]) == [plain_ids(tokenizer, text) for text in texts[at:at + 20]]


def test_shared_passages_are_cut_alike():
    draw = random.Random(8)
    passage = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(1000))
    first, second = chunks([passage, "Another start. " + passage], ReuseSettings(bits=9))
    assert b"".join(first).decode() == passage
    assert len(set(first) & set(second)) >= len(first) - 1 > 5


def test_odd_rows(spark, tokenizer):
    repeated = "The same notice stands in many documents, word by word, and again. " * 40
    rows = [(1, repeated, "a"), (1, repeated, "b"), (2, None, None), (3, "", None), (None, "No id.", None), (4, "start " + repeated, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sorted(((row.doc_id or 0), bytes(row.ids)) for row in encode_texts(table, tokenizer_definition(), ReuseSettings(bits=5)).collect())
    assert found == sorted(((doc_id or 0), plain_ids(tokenizer, text)) for doc_id, text, _ in rows)
    assert encode_texts(table.limit(0), tokenizer_definition()).count() == 0


def test_digests(spark, small_dir, tokenizer):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = tokenized_documents(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, n_tokens, ids, decoded in rows:
        code = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert n_tokens == len(code) and ids == hashlib.sha256(np.array(code, "<u4").tobytes()).hexdigest()
        assert decoded == hashlib.sha256(tokenizer.decode(code, skip_special_tokens=False).encode()).hexdigest()
