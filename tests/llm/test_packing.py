"""Packing: exact coverage of every document's ids, and cuts as cheap as an exhaustive search finds."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from auditlens.llm.packing import PackingSettings, pack, plan_cuts, tokenizer_definition

SCHEMA = "doc_id long, text string, sequence_id string"


def expected_ids(text):
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_hold_each_id_once(spark):
    texts = ["One sentence. And another one, it's short!\nNew line", None, "", "  ", "é ß ı İ x\x1cy <|endoftext|> 12'll",
             "<|ENDOFTEXT|> <|EndOfText|>. <|startoftext|>Word <|X <|endoftext|>",
             "word " * 5000, "no.stop" * 900, "same", "same"]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], SCHEMA)
    rows = pack(docs, tokenizer_definition(), PackingSettings(block=3000)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for k, text in enumerate(texts):
        ids, at = expected_ids(text), 0
        for row in sorted(pieces[k], key=lambda r: r.start):
            part = np.array(ids[at:at + row.length], dtype="<u4").tobytes()
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += row.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 2048


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), tokenizer_definition()).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_cuts_are_cheapest(seed):
    """Against all ways to cut a short stream whose documents leave no gaps."""
    settings = PackingSettings(window=32, sentence_cut=3, hard_cut=1000, sequence=1)
    random = np.random.default_rng(seed)
    places = np.cumsum(random.integers(2, 20, 10))
    is_doc = random.random(10) < 0.4
    is_doc[-1] = True

    def cost(ends):
        total, at = 0, 0
        for end in ends:
            size = end - at
            if size > 32:
                return None
            total += 1 + (0 if size & (size - 1) == 0 else 32 - size) + (0 if end in places[is_doc] else 3)
            at = end
        return total

    every = [cost([*c, places[-1]]) for n in range(10) for c in itertools.combinations(places[:-1].tolist(), n)]
    found = plan_cuts(places[is_doc], places[~is_doc], settings)
    assert cost(found.tolist()) == min(c for c in every if c is not None)


def test_ids_of_unusual_letters():
    """Words put together from remembered parts have the ids that the tokenizer gives the whole text."""
    from auditlens.llm.packing import WordTokenizer

    draw = np.random.default_rng(5)
    plain, known = Tokenizer.from_str(tokenizer_definition()), WordTokenizer(tokenizer_definition())
    ranges = [(32, 127), (32, 0x250), (0x250, 0x3000), (0x2E, 0x2F), (0x20, 0x21), (0x301, 0x302)]
    texts = ["".join(chr(draw.integers(*ranges[draw.integers(6)])) for _ in range(60)) for _ in range(3000)] + ["ज़. གྷ!"]
    for text, (ids, _) in zip(texts, known.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
