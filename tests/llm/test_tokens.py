from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retentia.llm import packing, word_encoder
from retentia.llm.packing import pack_documents
from retentia.llm.queries import PACKING_TOKENIZER, PIECES, tokenizer_file
from retentia.llm.token_counts import LongestMatch, count_tokens, read_ranks

SCHEMA = "doc_id long, text string, length string, offset int"
ODD_TEXTS = [
    "Hello, World! It's the dog's... don't", "ÉCOLE naïve Straße İstanbul ΣΟΦΟΣ e\u0301 x\u00a0y", "1234 a1b2 ,,. . ..", "\t tabs\tand\r\nlines\n\n",
    "emoji 👩‍👩‍👧 <|endoftext|> <|startoftext|>x", "", "   ", "A" * 3000, "他们说 中文。 \u2003wide", "we'll I'VE they're' 'tis",
]


def texts():
    rng = random.Random(5)
    long = " ".join(rng.choices(["the", "Thing,", "erly", "é.", "x9"], k=6000))
    return [*ODD_TEXTS, long] + [" ".join(rng.choices(["of", "Pack", "shtion", "ch."], k=rng.randint(1, 400))) for _ in range(60)]


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokenizer_file(PACKING_TOKENIZER)


@pytest.mark.parametrize(("slice_bytes", "cached_words"), [(word_encoder.SLICE_BYTES, word_encoder.CACHED_WORDS), (100, 5)])
def test_word_encoder_gives_the_tokenizers_ids(tokenizer_json, monkeypatch, slice_bytes, cached_words):
    monkeypatch.setattr(word_encoder, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(word_encoder, "CACHED_WORDS", cached_words)
    encoder, plain = word_encoder.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for given in (texts(), [], texts()[::-1]):
        found = list(encoder.encode(pa.array(given, pa.string())))
        assert len(found) == len(given)
        for text, ids in zip(given, found):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:50]


def test_pieces_hold_every_token_once_with_little_padding(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_TOKENS", 5000)
    given = [(i, t, "x", 1) for i, t in enumerate(texts())] + [(900, None, None, None), (901, "same id", "", 0), (901, "same id", "", 0)]
    rows = pack_documents(spark.createDataFrame(given, SCHEMA).coalesce(1), tokenizer_json).collect()
    plain = Tokenizer.from_str(tokenizer_json)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text, *_ in given[:-2]:
        ids, at = plain.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["length"] > 0 and r["doc_tokens"] == len(ids)
            assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids[at : at + r["length"]]
            at += r["length"]
        assert at == len(ids)
    assert sum(r["length"] for r in pieces[901]) == 2 * pieces[901][0]["doc_tokens"]
    unfilled = 0
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= members[0]["sequence_size"] <= 2048
        unfilled += at < members[0]["sequence_size"]
    assert unfilled <= 1


def test_step_groups_train_on_equally_many_tokens(spark, tokenizer_json):
    given = [(i, t, "x", 1) for i, t in enumerate(texts())]
    rows = pack_documents(spark.createDataFrame(given, SCHEMA).coalesce(1), tokenizer_json, step_tokens=4096).collect()
    steps = Counter()
    for group, _, size in {(r["step_group"], r["sequence_id"], r["sequence_size"]) for r in rows}:
        steps[group] += size
    assert len(steps) == round(sum(steps.values()) / 4096) > 3
    assert max(steps.values()) - min(steps.values()) <= 2048


def test_packing_an_empty_table(spark, tokenizer_json):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_json).count() == 0


def greedy(word, pieces):
    at = found = 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in pieces), 0)
        if not size:
            return 1
        at, found = at + size, found + 1
    return found


def test_longest_match_equals_stepwise_greedy():
    rng = random.Random(6)
    for trial in range(60):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 25))} | ({b"a", b"b", b"c"} if trial % 2 else set())
        matcher = LongestMatch(sorted(pieces))
        for _ in range(100):
            word = bytes(rng.choices(b"abcd" if trial % 5 == 0 else b"abc", k=rng.randint(0, 14)))
            assert matcher.count(word) == greedy(word, pieces), (pieces, word)


def test_counts_of_odd_texts(spark):
    pieces = read_ranks(tokenizer_file(PIECES))
    given = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)] + [(99, None, None, None)]
    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(spark.createDataFrame(given, SCHEMA), pieces).collect()}
    known = set(pieces)
    for i, text, *_ in given:
        words = (text or "").encode().split()
        assert found[i] == (len(words), sum(greedy(b" " + w, known) for w in words))
    assert os.path.basename(PIECES) == PIECES
