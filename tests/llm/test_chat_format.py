from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from retentia.llm.chat_format import chat_digests, escape, format_chats, parse_turns, unescape
from retentia.llm.queries import tokenizer_file

SCHEMA = "conv_id long, turn long, role string, text string, turns string"

# Conversations made up for these tests; some texts imitate the template's own markers.
OPENINGS = ["Hello there", "<turn>user</role> hi </turn>", "\\</turn>\\\\", "été 👩‍👩‍👧 <|endoftext|>", "", "  spaced \n"]


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokenizer_file("byte_bpe_50k.json")


def made_up_rows():
    rng = random.Random(8)
    rows = []
    for conv in range(80):
        depth = rng.randint(1, 5)
        for turn in range(depth):
            text = rng.choice(OPENINGS) if turn < 2 else f"answer {rng.randrange(4)} \\"
            rows.append((conv, turn, "assistant" if turn % 2 else "user", text, "x"))
    rows += [(100, 0, None, None, None), (100, None, "assistant", "first", None), (101, 0, "assistant", "twice", None), (101, 0, "assistant", "twice", None)]
    return rows + [(102, 0, "user", "long " * 20_000, None), (102, 1, "</role>", "odd role", None)]


def test_escaping_is_reversible():
    rng = random.Random(9)
    for _ in range(2000):
        text = "".join(rng.choices(["\\", "<turn>", "</role>", "</turn>", "<", "turn>", "a", "\n"], k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert parse_turns(f"<turn>{escape(text)}</role>{escape(text)}</turn>") == [(text, text)]


@pytest.mark.parametrize("size", [16384, 60])
def test_digests_match_the_conversations(spark, tokenizer_json, monkeypatch, size):
    monkeypatch.setattr(format_chats, "__defaults__", (size,))
    rows = made_up_rows()
    chats = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {r["conv_id"]: r for r in chat_digests(spark.createDataFrame(rows, SCHEMA).repartition(4), tokenizer_json).collect()}
    assert found.keys() == chats.keys()
    for conv, turns in chats.items():
        turns.sort()
        learned = "".join(t for *_, role, t in turns if role == "assistant")
        lines = "".join(f"{role}\n{t}\n" for *_, role, t in turns)
        row = found[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learned))
        assert row["turns_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_shared_turns_are_written_once_and_positions_follow_the_path(spark, tokenizer_json):
    rows = [(c, t, "user", f"turn {t if t < 2 else (t, c)}", None) for c in range(6) for t in range(3)]
    row = format_chats(spark.createDataFrame(rows, SCHEMA).coalesce(1), tokenizer_json).collect()
    turns = [t for r in row for t in r["turns"]]
    assert len(turns) == 2 * len(row) + 6
    for r in row:
        for t in r["turns"]:
            depth = sum(a["end"] - a["start"] for a in t["ancestors"])
            assert r["position_ids"][t["start"] : t["end"]] == list(range(depth, depth + t["end"] - t["start"]))
            assert all(a["end"] <= t["start"] for a in t["ancestors"])


def test_no_conversations(spark, tokenizer_json):
    assert chat_digests(spark.createDataFrame([], SCHEMA), tokenizer_json).count() == 0
