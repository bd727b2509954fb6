"""Chat conversations as training sequences that store shared turns once.

Conversations that begin with the same turns share a path in a prefix tree.
Sorted by their turns, they arrive in depth-first order, so each task builds
its trees from a stream: a turn already on the current path is reused, any
other turn is written once.  A token's position counts along its own path, and
each turn lists the intervals of its ancestors, which with the turn itself are
all that its tokens may attend to.  A sequence ends at a number of tokens; a
tree that is larger goes on in the next one, which repeats the path it needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, ROLE_END, TURN_END = "<turn>", "</role>", "</turn>"
LEARNED_ROLE = "assistant"
SEQUENCE_TOKENS = 16384
SEQUENCE_CHATS = 4096

_CONTROL = re.compile(rf"\\|{TURN}|{ROLE_END}|{TURN_END}")
_ESCAPED = re.compile(rf"\\(\\|{TURN}|{ROLE_END}|{TURN_END})")
_MARKED = re.compile(rf"{TURN}((?:\\.|[^\\])*?){ROLE_END}((?:\\.|[^\\])*?){TURN_END}", re.S)

INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
SEQUENCES = pa.schema([
    ("sequence_id", pa.int64()),
    ("token_ids", pa.list_(pa.int32())),
    ("position_ids", pa.list_(pa.int32())),
    ("loss_mask", pa.list_(pa.int8())),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ancestors", pa.list_(INTERVAL))]))),
    ("chats", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())]))),
])


def escape(text: str) -> str:
    """``text`` with a backslash before each control string and backslash."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _MARKED.findall(formatted)]


def load_tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


class TreeSequence:
    """One sequence under construction."""

    def __init__(self):
        self.tokens, self.positions, self.mask, self.turns, self.chats = [], [], [], [], []
        self.size = 0
        self.path: list[tuple[tuple[str, str], int]] = []  # turns from the root to the last one, with their places

    def shared(self, turns: list) -> int:
        """How many first turns are already on the current path."""
        same = 0
        while same < min(len(turns), len(self.path)) and self.path[same][0] == turns[same]:
            same += 1
        return same

    def add(self, conv_id: int, turns: list, encoded: list) -> None:
        del self.path[len(turns) - len(encoded) :]
        for turn, parts in zip(turns[len(self.path) :], encoded):
            above = [(self.turns[at][0], self.turns[at][1]) for _, at in self.path]
            depth = sum(end - start for start, end in above)
            length = sum(len(ids) for ids, _ in parts)
            self.tokens += [ids for ids, _ in parts]
            self.mask += [np.full(len(ids), learned, np.int8) for ids, learned in parts]
            self.positions.append(np.arange(depth, depth + length, dtype=np.int32))
            self.path.append((turn, len(self.turns)))
            self.turns.append((self.size, self.size + length, above))
            self.size += length
        self.chats.append((conv_id, self.path[-1][1] if self.path else -1))

    def row(self, sequence_id: int) -> pa.RecordBatch:
        joined = [np.concatenate(x or [np.empty(0, np.int32)]) for x in (self.tokens, self.positions, self.mask)]
        turns = [{"start": s, "end": e, "ancestors": [{"start": a, "end": b} for a, b in above]} for s, e, above in self.turns]
        chats = [{"conv_id": c, "turn": t} for c, t in self.chats]
        values = [[sequence_id], *([x] for x in joined), [turns], [chats]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, SEQUENCES)], schema=SEQUENCES)


def format_chats(rows: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenised prefix trees of all conversations.

    Needs ``conv_id`` (long, not null), ``turn``, ``role`` and ``text``; other
    columns are ignored.  Rows are ordered by turn (null first), then role and
    text; a repeated row is a turn of its own; null role and text count as
    empty.  ``tokenizer_json`` is the content of a byte-level tokenizer file.
    Returns one row per sequence: sequence_id, token_ids, position_ids,
    loss_mask (1 on the text of assistant turns), turns (their interval and
    those of their ancestors) and chats (each conversation with its last
    turn).  A conversation longer than ``sequence_tokens`` has a sequence of
    its own.  An empty table gives an empty result.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.withColumn("place", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    chats = chats.repartitionByRange("place", "conv_id").sortWithinPartitions("place", "conv_id")
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_json)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)

        def ids(text: str) -> np.ndarray:
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

        marker = cache(ids)

        def encode(turn: tuple[str, str]) -> list[tuple[np.ndarray, int]]:
            role, text = turn
            return [(marker(TURN + escape(role) + ROLE_END), 0), (ids(escape(text)), int(role == LEARNED_ROLE)), (marker(TURN_END), 0)]

        current, number = TreeSequence(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for conv_id, listed in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                turns = [(t["role"], t["text"]) for t in listed.as_py()]
                same = current.shared(turns)
                encoded = [encode(t) for t in turns[same:]]
                added = sum(len(x) for parts in encoded for x, _ in parts)
                if current.chats and (current.size + added > sequence_tokens or len(current.chats) >= SEQUENCE_CHATS):
                    yield current.row(number)
                    current, number = TreeSequence(), number + 1
                    encoded = [encode(t) for t in turns[:same]] + encoded
                current.add(conv_id, turns, encoded)
        if current.chats:
            yield current.row(number)

    schema = (
        "sequence_id long, token_ids array<int>, position_ids array<int>, loss_mask array<tinyint>, "
        "turns array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>, "
        "chats array<struct<conv_id: long, turn: int>>"
    )
    return chats.select("conv_id", "turns").mapInArrow(per_task, schema)


def read_chats(sequences: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each conversation as the tokens of ``format_chats`` give it.

    A conversation is what its last turn attends to.  Returns conv_id,
    formatted, turns (role and text, unescaped) and learned (the text under the
    loss mask, unescaped).
    """
    shared = sequences.sparkSession.sparkContext.broadcast(tokenizer_json)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                tokens, mask = (batch.column(c)[i].values.to_numpy() for c in ("token_ids", "loss_mask"))
                spans = batch.column("turns")[i].as_py()

                @cache
                def texts(start: int, end: int) -> tuple[str, str]:
                    part = tokens[start:end]
                    learned = part[mask[start:end] == 1]
                    return tokenizer.decode(part, skip_special_tokens=False), tokenizer.decode(learned, skip_special_tokens=False)

                rows = []
                for chat in batch.column("chats")[i].as_py():
                    last = [] if chat["turn"] < 0 else [*spans[chat["turn"]]["ancestors"], spans[chat["turn"]]]
                    found = [texts(s["start"], s["end"]) for s in last]
                    formatted = "".join(whole for whole, _ in found)
                    turns = [{"role": r, "text": t} for r, t in parse_turns(formatted)]
                    rows.append({"conv_id": chat["conv_id"], "formatted": formatted, "turns": turns, "learned": unescape("".join(x for _, x in found))})
                turn = pa.struct([("role", pa.string()), ("text", pa.string())])
                kinds = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(turn)), ("learned", pa.string())])
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return sequences.mapInArrow(per_task, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learned string")


def chat_digests(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """Digests that show what training on the formatted conversations would see.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line feed), loss_chars and loss_sha256 (the text under the
    loss mask), formatted_chars.
    """
    chats = read_chats(format_chats(rows, tokenizer_json), tokenizer_json)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
