"""Score texts with a word n-gram model that grows with the corpus.

The model is a weighted automaton.  Its states are the words seen in training
(and the root); a state's arcs are the word pairs seen, and its failure arc
leads to the root with the weight that smoothing leaves for unseen pairs:

    p(v | u) = (c(u v) + m p(v)) / (c(u) + m),    p(v) = (c(v) + 1/2) / (N + (V + 1) / 2)

so a pair without an arc costs m / (c(u) + m) on the failure arc and p(v) at
the root.

No task holds the model.  Documents are dealt into blocks; a block sends the
distinct n-grams of its texts with their training counts, sorted and packed,
to the tasks that own their key ranges; a range in which it has none gets no
message, so there are never more messages than n-grams.  An owner adds the
counts up and answers each block with totals in the order of its request, so
the answer needs no keys.  With it the block builds the part of the automaton
that its own texts can reach, and reads them from left to right, from state to
state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
PRIOR = 2.0
LANE_TOKENS = 1024
#: Stands for the end of a text; no word contains white space.
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))
SINGLE = np.uint64(1)


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and the tokens of each text."""
    parts, lengths = [], []
    for text in texts:
        words = (text.as_py() or b"").lower().split()
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        parts.append(np.array([END]))
        lengths.append(len(words) + 1)
    return np.concatenate(parts or [np.empty(0, np.uint64)]), np.array(lengths, np.int64)


def ngram_keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each token and of each token with the one before it (an end before the first).

    The lowest bit tells single words from pairs.
    """
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    pairs = before * np.uint64(0x9E3779B97F4A7C15)
    pairs ^= pairs >> np.uint64(29)
    pairs = (pairs + tokens) * np.uint64(0xBF58476D1CE4E5B9)
    pairs ^= pairs >> np.uint64(32)
    return tokens | SINGLE, pairs & ~SINGLE


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as gaps of six bytes, or of eight where one is larger."""
    gaps = np.diff(keys)
    width = 6 if gaps.max(initial=0) < 1 << 48 else 8
    return bytes([width]) + keys[:1].tobytes() + gaps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    if len(data) == 1:
        return np.empty(0, np.uint64)
    width = data[0]
    head, rest = np.frombuffer(data[1:9], np.uint64), np.frombuffer(data, np.uint8, offset=9).reshape(-1, width)
    gaps = np.zeros((len(rest), 8), np.uint8)
    gaps[:, :width] = rest
    return np.cumsum(np.concatenate([head, gaps.view(np.uint64).ravel()]), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """One byte for each count, and eight more for each of 255 or over."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def unpack_counts(data: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[size:], np.int64)
    return counts


def cut_ranges(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the equal key ranges hold any of the sorted keys, and where each begins, with the end."""
    half = np.uint64(32)
    parts, starts = np.unique((keys >> half) * np.uint64(ranges) >> half, return_index=True)
    return parts.astype(np.int64), np.append(starts, len(keys))


def training_totals(learned: DataFrame) -> tuple[int, int]:
    """All tokens of the training texts, and the distinct ones."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.unique(read_words(batch.column("text"))[0] | SINGLE, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], names=["word", "n"])

    words = learned.select("text").mapInArrow(per_task, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = words.agg(F.sum("n"), F.count("*")).first()
    return found[0] or 0, found[1]


class Automaton:
    """The part of the model that a block's texts can reach.

    States are the root, 0, and one for each word seen in training.  An arc reads a
    word that was seen after its state; a failure arc costs its weight and leaves the
    word to the root, which reads any.  Either way the next state is the word's.
    """

    def __init__(self, tokens: np.ndarray, seen: np.ndarray, pairs: np.ndarray, root: np.ndarray, prior: float):
        """``tokens`` number the block's words from 0; the first is an end, ``seen`` and ``root`` are by number, ``pairs`` by place."""
        self.kinds, self.root = len(seen), np.log10(root)
        self.next = np.where(seen > 0, np.arange(1, self.kinds + 1), 0)
        left = np.concatenate([[0], seen]) + prior
        self.failure = np.log10(prior / left)
        states = self.next[tokens[:-1]]
        arcs = states * self.kinds + tokens[1:]
        # The arc past the last one is never taken.
        self.arcs, first = np.unique(np.append(arcs[pairs > 0], (self.kinds + 1) * self.kinds), return_index=True)
        at = np.flatnonzero(pairs > 0)[first[:-1]]
        self.weights = np.append(np.log10((pairs[at] + prior * root[tokens[1:][at]]) / left[states[at]]), 0.0)

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """The cost of reading each token but the first, from left to right.

        The text is cut into lanes that are read in step, however long one text is.
        A lane starts in the state that the token before it leads to.
        """
        lanes = -(-(len(tokens) - 1) // LANE_TOKENS)
        grid = np.zeros(lanes * LANE_TOKENS, np.int64)
        grid[: len(tokens) - 1] = tokens[1:]
        grid = grid.reshape(lanes, LANE_TOKENS).T.copy()
        state, costs = self.next[tokens[:-1:LANE_TOKENS]], np.empty(grid.shape)
        for word, cost in zip(grid, costs):
            arc = np.searchsorted(self.arcs, state * self.kinds + word)
            there = self.arcs[arc] == state * self.kinds + word
            cost[:] = np.where(there, self.weights[arc], self.failure[state] + self.root[word])
            state = self.next[word]
        return costs.T.ravel()[: len(tokens) - 1]


def score_texts(docs: DataFrame, learn_from: Column, prior: float = PRIOR) -> DataFrame:
    """Log10 probabilities of all whole texts under the model and under single words alone.

    Needs ``doc_id`` and ``text`` (null counts as empty); other columns are
    ignored.  Words are lower-cased (A-Z) and separated by ASCII white space;
    an end after each text counts as a token.  Counts come from the rows where
    ``learn_from`` holds.  ``prior`` is m above.  Returns doc_id, learned,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score and
    score.  Without training rows every token has the same probability.  Rows
    that repeat a doc_id are scored one by one; an empty table gives an empty
    result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, ranges = math.ceil(size / BLOCK_BYTES) + 1, math.ceil(size / RANGE_BYTES) + 1
    marked = docs.select(
        "doc_id",
        F.coalesce(learn_from, F.lit(False)).alias("learned"),
        F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    total, kinds = training_totals(marked.filter("learned"))
    dealt = marked.repartition("block")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        tokens, lengths = read_words(table["text"])
        learned = np.repeat(np.array(table["learned"]), lengths)
        keys = np.concatenate(ngram_keys(tokens))
        distinct, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place[np.tile(learned, 2)], minlength=len(distinct))
        parts, edges = cut_ranges(distinct, ranges)
        own = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(own), pa.int32()),
            "part": pa.array(parts),
            "keys": pa.array([pack_keys(distinct[s]) for s in own], pa.binary()),
            "counts": pa.array([pack_counts(counts[s]) for s in own], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(k.as_py()) for k in table["keys"]]
        counts = [unpack_counts(c.as_py(), len(k)) for c, k in zip(table["counts"], keys)]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
        replies = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({
            "block": table["block"],
            "part": table["part"],
            "totals": pa.array([pack_counts(r) for r in replies], pa.binary()),
        })

    def walk(texts: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, lengths = read_words(texts["text"])
        words, pairs = ngram_keys(tokens)
        distinct, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        sizes = np.diff(cut_ranges(distinct, ranges)[1])
        totals = np.empty(0, np.int64)
        if replies.num_rows:
            replies = replies.sort_by("part")
            totals = np.concatenate([unpack_counts(t.as_py(), n) for t, n in zip(replies["totals"], sizes)])
        seen, pairs_seen = np.split(totals[place], 2)
        root = (seen + 0.5) / (total + 0.5 * (kinds + 1))
        _, first, numbers = np.unique(words, return_index=True, return_inverse=True)
        # Every text ends with an end, so the last token is the one before the first text.
        numbers = np.concatenate([numbers[-1:], numbers])
        steps = Automaton(numbers, seen[first], pairs_seen, root[first], prior).walk(numbers)
        firsts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": texts["doc_id"],
            "learned": texts["learned"],
            "n_tokens": pa.array(lengths),
            "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), firsts)),
            "train_tokens": pa.array([total] * len(lengths), pa.int64()),
            "base_score": pa.array(np.add.reduceat(np.log10(root), firsts)),
            "score": pa.array(np.add.reduceat(steps, firsts)),
        })

    asked = dealt.groupBy("block").applyInArrow(ask, "block int, part long, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(answer, "block int, part long, totals binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        walk,
        f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
