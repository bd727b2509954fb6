"""Pack tokenised documents into training sequences of several lengths.

A document longer than the longest window fills whole windows; what is left is
routed to the shortest context size that holds it.  The longest remainder opens
a sequence of its size, gaps are filled with the best-fitting pieces of the
shorter tiers, and only when none fits is a piece cut.  Sequences therefore end
exactly at their size, and just the last one of a task can need padding.

Documents are packed where they are read: no text is shuffled.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (256, 512, 1024, 2048)
END_ID = 1
WINDOW_TOKENS = 1 << 20
STEP_TOKENS = 32 * 2048

FIELDS = [
    ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
    ("offset", pa.int64()), ("sequence_size", pa.int64()), ("step_group", pa.int64()), ("token_ids", pa.binary()),
]


def pack_pieces(pool: list[tuple[int, int, int]], tiers: tuple[int, ...]) -> tuple[list[tuple[int, list]], list]:
    """Full sequences (size, pieces) made from a pool of pieces (length, document, start).

    Also returns the pieces of the last, unfinished sequence, which wait for
    more documents.
    """
    longest, sequences, pool = tiers[-1], [], sorted(pool)
    while pool:
        length, doc, start = pool.pop()
        if length > longest:
            while length > longest:
                sequences.append((longest, [(longest, doc, start)]))
                length, start = length - longest, start + longest
            insort(pool, (length, doc, start))
            continue
        size = next(t for t in tiers if t >= length)
        pieces, gap = [(length, doc, start)], size - length
        while gap and pool:
            at = bisect_right(pool, gap, key=lambda piece: piece[0])
            if at:
                piece = pool.pop(at - 1)
            else:
                have, other, first = pool.pop(0)
                piece = (gap, other, first)
                insort(pool, (have - gap, other, first + gap))
            pieces.append(piece)
            gap -= piece[0]
        if gap:
            return sequences, pieces
        sequences.append((size, pieces))
    return sequences, []


def split_tail(pieces: list[tuple[int, int, int]], tiers: tuple[int, ...]) -> list[tuple[int, list]]:
    """The pieces of an unfinished sequence as full shorter ones and at most one that needs padding."""
    sequences, rest = [], list(pieces)
    total = sum(p[0] for p in rest)
    for size in reversed(tiers):
        while total >= size:
            taken, gap = [], size
            while gap:
                length, doc, start = rest.pop(0)
                used = min(length, gap)
                taken.append((used, doc, start))
                if used < length:
                    rest.insert(0, (length - used, doc, start + used))
                gap -= used
            sequences.append((size, taken))
            total -= size
    return sequences + ([(tiers[-1], rest)] if rest else [])


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group for each sequence, so that all groups train on nearly equally many tokens."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = heapq.heappop(groups)
        chosen[i] = group
        heapq.heappush(groups, (tokens + sizes[i], group))
    return chosen


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    tiers: tuple[int, ...] = TIERS,
    end_id: int = END_ID,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Every document's tokens, cut into the pieces of packed sequences.

    Needs ``doc_id`` and ``text`` (null counts as empty); other columns are
    ignored.  ``tokenizer_json`` is the content of a tokenizer file as
    ``WordEncoder`` takes it; each document ends with ``end_id``.  ``tiers``
    are the sequence sizes, ascending.  Returns one row per piece: doc_id,
    start (in its document), length, doc_tokens, sequence_id, offset (in its
    sequence), sequence_size (with padding), step_group (a balanced share of
    ``step_tokens`` tokens) and token_ids (little-endian unsigned 32-bit).
    Rows that repeat a doc_id are packed as documents of their own.  An empty
    table gives an empty result.
    """
    id_field = docs.schema["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from retentia.llm.word_encoder import WordEncoder

        encoder = WordEncoder(shared.value)
        end = end_id.to_bytes(4, "little")
        base = TaskContext.get().partitionId() << 32
        texts: dict[int, tuple[object, bytes]] = {}
        pool, waiting, made, group_base, count, id_type = [], 0, 0, 0, 0, None

        def emit(sequences: list) -> Iterator[pa.RecordBatch]:
            nonlocal made, group_base
            groups = step_groups([size for size, _ in sequences], step_tokens)
            rows = []
            for (size, pieces), group in zip(sequences, groups):
                offset = 0
                for length, doc, start in pieces:
                    name, ids = texts[doc]
                    rows.append((name, start, length, len(ids) // 4, base + made, offset, size, base + group_base + group, ids[4 * start : 4 * (start + length)]))
                    offset += length
                made += 1
            group_base += max(groups, default=-1) + 1
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], id_type), *(pa.array(c, t) for c, (_, t) in zip(columns[1:], FIELDS))],
                    names=["doc_id", *(n for n, _ in FIELDS)],
                )

        for batch in batches:
            id_type = batch.column("doc_id").type
            for name, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids += end
                texts[count] = (name, ids)
                pool.append((len(ids) // 4, count, 0))
                waiting, count = waiting + len(ids) // 4, count + 1
                if waiting >= WINDOW_TOKENS:
                    sequences, pool = pack_pieces(pool, tiers)
                    yield from emit(sequences)
                    texts = {doc: texts[doc] for _, doc, _ in pool}
                    waiting = sum(p[0] for p in pool)
        sequences, pool = pack_pieces(pool, tiers)
        yield from emit(sequences + split_tail(pool, tiers))

    schema = f"doc_id {id_field.dataType.simpleString()}, " + ", ".join(f"{n} {'binary' if t == pa.binary() else 'long'}" for n, t in FIELDS)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(per_task, schema)
