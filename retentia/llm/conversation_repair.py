"""Put damaged conversations back into a trainable order of roles, at the lowest cost.

What a repair may do to a row depends only on the initial of its role and on its
fault, so a conversation is read as a signature with one character for each row.
Read from the end, signatures form an automaton that shares equal endings.  Two
endings are the same node if they cost the same from each state of the role
grammar, but for a constant, and start with the same edits there; that leaves few
nodes however many conversations there are.  What a node still costs, and the best
first edit, is computed once for each state, not for each conversation.

Rows stream through their task in order, so a conversation needs no more memory
than its signature and its list of edits.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.llm.storage import WHITE_SPACE, stored

# States of the role grammar: nothing yet, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a row's initial leads from each state.  A conversation may end in START or ASSISTANT.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The role that a new or renamed row gets in each state.
WANTED = ["user", "user", "assistant", "user"]
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
DELETE, INSERT, KEEP, RENAME = "DIKR"
# Faults of a row, and the character that stands for each initial with each fault.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
INITIALS = "suao"
CODES = ["suao", "bcde", "fghi", "SUAO"]
#: Turns codes into signatures, where it no longer matters why a row must go, and back into initials.
TO_SIGNATURE = str.maketrans(CODES[BLANK] + CODES[DUPLICATE], "x" * 8)
TO_INITIALS = str.maketrans("".join(CODES), INITIALS * 4)
NEVER = 1 << 40
OUTPUT_ROWS, OUTPUT_CHARS = 1000, 4 << 20

#: For each grammar state: cost from here on, less the least of the four, and the first edit.
Node = tuple[tuple[int, str], ...]


def state_after(state: int, edit: str, symbol: str) -> int:
    if edit == DELETE:
        return state
    return FOLLOWS[symbol.lower() if edit == KEEP else WANTED[state][0]][state]


def settle(costs: list[tuple[int, str]]) -> tuple[int, Node]:
    """The node of these ways on, or of inserting rows first, and the constant taken off its costs.

    Of equal costs the edit with the smaller letter counts.
    """
    for _ in WANTED:
        costs = [min(own, (costs[state_after(state, INSERT, "")][0] + INSERT_COST, INSERT)) for state, own in enumerate(costs)]
    least = min(cost for cost, _ in costs)
    return least, tuple((cost - least, edit) for cost, edit in costs)


@cache
def last_node() -> tuple[int, Node]:
    return settle([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])


@cache
def node_before(symbol: str, following: Node) -> tuple[int, Node]:
    """The node of an ending with one more row in front."""
    extra = TRUNCATED_COST if symbol.isupper() else 0
    ways = []
    for state in range(4):
        edits = [(following[state][0] + DELETE_COST, DELETE)]
        if symbol != "x":
            edits.append((following[state_after(state, RENAME, symbol)][0] + RENAME_COST + extra, RENAME))
            if state in FOLLOWS.get(symbol.lower(), {}):
                edits.append((following[state_after(state, KEEP, symbol)][0] + extra, KEEP))
        ways.append(min(edits))
    return settle(ways)


def repair_endings(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Each signature, written from its end, with its repair's cost and edits.

    The nodes of the ending that a signature shares with the one before it are kept.
    """
    base, node = last_node()
    nodes, costs, before = [node], array("q", [base]), ""
    for signature in signatures:
        shared = next((i for i, (a, b) in enumerate(zip(signature, before)) if a != b), min(len(signature), len(before)))
        del nodes[shared + 1 :], costs[shared + 1 :]
        for symbol in signature[shared:]:
            base, node = node_before(symbol, nodes[-1])
            nodes.append(node)
            costs.append(costs[-1] + base)
        before = signature
        state, at, edits = START, len(signature), []
        while edit := nodes[at][state][1]:
            edits.append(edit)
            state = state_after(state, edit, signature[at - 1] if at else "")
            at -= edit != INSERT
        yield signature, costs[-1] + nodes[-1][START][0], "".join(edits)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """The rows of each conversation of a sorted partition, as slices of the given batches."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            ids = batch["conv_id"].to_numpy()
            starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                yield ids[start].item(), batch.slice(start, end - start)

    for conv_id, group in groupby(runs(), key=itemgetter(0)):
        yield conv_id, map(itemgetter(1), group)


def batched(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size; long texts make them shorter."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == OUTPUT_ROWS or chars > OUTPUT_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held)], names)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held)], names)


def read_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations() -> Iterator[tuple]:
        for conv_id, parts in pieces(batches):
            codes, first, last, turns = [], None, None, 0
            for part in parts:
                codes.append("".join(part["code"].to_pylist()))
                known = part["turn"].drop_null().to_numpy()
                if len(known):
                    turns += np.count_nonzero(np.diff(known)) + (last != known[0])
                    first, last = known[0] if first is None else first, known[-1]
            codes = "".join(codes)
            initials = codes.translate(TO_INITIALS)
            counts = [sum(map(codes.count, CODES[fault])) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            illegal = len(codes) - 1 - sum(map(initials.count, ("su", "ua", "au")))
            gaps = int(last - first) + 1 - int(turns) if turns else 0
            yield conv_id, codes.translate(TO_SIGNATURE)[::-1], gaps, *counts, illegal

    yield from batched(conversations(), ["conv_id", "ending", "gaps", "blank", "duplicate", "truncated", "illegal"])


def solve_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings = (ending for batch in batches for ending in batch["ending"].to_pylist())
    yield from batched(repair_endings(endings), ["ending", "cost", "audit"])


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired rows, from conversations that each begin with a row that holds the edits."""

    def repaired() -> Iterator[tuple]:
        for conv_id, parts in pieces(batches):
            rows = (row for part in parts for row in zip(part["role"].to_pylist(), part["text"].to_pylist()))
            state, position = START, 0
            for edit in next(rows)[1]:
                role, text = next(rows) if edit != INSERT else ("", "")
                if edit == DELETE:
                    continue
                new_role = role if edit == KEEP else WANTED[state]
                state = state_after(state, edit, role[:1])
                yield conv_id, position, new_role, text
                position += 1

    yield from batched(repaired(), ["conv_id", "position", "role", "text"])


def digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, parts in pieces(batches):
            digest, between = hashlib.sha256(), ""
            for part in parts:
                for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist()):
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield conv_id, digest.hexdigest()

    yield from batched(digests(), ["conv_id", "sha256"])


def row_code(earlier: Column) -> Column:
    """The character for a row's initial and its first fault."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(earlier > 0, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    first = F.left("role", F.lit(1))
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    return F.substring(F.lit("".join(CODES)), fault * 4 + initial + 1, F.lit(1))


class ConversationRepair:
    """Finds the cheapest repair of every conversation and carries it out.

    Needs conv_id and turn (long), role and text; other columns are ignored.  Rows
    are taken by turn, nulls first, then by role and text; a null role or text counts as
    empty.  A row's first fault counts: blank, duplicate (role and text seen
    earlier), truncated (doesn't end in ``.!?``).  Blank and duplicate rows must go;
    others may be kept, renamed to user or assistant, or deleted, and empty rows
    may be inserted, so that the roles' initials are ``(s?(ua)+)?``.

    ``report`` has a row for each conversation: conv_id, gaps (turns missing between the
    first and the last), blank, duplicate, truncated, illegal (neighbours that
    may not follow each other), cost and audit (the edits' initials, D, I, K or R, in
    order).  ``rows`` are the repaired conversations, in order: conv_id, position,
    role, text.  Without rows both are empty.
    """

    def __init__(self, conversations: DataFrame):
        text = {c: F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")}
        rows = conversations.select("conv_id", "turn", text["role"], text["text"]).withColumn("digest", F.unhex(F.sha2("text", 256)))
        same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
        coded = rows.select("conv_id", "turn", "role", "digest", row_code(F.row_number().over(same) - 1).alias("code"))
        order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
        read = coded.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "code")
        schema = "conv_id long, ending string, gaps long, blank long, duplicate long, truncated long, illegal long"
        signatures = stored(read.mapInArrow(read_signatures, schema), "conversation-signatures")

        # Ranges of endings: the start of each decides, so that no long one is compared here.
        endings = signatures.select("ending").distinct().repartitionByRange(F.left("ending", F.lit(32))).sortWithinPartitions("ending")
        solved = stored(endings.mapInArrow(solve_signatures, "ending string, cost long, audit string"), "conversation-repairs")
        self.report = signatures.join(solved, "ending").drop("ending")

        plans = self.report.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
        both = plans.unionByName(rows.withColumn("part", F.lit(1)))
        sorted_rows = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", *order[1:]).select("conv_id", "role", "text")
        self.rows = sorted_rows.mapInArrow(apply_edits, "conv_id long, position long, role string, text string")

    def digests(self) -> DataFrame:
        """conv_id and sha256 of the repaired ``role:text`` rows, joined by line feeds; without rows none."""
        return self.rows.mapInArrow(digest_rows, "conv_id long, sha256 string")


def repair_report(conversations: DataFrame, listed: DataFrame) -> DataFrame:
    """The report of all ``listed`` conv_ids, also of those that have no rows left, with the repaired text's digest."""
    repair = ConversationRepair(conversations)
    found = listed.select("conv_id").distinct().join(repair.report, "conv_id", "left").join(repair.digests(), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
