"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from retentia.llm.conversation_repair import ConversationRepair, repair_endings, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string, digest string"


def cheapest(signature):
    """Least cost, then least edits, of all ways to reach an allowed order of roles.

    Tries partial repairs from the cheapest on, so the first one that is whole wins.
    """
    todo = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(todo)
        if at == len(signature) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(todo, (cost + 3, edits + "I", at, roles + role))
        if at < len(signature):
            symbol = signature[at]
            heapq.heappush(todo, (cost + 4, edits + "D", at + 1, roles))
            if symbol != "x":
                extra = 3 * symbol.isupper()
                heapq.heappush(todo, (cost + extra, edits + "K", at + 1, roles + symbol.lower()))
                for role in "ua":
                    heapq.heappush(todo, (cost + extra + 3, edits + "R", at + 1, roles + role))


def test_equals_a_search_over_all_edits():
    choose = random.Random(4)
    signatures = {"".join(choose.choices("suaoSUAOx", k=choose.randrange(7))) for _ in range(300)} | {""}
    found = repair_endings(sorted(s[::-1] for s in signatures))
    assert {ending[::-1]: (cost, edits) for ending, cost, edits in found} == {s: cheapest(s) for s in signatures}


def expected(rows):
    """The report of one conversation's rows, by the same search."""
    rows = sorted(((t is not None, t or 0, r or "", hashlib.sha256((x or "").encode()).digest(), x or "") for _, t, r, x in rows))
    seen, faults, signature = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, ""
    for _, _, role, _, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        signature += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        if fault:
            faults[fault] += 1
    cost, audit = cheapest(signature)
    turns = {t for known, t, *_ in rows if known}
    roles = [role for _, _, role, _, _ in rows]
    illegal = sum((a[:1] + b[:1]) not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    given, kept = iter(rows), []
    for edit in audit:
        wanted = "assistant" if kept and kept[-1][0] == "u" else "user"
        row = next(given) if edit != "I" else None
        if edit != "D":
            kept.append(f"{wanted}:" if row is None else f"{row[2] if edit == 'K' else wanted}:{row[4]}")
    digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults.values(), illegal, cost, audit, digest


def test_report_and_repaired_rows(spark):
    # Made-up chats with faults of every kind; texts are short so that some repeat.
    choose = random.Random(8)
    texts = ["Hi.", "Yes!", "So?", "cut off", "é. \n", "", " \t", None, "Hi. ", "line\nbreak."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = []
    for conv_id in range(-3, 60):
        for turn in range(choose.randrange(7)):
            turn = choose.choice([turn, turn, turn, turn + 1, turn * 3, None])
            rows.append((conv_id, turn, choose.choice(roles), choose.choice(texts)))
    rows += rows[:5]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    listed = spark.range(-3, 61).withColumnRenamed("id", "conv_id")
    found = {r[0]: tuple(r)[1:] for r in repair_report(table, listed).collect()}
    assert found == {c: expected([r for r in rows if r[0] == c]) for c in range(-3, 61)}


def test_a_long_conversation_over_many_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{'word ' * (i % 50)}{i}.") for i in range(3000)]
        repair = ConversationRepair(spark.createDataFrame([(*r, "x", "y") for r in rows if r[1] != 1001], SCHEMA))
        report = repair.report.first()
        kept = [tuple(r) for r in repair.rows.collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert (report["gaps"], report["illegal"], report["cost"]) == (1, 1, 3)
    assert [(role, text) for _, _, role, text in kept if text] == [r[2:] for r in rows if r[1] != 1001]
    assert [position for _, position, _, _ in kept] == list(range(3000))


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).collect() == [] and ConversationRepair(empty).rows.collect() == []
