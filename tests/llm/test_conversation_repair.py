"""Conversation repair against a search over all edits; the conversations are made up and damaged for the test."""

import hashlib
import heapq
import random
import re

import pytest

from gaugeworks.llm import conversation_repair
from gaugeworks.llm.conversation_repair import repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, Cost string"


def cheapest(rows):
    """Faults, cost, edits and lines of the best repair, found by trying all edits in order of cost."""
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append(1 if not end else 2 if (role, text) in seen else 3 if end not in ".!?" else 0)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, edits, lines
        if (at, roles) in done:
            continue
        done.add((at, roles))
        ways = [(2, "I", 0, r[0], (r + ":",)) for r in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            late = faults[at] == 3
            ways.append((3, "D", 1, "", ()))
            if faults[at] in (0, 3):
                ways += [(late, "K", 1, role[:1] or "?", (f"{role}:{text}",))]
                ways += [(2 + late, "R", 1, r[0], (f"{r}:{text}",)) for r in ("user", "assistant")]
        for more, edit, step, role, line in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, edits + edit, at + step, roles + role, lines + line))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    text = lambda: draw.choice(["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Wörd.", f"Turn {draw.randrange(9)}."])
    made = [(c, draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), text(), "x")
            for c in range(120) for _ in range(draw.randrange(1, 9))]
    return made + [(None, 0, "user", "Hi.", "x"), (500, 0, "user", "w" * 300000 + ".", "x"), (500, 1, "assistant", "Long.", "x")]


def test_equals_a_search_over_all_edits(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    report = repair_report(turns)
    got = {r.conv_id: r for r in report.collect()}
    mended = {}
    for r in repaired_turns(turns, report).orderBy("conv_id", "position").collect():
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    conversations = {}
    for c, turn, role, text, _ in rows:
        conversations.setdefault(c, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(conversations)
    for c, own in conversations.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
        faults, cost, edits, lines = cheapest(own)
        numbers = {t for t, *_ in own if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        r = got[c]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (gaps, faults.count(1), faults.count(2), faults.count(3), illegal)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert mended.get(c, []) == list(lines)


def test_a_giant_conversation_spans_batches_and_spills(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", 1 << 10)
    n = 30001
    turns = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    r, = repair_report(turns).collect()
    assert (r.gaps, r.illegal, r.cost, r.audit) == (0, 0, 2, "K" * n + "I")
    assert repaired_turns(turns, repair_report(turns)).count() == n + 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).collect() == [] and repaired_turns(empty, repair_report(empty)).collect() == []
