"""Mend damaged conversations with the cheapest edits that make their turns alternate.

Turns should read ``system? (user assistant)*``. Each conversation streams
through one task in order of its turns, so that no conversation is ever held as
a whole. What is kept for it is the best way to reach each of four states, and
four bytes a turn to trace that way back, which go to a temporary file of the
task once there are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\f\r"
BLANK, REPEATED, TRUNCATED = 1, 2, 3
KEEP_CUT_OFF, REROLE, DELETE, INSERT = 1, 2, 3, 2
"""Costs of edits; keeping a whole turn is free, and any turn that stays cut off costs one more."""

SPILL_BYTES = 4 << 20
BATCH_ROWS = 4096
ROLES = {"u": "user", "a": "assistant"}

# State after a turn: nothing kept yet, a system turn, a user's turn, a full exchange. For each, the role that
# may follow and the state it leads to. Only a conversation's first turn may be the system's.
FOLLOWS = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
COMPLETE = (0, 3)


@cache
def _edges(initial: str, fault: int) -> list[tuple[int, int, int, str, str]]:
    """All ways past one turn: state before, state after, cost, edits, and roles put out ("k": the turn's own)."""
    found = []
    for before in FOLLOWS:
        state, inserted = before, ""
        for count in range(3):
            if count:
                role, state = FOLLOWS[state]
                inserted += role
            edits, cost = "I" * count, INSERT * count
            found.append((before, state, cost + DELETE, edits + "D", inserted))
            if fault in (BLANK, REPEATED):
                continue
            cost += KEEP_CUT_OFF * (fault == TRUNCATED)
            role, after = FOLLOWS[state]
            if initial == role:
                found.append((before, after, cost, edits + "K", inserted + "k"))
            elif initial == "s" and state == 0:
                found.append((before, 1, cost, edits + "K", inserted + "k"))
            found.append((before, after, cost + REROLE, edits + "R", inserted + role.upper()))
    return found


class _Repair:
    """The cheapest edits of the turns seen so far, for every state that they can end in.

    Of equally cheap edits the first in alphabetical order wins. ``rank`` orders the edits
    that lead to each state; no two are equal, and none begins with another, because each
    ends at the same turn.
    """

    def __init__(self) -> None:
        self.best = {0: (0, 0, hashlib.sha256())}  # cost, rank, digest of the repaired turns
        self.steps = SpooledTemporaryFile(SPILL_BYTES)

    def _digest(self, before: int, roles: str, role: str, text: str):
        digest = self.best[before][2]
        if not roles:
            return digest
        digest = digest.copy()
        for i, r in enumerate(roles):
            line = f"{role}:{text}" if r == "k" else f"{ROLES[r.lower()]}:{text if r.isupper() else ''}"
            digest.update((line if before == 0 and i == 0 else "\n" + line).encode())
        return digest

    def add(self, role: str, text: str, fault: int) -> None:
        chosen: dict[int, tuple] = {}
        for before, after, cost, edits, roles in _edges(role[:1], fault):
            if before in self.best:
                total, rank, _ = self.best[before]
                way = (total + cost, rank, edits, before, roles)
                if after not in chosen or way < chosen[after]:
                    chosen[after] = way
        order = sorted(chosen, key=lambda state: chosen[state][1:3])
        self.steps.write(bytes(chosen[s][3] << 4 | (len(chosen[s][2]) - 1) << 2 | "DKR".index(chosen[s][2][-1]) if s in chosen else 0
                               for s in FOLLOWS))
        self.best = {s: (chosen[s][0], order.index(s), self._digest(chosen[s][3], chosen[s][4], role, text)) for s in order}

    def finish(self) -> tuple[int, str, str]:
        """Cost, edits and digest of the cheapest repair."""
        ends = []
        for before, (cost, rank, _) in self.best.items():
            state, inserted = before, ""
            for count in range(3):
                if count:
                    role, state = FOLLOWS[state]
                    inserted += role
                if state in COMPLETE:
                    ends.append((cost + INSERT * count, rank, "I" * count, before, inserted))
        cost, _, last, state, inserted = min(ends)
        digest = self._digest(state, inserted, "", "").hexdigest()
        pieces, at = [last], self.steps.tell()
        while at:
            size = min(at, SPILL_BYTES)
            at -= size
            self.steps.seek(at)
            block = self.steps.read(size)
            for row in range(size - 4, -1, -4):
                step = block[row + state]
                pieces.append("I" * (step >> 2 & 3) + "DKR"[step & 3])
                state = step >> 4
        self.steps.close()
        return cost, "".join(reversed(pieces)), digest


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every conversation within one partition, by turn (nulls first), role and text, each turn with its fault.

    Null roles and texts count as one space. The first fault of a turn counts: blank, the role and text of an earlier
    turn, or cut off before a full stop. One shuffle serves the search for repeated turns and the order.
    """
    blank = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    rows = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        blank(role).alias("role"), blank(text).alias("text")).repartition("conversation")
    same = Window.partitionBy("conversation", F.xxhash64("role", "text"), "role", "text").orderBy("turn")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", BLANK).when(F.col("copy") > 1, REPEATED)
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0))
    return rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while block := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    kinds = {"integer": pa.int32(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(f.name, kinds[f.dataType.typeName()]) for f in schema])


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, and
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has one letter per edit, in order: K keeps a
    turn, R gives it the other role, D deletes it, I inserts an empty turn. Blank and repeated turns must go. ``cost`` adds
    up the edits, and ``repaired_sha256`` is the digest of the mended turns as lines of ``role:text``.

    Turns are taken by number, nulls first, then by role and text; repeated rows are turns of their own. Null roles and
    texts count as one space. Ids are whole numbers; turns without one form a conversation. Other columns are ignored. An
    empty table gives an empty report.
    """
    schema = T.StructType().add("conversation", "long")
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = _arrow(schema)

    def report(key: int | None, rows: Iterator[tuple]) -> tuple:
        repair, faults, illegal = _Repair(), [0, 0, 0, 0], 0
        before, first, last, distinct = None, None, None, 0
        for _, number, role, text, fault in rows:
            faults[fault] += 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if number is not None and number != last:
                first, last, distinct = number if first is None else first, number, distinct + 1
            repair.add(role, text, fault)
        gaps = last - first + 1 - distinct if distinct else 0
        return key, gaps, *faults[1:], illegal, *repair.finish()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((report(key, rows) for key, rows in groupby(_rows(batches), itemgetter(0))), arrow)

    ordered = _in_order(turns, conversation, turn, role, text).sortWithinPartitions("conversation", "turn", "role", "text", "copy")
    found = ordered.select(F.col("conversation").cast("long").alias("conversation"), "turn", "role", "text", "fault").mapInArrow(run, schema)
    return found.withColumnRenamed("conversation", conversation)


def repaired_turns(turns: DataFrame, report: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The mended conversations: one row per turn that stays or is inserted, with its ``position`` from 0 and its ``edit``.

    ``report`` is that of :func:`repair_report` over the same turns. Inserted turns have no number and an empty text.
    """
    schema = (T.StructType().add("conversation", "long").add("position", "long").add("turn", "long").add("role", "string")
              .add("text", "string").add("edit", "string"))
    arrow = _arrow(schema)

    def mended(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0)):
            edits, state, position = iter(next(group)[4]), 0, 0
            for _, number, role, text, _ in chain(group, [(key, None, None, None, None)]):
                for edit in edits:
                    if edit != "D":
                        follows, after = FOLLOWS[state]
                        state = 1 if edit == "K" and state == 0 and role[:1] == "s" else after
                        yield (key, position, None, ROLES[follows], "", edit) if edit == "I" else (
                            key, position, number, role if edit == "K" else ROLES[follows], text, edit)
                        position += 1
                    if edit != "I":
                        break

    audits = report.select(F.col(f"`{conversation}`").alias("conversation"), "audit")
    rows = _in_order(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(audits, allowMissingColumns=True).repartition("conversation")
    ordered = both.sortWithinPartitions("conversation", F.col("audit").isNull(), "turn", "role", "text", "copy")
    found = ordered.select(F.col("conversation").cast("long").alias("conversation"), "turn", "role", "text", "audit").mapInArrow(
        lambda batches: _batches(mended(_rows(batches)), arrow), schema)
    return found.withColumnsRenamed({"conversation": conversation, "turn": turn, "role": role, "text": text})
