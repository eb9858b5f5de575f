"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant. Turns are kept,
deleted or given another role, and empty ones inserted, so that the result is
sound and the edits cost the least; of equally cheap ones, the edits whose
letters (K, D, R, I) sort first win.

Turns stream through in order. For each role that the output may end in, one
survivor, the best way to get there, is held. Survivors share their pasts in a
tree of back pointers with reference counts: a node goes when no survivor
descends from it, and as soon as all survivors descend from a single node of a
row, that row's edits are final and are emitted. A survivor that another one
beats even after changing over to its role is dropped. So memory holds only the
stretch that is still undecided, not the conversation.

At equal cost, complete undecided stretches are compared. Survivors carry their
order among each other for this; as each has an edit for every row and ends with
one, none is the beginning of another, and the order settles every later tie.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow; "" is the beginning
COMPLETE = ("", "a")
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# what it costs at most to go on from the first role where the second would have gone on
CHANGE = {"": {"s": 0, "u": 3, "a": 0}, "s": {"": 6, "u": 3, "a": 6},
          "u": {"": 3, "s": 3, "a": 3}, "a": {"": 4, "s": 0, "u": 3}}


def inserted(state: str) -> list[tuple[str, str]]:
    """Turns worth inserting after `state`, and what the output then ends in."""
    return [("", state)] + {"": [("u", "u"), ("ua", "a")], "s": [("u", "u"), ("ua", "a")],
                            "u": [("a", "a")], "a": [("u", "u")]}[state]


@lru_cache(maxsize=1024)
def moves(initial: str, fault: str | None) -> list[tuple]:
    """All ways to take in a row: `from, to, cost, letters, new roles`."""
    out = []
    for start in NEXT:
        for added, state in inserted(start):
            cost, letters = INSERT * len(added), "I" * len(added)
            out.append((start, state, cost + DELETE, letters + "D", added))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED if fault == "truncated" else 0
            if initial and initial in NEXT[state]:
                out.append((start, initial, cost, letters + "K", added))
            for role in NEXT[state]:
                if role in NAMES:
                    out.append((start, role, cost + RELABEL, letters + "R", added + role))
    return out


class Repair:
    """The repair of one conversation. `add` takes its next row and `close` ends
    it; both return the edits that have become final, as `letter, role, text`."""

    def __init__(self):
        self.survivors = {"": (0, 0, None)}  # role: cost, order among the survivors, node
        self.levels: deque[list] = deque()  # for each undecided row: nodes in use, the nodes, role, text
        self.cost = 0

    def add(self, role: str, text: str, fault: str | None) -> list[tuple[str, str, str]]:
        best: dict[str, tuple] = {}
        for start, end, cost, letters, roles in moves(role[:1], fault):
            if start in self.survivors:
                before, order, node = self.survivors[start]
                way = (before + cost, order, letters, roles, start)
                if end not in best or way < best[end]:
                    best[end] = way
        for end in list(best):
            if any(other != end and best[other][0] + CHANGE[other][end] < best[end][0] for other in best):
                del best[end]
        level = [0, [], role, text]
        ranked = sorted(best, key=lambda end: best[end][1:3])
        survivors = {}
        for order, end in enumerate(ranked):
            cost, _, letters, roles, start = best[end]
            parent = self.survivors[start][2]
            node = [parent, letters, roles, 1, level]
            if parent:
                parent[3] += 1
            level[0] += 1
            level[1].append(node)
            survivors[end] = (cost, order, node)
        self.levels.append(level)
        for _, _, node in self.survivors.values():
            self._release(node)
        self.survivors = survivors
        return self._final()

    def close(self) -> list[tuple[str, str, str]]:
        ways = [(cost + INSERT * len(added), order, "I" * len(added), added, state)
                for state, (cost, order, _) in self.survivors.items()
                for added, end in inserted(state) if end in COMPLETE]
        self.cost, _, _, added, last = min(ways)
        for state, (_, _, node) in self.survivors.items():
            if state != last:
                self._release(node)
        return self._final() + [("I", NAMES[r], "") for r in added]

    def _release(self, node: list | None) -> None:
        while node:
            node[3] -= 1
            if node[3]:
                return
            node[4][0] -= 1
            node = node[0]

    def _final(self) -> list[tuple[str, str, str]]:
        out = []
        while self.levels and self.levels[0][0] == 1:
            _, nodes, role, text = self.levels.popleft()
            node = next(n for n in nodes if n[3])
            node[0] = None
            letters, roles = node[1], node[2]
            out += [("I", NAMES[r], "") for r in roles[:len(letters) - 1]]
            edit = letters[-1]
            out.append((edit, NAMES[roles[-1]] if edit == "R" else role, text))
            for later in self.levels[0][1] if self.levels else ():
                later[0] = None  # the pasts of later rows begin here
        return out


def faults(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Adds to rows of `conversation, turn, role, text, repeated` the first
    fault of each."""
    for conversation, turn, role, text, repeated in rows:
        solid = text.rstrip(SPACE)
        fault = "blank" if not solid else "duplicate" if repeated else "truncated" if solid[-1] not in ".!?" else None
        yield conversation, turn, role, text, fault


def ordered_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows of each conversation together and in order, with those marked whose
    role and text it has had before."""
    said = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    return said.repartition("conversation").withColumn("repeated", F.row_number().over(same) > 1) \
        .sortWithinPartitions("conversation", "turn", "role", "text", "repeated")


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], columns: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(columns.names, r)) for r in held], columns)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(columns.names, r)) for r in held], columns)


def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """`conversation, step, edit, role, text` for the edits that repair each
    conversation, in order. A deleted turn has the role and text it had."""
    for conversation, turns in groupby(faults(rows), itemgetter(0)):
        repair, step = Repair(), 0
        for _, _, role, text, fault in turns:
            for edit in repair.add(role, text, fault):
                yield conversation, step, *edit
                step += 1
        for edit in repair.close():
            yield conversation, step, *edit
            step += 1


def summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation, see `repair_summary`."""
    for conversation, turns in groupby(faults(rows), itemgetter(0)):
        repair, letters, digest, written = Repair(), [], hashlib.sha256(), False
        count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        illegal = distinct = 0
        first = last = before = None

        def write(final):
            nonlocal written
            for letter, role, text in final:
                letters.append(letter)
                if letter != "D":
                    digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                    written = True

        for _, turn, role, text, fault in turns:
            if fault:
                count[fault] += 1
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = role[:1]
            write(repair.add(role, text, fault))
        write(repair.close())
        gaps = last - first + 1 - distinct if distinct else 0
        yield conversation, gaps, *count.values(), illegal, repair.cost, "".join(letters), digest.hexdigest()


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """`conversation, step, edit, role, text`: the edits that make every
    conversation sound, in order; without those where `edit` is D they are the
    repaired conversations.

    A turn without text, or whose role and text the conversation has had before,
    is deleted. One that does not end a sentence can stay, but costs as much as a
    new role. Roles count by their first letter. Turns are taken in order, null
    ones first, ties by role and text. Null roles and texts are empty. Rows
    without a conversation are one conversation."""
    rows = ordered_turns(turns, conversation, turn, role, text)
    kind = rows.schema["conversation"].dataType.simpleString()

    def repaired(batches):
        for batch in batches:
            schema = pa.schema([("conversation", batch.schema.field(0).type), ("step", pa.int64()),
                                *[(n, pa.string()) for n in ("edit", "role", "text")]])
            yield from _batches(edits(_rows(chain([batch], batches))), schema)

    return rows.mapInArrow(repaired, f"conversation {kind}, step long, edit string, role string, text string")


SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def repair_summary(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row for each conversation: turn numbers missing in between (`gaps`),
    turns by their first fault (`blank`, `duplicate`, `truncated`), neighbours
    whose roles may not follow each other (`illegal`), the `cost` and letters
    (`audit`) of the edits and a digest of the repaired turns. The rules are
    those of `repaired_turns`."""
    rows = ordered_turns(turns, conversation, turn, role, text)
    kind = rows.schema["conversation"].dataType.simpleString()

    def summed(batches):
        for batch in batches:
            numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
            schema = pa.schema([(conversation, batch.schema.field(0).type), *[(n, pa.int64()) for n in numbers],
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            yield from _batches(summaries(_rows(chain([batch], batches))), schema)

    return rows.mapInArrow(summed, f"`{conversation}` {kind}, {SUMMARY}")
