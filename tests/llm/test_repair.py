"""Conversation repair against a search through all edits, backwards from the end."""

from __future__ import annotations

import random
from functools import lru_cache

from staybook.llm.repair import Repair, repair_summary, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, conversation string"


def plain(rows):
    """Cost and letters of the cheapest edits, for rows of role and fault."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def rest(i, state, free):
        ways = []
        if i == len(rows) and state in ("", "a"):
            ways.append((0, ""))
        if free:
            ways += [(3 + c, "I" + s) for r in follow[state] if r != "s" for c, s in [rest(i, r, free - 1)]]
        if i < len(rows):
            role, fault = rows[i]
            ways += [(4 + c, "D" + s) for c, s in [rest(i + 1, state, 3)]]
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                if role in follow[state]:
                    ways += [(more + c, "K" + s) for c, s in [rest(i + 1, role, 3)]]
                ways += [(3 + more + c, "R" + s) for r in follow[state] if r != "s" for c, s in [rest(i + 1, r, 3)]]
        return min(ways, default=(10 ** 9, ""))

    return rest(0, "", 3)


def streamed(rows):
    repair, out, most = Repair(), [], 0
    for i, (role, fault) in enumerate(rows):
        out += repair.add(role, str(i), fault)
        most = max(most, len(repair.levels))
    return repair, out + repair.close(), most


def test_matches_search_through_all_edits():
    rng = random.Random(1)
    for _ in range(4000):
        rows = [(rng.choice("suuaat"), rng.choice([None] * 5 + ["blank", "duplicate", "truncated"]))
                for _ in range(rng.randrange(12))]
        repair, edits, _ = streamed(rows)
        assert (repair.cost, "".join(e for e, _, _ in edits)) == plain(tuple(rows)), rows
        roles = "".join(role[0] for edit, role, _ in edits if edit != "D")
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
        # every row comes out once and in order, with its text
        assert [text for edit, _, text in edits if edit != "I"] == [str(i) for i in range(len(rows))]


def test_memory_holds_only_what_is_undecided():
    rng = random.Random(2)
    rows = [("ua"[i % 2], rng.choice([None] * 9 + ["blank"])) for i in range(5000)]
    assert streamed(rows)[2] < 200


def test_conversations_in_tables(spark):
    """The turns are made up for this test."""
    said = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 5, "user", "and"),
            (2, None, None, None), (3, 1, "user", "One."), (3, 2, "user", "Two."), (None, 1, "system", "Be kind.")]
    turns = spark.createDataFrame([(*r, "x") for r in said], SCHEMA)
    got = {r["conv_id"]: r for r in repair_summary(turns).collect()}
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["truncated"], got[1]["illegal"]) == (3, 1, 1, 1)
    assert (got[1]["audit"], got[1]["cost"]) == ("KKDD", 8)
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"]) == (0, 1, "D")
    assert (got[3]["audit"], got[3]["illegal"]) == ("KR", 1) and got[None]["audit"] == "D"
    edits = repaired_turns(turns).where("conversation = 3").orderBy("step").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in edits] == [("K", "user", "One."), ("R", "assistant", "Two.")]
    assert repair_summary(turns.limit(0)).collect() == []
