"""Exact copies against a plain grouping by text."""

from __future__ import annotations

import re

import pytest

from staybook.llm import exact_copies

SCHEMA = "doc_id long, text string, kept string, _size long"


def plain(rows):
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    out = []
    for members in groups.values():
        stays = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0]))[0]
        out += [(doc_id, stays, len(members)) for doc_id, _ in members]
    return sorted(out, key=str)


@pytest.mark.parametrize("classes", [0, exact_copies.CLASSES])
def test_matches_plain_grouping(spark, monkeypatch, classes):
    """Both ways of passing classes on give the same result."""
    monkeypatch.setattr(exact_copies, "CLASSES", classes)
    long = "word " * 50_000
    rows = [(1, "a b"), (2, "ab"), (3, "a  b\n"), (4, None), (5, ""), (6, " \t"), (7, "ba"), (8, " "),
            (9, long + "x"), (10, long + "y"), (11, long + " x"), (12, "a b"), (None, "a  b\t"), (13, "a  b "),
            (20, "same id"), (20, "sameid"), (20, "another"), (None, None), (21, "\U0001f600 é"), (22, "\U0001f600é")]
    rows += [(100 + i, "the same text everywhere") for i in range(300)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = exact_copies.exact_copies(docs, carry=("kept", "_size")).toDF(
        "doc_id", "keep_id", "group_size", "stays", "kept", "_size").collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in got), key=str) == plain(rows)
    assert sum(r["stays"] for r in got) == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows})
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["stays"])


def test_equal_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (1, "same")], "doc_id long, text string")
    assert sorted(r["kept"] for r in exact_copies.exact_copies(docs).collect()) == [False, False, True]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.exact_copies(docs).collect() == []
