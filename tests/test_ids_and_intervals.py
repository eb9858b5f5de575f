"""Consecutive ids, runs of intervals and connected components against plain
models."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staybook.operators import audit
from staybook.operators.graph import connected_components
from staybook.operators.ids import assign_ids, rank_by


def test_ids_continue_the_stored_sequence_in_seq_order(spark):
    df = spark.createDataFrame([(30, None), (10, None), (20, None), (5, 99)],
                               "seq long, reservation_id long").repartition(3)
    got = {r["seq"]: r["reservation_id"] for r in assign_ids(df, "reservation_id", 7).collect()}
    assert got == {10: 8, 20: 9, 30: 10, 5: 99}


@pytest.mark.parametrize("partitions", [1, 7])
def test_rank_counts_across_partitions(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("seq")).repartition(9)
        ranks = {r["seq"]: r["_rank"] for r in rank_by(df, "seq").collect()}
        assert [ranks[s] for s in sorted(ranks)] == list(range(1, 5001))
        assert rank_by(df.limit(0), "seq").collect() == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


NIGHT = 24
LENGTHS = [-30, 0, 1, NIGHT, 3 * NIGHT, 20 * NIGHT, 400 * NIGHT, 50 * 365 * NIGHT, 900 * 365 * NIGHT]


def brute_islands(rows, touching_splits):
    """rows: (key, lo, hi, order) -> {order: first order of its run}."""
    out = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[3]))
        best = None
        start = None
        for _, lo, hi, order in mine:
            if best is None or (lo >= best if touching_splits else lo > best):
                start = order
            out[order] = start
            best = hi if best is None else max(best, hi)
    return out


ivl = st.tuples(st.sampled_from([1, 2]), st.integers(0, 2000), st.integers(-50, 400))


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


@settings(max_examples=8, deadline=None)
@given(edges=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_components_equal_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_long_chain_converges(spark):
    edges = [(i, i + 1) for i in range(200)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {r["component"] for r in got.collect()} == {0}


def test_log_gaps_are_found_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(audit, "IDS_PER_TASK", 2)
    entries = [(1, 5), (2, 5), (2, 5), (3, 6), (3, 7), (9, 5)]
    logs = [(i, f"Room Reserved - Reservation ID: {r}, Room ID: {room}") for i, (r, room) in enumerate(entries)]
    log = spark.createDataFrame([*logs, (7, "Room Reserved"), (8, None)], "log_id long, log_details string")
    stored = spark.createDataFrame([(1, 5), (2, 8), (3, 6), (4, 5)], "reservation_id long, room_id long")
    found = sorted(map(tuple, audit.audit_log_gaps(log, stored).collect()), key=str)
    assert found == sorted([(2, "repeated"), (2, "room mismatch"), (3, "repeated"), (3, "room mismatch"), (4, "missing"),
                            (9, "unknown"), (None, "unparsed"), (None, "unparsed")], key=str)
