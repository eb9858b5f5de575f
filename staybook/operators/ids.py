"""Generated keys: consecutive ids in arrival order.

Rows without an id get M+1, M+2, ... in ascending `seq`, where M is the
largest id already stored or supplied. The number a row gets is its rank in
`seq` order, so it is the same however the data is partitioned.

The rank is a prefix sum over range partitions: the rows are sorted into
consecutive partitions and stored with their place in them, and a table with
one count for each partition says how many rows come before it. So no task
sees all rows, and the plan is the same at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybook.sources.tables import materialise

PLACE_BITS = 33  # monotonically_increasing_id keeps the place in the partition in the lower 33 bits


def largest_id(*columns: tuple[DataFrame, str]) -> int:
    """The largest non-NULL value over several (DataFrame, column) pairs; 0 if none."""
    best = 0
    for df, col in columns:
        v = df.agg(F.max(col)).first()[0]
        if v is not None:
            best = max(best, int(v))
    return best


def rank_by(df: DataFrame, order: str, rank_col: str = "_rank") -> DataFrame:
    """Adds `rank_col`: the 1-based rank of each row in ascending `order`.

    `order` must be unique and non-NULL.
    """
    placed = materialise(df.repartitionByRange(order).sortWithinPartitions(order)
                         .withColumn("_at", F.monotonically_increasing_id()), "ranked-rows") \
        .withColumn("_part", F.shiftright("_at", PLACE_BITS)) \
        .withColumn("_place", F.col("_at").bitwiseAND((1 << PLACE_BITS) - 1))
    # one row for each partition of the sort
    before = placed.groupBy("_part").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).drop("_n")
    return placed.join(F.broadcast(before), "_part") \
        .select(*df.columns, (F.col("_before") + F.col("_place") + 1).alias(rank_col))


def assign_ids(df: DataFrame, id_col: str, floor: int, order: str = "seq") -> DataFrame:
    """Fills NULL `id_col` values with floor+1, floor+2, ... in `order`.

    Rows that supply an id keep it. `floor` is the largest id already in use
    (see `largest_id`).
    """
    need = df.where(F.col(id_col).isNull())
    ranked = rank_by(need.select(order), order, "_rank")
    new_ids = ranked.select(order, (F.lit(floor) + F.col("_rank")).alias("_new_id"))
    out = df.join(new_ids, order, "left")
    return out.withColumn(id_col, F.coalesce(F.col(id_col), F.col("_new_id"))).drop("_new_id")


ASSIGN_RESERVATION_IDS_SQL = """
WITH q AS (SELECT DISTINCT seq, reservation_id FROM reservation_requests),
m AS (SELECT GREATEST(COALESCE((SELECT MAX(reservation_id) FROM reservations), 0),
                      COALESCE((SELECT MAX(reservation_id) FROM q), 0)) AS top)
SELECT seq, reservation_id FROM q WHERE reservation_id IS NOT NULL
UNION ALL
SELECT seq, (SELECT top FROM m) + row_number() OVER (ORDER BY seq) AS reservation_id
FROM q WHERE reservation_id IS NULL
"""
