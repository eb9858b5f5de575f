"""Joining rows with the groups they belong to, however large some groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """A left join of `rows` with `groups`, which has one row for each `key` and
    its number of rows in `size`. `rows` should be a stored table, as it is read
    several times.

    At most `SHARE` groups can hold one row in `SHARE` or more. These are
    broadcast, so that no task receives the whole of one. Rows without a key
    have no group and are not shuffled either."""
    total = rows.count()
    large = F.broadcast(groups.where(F.col(size) * SHARE >= total))
    others = groups.where(F.col(size) * SHARE < total)
    named = rows.where(F.col(key).isNotNull())
    spread = named.join(large, key)
    gathered = named.join(large.select(key), key, "left_anti").join(others, key, "left")
    blank = rows.where(F.col(key).isNull())
    return spread.unionByName(gathered).unionByName(blank, allowMissingColumns=True)
