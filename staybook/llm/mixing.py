"""Mixing sources to target weights.

Each source's share of the mix follows its weight, but no source is repeated
more than a given number of epochs. What a clamped source cannot take is dealt
again to the others by weight, until no source is above its limit. Whole
repetitions take every row; the last, partial one takes rows in a seeded order
until the source's target is met, the last of them in part. The mixed texts
themselves are never cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybook.llm.tables import read, staged

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_GROUP = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, epochs: float = 2.0) -> DataFrame:
    """Adds `target` to `sources`, which has a row for each source with its
    `size` and `weight`. Targets add up to `total` (to all the limits, if
    those are lower). The driver sees two sums for each round, of which there
    are at most as many as different limits are met."""
    limit, level = F.col("size") * F.lit(float(epochs)), None
    while True:
        full = F.lit(False) if level is None else limit <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", limit.cast("double"))
        new = (total - taken) / weight
        if level is not None and new <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)).cast("double"))
        level = new


def sample_mix(rows: DataFrame, targets: DataFrame, key: str, source: str = "source", size: str = "size",
               seed: int = 17) -> DataFrame:
    """Adds `source_size`, `target` and `taken` to `rows`: how much of each row
    the mix takes, repeats counted. `targets` has `source, size, target, n`.

    Rows of a source are dealt by a seeded hash into groups of some thousands,
    each of which meets its own part of the target, so no task orders a whole
    source. A null source is a source of its own. Reruns give the same rows."""
    t = targets.select(F.col(source).alias("_source"), F.col("size").alias("source_size"), "target",
                       F.ceil(F.col("n") / ROWS_PER_GROUP).alias("_groups"))
    dealt = rows.join(t, F.col(source).eqNullSafe(F.col("_source"))) \
        .withColumn("_order", F.xxhash64(F.col(key), F.lit(seed))) \
        .withColumn("_group", F.pmod(F.xxhash64(F.col(key), F.lit(seed + 1)), F.col("_groups")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    group = Window.partitionBy("_source", "_group")
    order = group.orderBy("_order", key, size)
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1))
    whole = F.floor(share)
    return dealt.withColumn("_before", F.coalesce(before, F.lit(0))) \
        .withColumn("_quota", F.round((share - whole) * F.sum(size).over(group)).cast("long")) \
        .withColumn("taken", (whole * F.col(size) + F.greatest(
            F.lit(0), F.least(F.col(size), F.col("_quota") - F.col("_before")))).cast("long")) \
        .drop("_source", "_groups", "_order", "_group", "_before", "_quota")


def weighted_sources(rows: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """A row for each source with its `size` and number of rows `n`; sources in
    code point order, null last, weigh `weights` in turn."""
    totals = staged(rows.groupBy(source).agg(F.sum("size").alias("size"), F.count("*").alias("n")), "sources")
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                    F.pmod(place, len(weights)) + 1))


def mixed(rows: DataFrame, key: str, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
          epochs: float = 2.0, source: str = "source") -> DataFrame:
    """`rows` (with a `size`) mixed to `share` of their total size."""
    sources = weighted_sources(rows, weights, source)
    total = sources.agg(F.sum("size")).first()[0] or 0
    return sample_mix(rows, water_fill(sources, share * total, epochs), key, source)


def repeated_texts(rows: DataFrame) -> DataFrame:
    """The mix itself: each row once for every time it is taken. Texts stay whole,
    so a row that is taken in part comes once more if that is half of it or more.
    Rows without words are kept once."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), times))).drop("_copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus
    takes, with sources weighed 5, 2, 1 in turn and at most two epochs each."""
    docs = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixed(staged(docs, "sizes"), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source")
