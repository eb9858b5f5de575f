"""Approximate dashboards and a repeatable review sample.

Sketches keep these cheap at any size: each task summarises its rows into a
small sketch and only sketches are shuffled, so a hotel with a large share
of the bookings costs one sketch per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import epoch_seconds, folded
from staybook.plans.guests import fold_labels

# HLL sketch size 2^14 buckets: about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
SAMPLE_SEED = 20_250_101


def approx_distinct_guests_by_location(db: Mapping[str, DataFrame]) -> DataFrame:
    """Estimated distinct booking guests per folded hotel location.

    One HLL sketch per exact spelling, merged per folded location."""
    per_spelling = db["reservations"].groupBy("reservation_location").agg(
        F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_sk"))
    return per_spelling.groupBy(folded("reservation_location").alias("_f")).agg(
        F.min("reservation_location").alias("location"), F.hll_union_agg("_sk").alias("_sk")) \
        .select("location", F.hll_sketch_estimate("_sk").cast("double").alias("distinct_guests"))


def approx_lead_time_quantiles(db: Mapping[str, DataFrame]) -> DataFrame:
    """Approximate p50, p90 and p99 of booking lead time in hours per location."""
    lead = ((epoch_seconds("checkin_date") - epoch_seconds("reservation_date")) / 3600) \
        .cast("double")
    rows = db["reservations"].select("reservation_location", lead.alias("_h"))
    labelled = fold_labels(rows, "reservation_location", "location")
    q = F.percentile_approx("_h", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return labelled.groupBy("location").agg(q.alias("_q")).select(
        "location", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_top_rooms_by_bookings(db: Mapping[str, DataFrame], k: int = 20) -> DataFrame:
    """The k most-booked rooms. Counting per room is a partial aggregate that
    ships one row per room and task, so the counts are exact at little cost
    and only the k-row top list meets in one place."""
    counts = db["reservations"].groupBy("room_id").agg(F.count("*").alias("_n"))
    return counts.orderBy(F.desc("_n"), "room_id").limit(k).select(
        "room_id", F.col("_n").cast("double").alias("bookings"))


def sample_reservations_by_location(db: Mapping[str, DataFrame], fraction: float = 0.01,
                                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Keeps each stored reservation independently with probability
    `fraction`, decided by a seeded hash of its id: the same rows on every run,
    however the table is split into files and tasks."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("reservation_id")), F.lit(scale))
    return db["reservations"].where(u < F.lit(int(fraction * scale)))


APPROX_TOP_ROOMS_BY_BOOKINGS_SQL = """
SELECT room_id, CAST(COUNT(*) AS DOUBLE) AS bookings FROM reservations
GROUP BY room_id ORDER BY bookings DESC, room_id LIMIT 20
"""
