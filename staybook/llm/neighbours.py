"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few random directions and put in order along a
Hilbert curve through that space, once for each of several projections, each
shifted by a random step. Each order is cut into key ranges that hold equal
shares of the vectors, or fewer where many vectors have the same key. A query is
compared with the range it falls into and the next ones on both sides, as many as
it takes to hold enough vectors; what its curves find is merged and ranked by the exact
distance. In vectors without any structure, near ones are only somewhat nearer
on a curve, so ranges and curves are as many as recall asks for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybook.llm.arrow import rows_of_key
from staybook.llm.tables import read, staged
from staybook.llm.vectors import lists, matrix, usable

CURVES, AXES, DEPTH = 16, 8, 4
RANGES, REACH = 48, 3
LEAST = 200  # vectors that a query is compared with on each curve, if there are as many
SLICE = 4096


def hilbert_keys(cells: np.ndarray, depth: int) -> np.ndarray:
    """Place along the Hilbert curve of grid cells (rows of coordinates below
    2**depth). From the highest bit down, each level's orientation is undone;
    the coordinates' bits, Gray-decoded and interleaved, are the key."""
    axes = [c.astype(np.int64) for c in cells.T]
    for level in range(depth - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            upper = (axes[i] & bit) != 0
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.int64)
    for level in range(depth - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for level in range(depth - 1, -1, -1):
        for a in axes:
            key = key << 1 | ((a ^ flips) >> level & 1)
    return key


class Curves:
    """Projections, shifts and range bounds, fitted on a sample."""

    def __init__(self, sample: np.ndarray, k: int = 10, seed: int = 11):
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        self.curves, self.reach = [], np.full((CURVES, RANGES), REACH)
        enough = min(len(sample), max(LEAST, k + 1, len(sample) // RANGES * (REACH + 1)))
        for number in range(CURVES):
            axes = np.linalg.qr(rng.normal(size=(width, min(AXES, width))))[0]
            spot = sample @ axes
            low, high = spot.min(0), spot.max(0)
            step = np.where(high > low, (high - low) / (1 << DEPTH), 1.0)
            curve = [axes, low - rng.random(len(low)) * step, step * (1 + 1 / (1 << DEPTH)), None]
            keys = np.sort(self._keys(sample, curve))
            bounds = np.unique(keys[np.arange(1, RANGES) * len(keys) // RANGES])
            curve[3] = bounds[bounds > keys[0]]  # no range is empty
            held = np.concatenate([[0], np.searchsorted(keys, curve[3]), [len(keys)]])
            for own in range(len(held) - 1):
                reach = REACH
                while held[min(own + reach + 1, len(held) - 1)] - held[max(own - reach, 0)] < enough:
                    reach += 1
                self.reach[number, own] = reach
            self.curves.append(curve)

    @staticmethod
    def _keys(vectors: np.ndarray, curve: list) -> np.ndarray:
        axes, low, step, _ = curve
        return hilbert_keys(np.clip((vectors @ axes - low) / step, 0, (1 << DEPTH) - 1).astype(np.int64), DEPTH)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The key range of each vector on each curve."""
        return np.stack([np.searchsorted(c[3], self._keys(vectors, c), "right") for c in self.curves], 1)


def nearest(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, wanted: np.ndarray, k: int):
    """Rows `query, id, distance` of the k nearest of `vectors` to each query."""
    out = []
    norms = (vectors ** 2).sum(1)
    for low in range(0, len(queries), 256):
        q, own = queries[low:low + 256], wanted[low:low + 256]
        rough = norms - 2 * q @ vectors.T + (q ** 2).sum(1)[:, None]
        rough[own[:, None] == ids[None]] = np.inf
        last = min(k, len(ids)) - 1
        bound = np.partition(rough, last, 1)[:, last]
        slack = 1e-9 * (norms.max() + (q ** 2).sum(1))
        for i in range(len(q)):
            at = np.flatnonzero((rough[i] <= bound[i] + slack[i]) & np.isfinite(rough[i]))
            exact = np.sqrt(((vectors[at] - q[i]) ** 2).sum(1))
            best = np.lexsort((ids[at], exact))[:k]
            out.append((np.full(len(best), own[i]), ids[at[best]], exact[best]))
    return [np.concatenate(c) for c in zip(*out)] if out else None


def search(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
           sample: int = 16384) -> DataFrame:
    """`query_id, rank, key, score`: the k nearest found for each row of
    `queries` by Euclidean distance, ties to the smaller key. The curves are
    fitted on `sample` vectors; all are indexed. A row is never its own
    neighbour. Rows that take no part in a search are left out."""
    good = staged(usable(vectors, key, vector), "search-vectors")
    asked = usable(queries, key, vector)
    total = good.count()
    empty = f"query_id long, rank int, `{key}` long, score double"
    if total == 0:
        return good.sparkSession.createDataFrame([], empty)
    curves = Curves(matrix(good.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"]), k)

    def place(asks: bool):
        def run(batches):
            for batch in batches:
                for low in range(0, batch.num_rows, 1000):
                    part = batch.slice(low, 1000)
                    at = curves.ranges(matrix(part.column(1)))
                    if asks:  # the reach goes along with the range
                        at = at * RANGES + curves.reach[np.arange(CURVES), at]
                    yield pa.RecordBatch.from_arrays([*part.columns, lists(at)], names=["id", "vector", "ranges"])
        return run

    slices = -(-total // (RANGES * SLICE))
    indexed = good.mapInArrow(place(False), "id long, vector array<double>, ranges array<long>").select(
        "id", "vector", F.lit(False).alias("asks"), F.posexplode("ranges").alias("curve", "range"),
        ).withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)))
    asking = asked.mapInArrow(place(True), "id long, vector array<double>, ranges array<long>").select(
        "id", "vector", F.lit(True).alias("asks"), F.posexplode("ranges").alias("curve", "_both")).select(
        "*", F.floor(F.col("_both") / RANGES).alias("_own"), (F.col("_both") % RANGES).alias("_reach")).select(
        "id", "vector", "asks", "curve",
        F.explode(F.sequence(F.col("_own") - F.col("_reach"), F.col("_own") + F.col("_reach"))).alias("range")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))

    def compare(batches):
        for cell in rows_of_key(batches, "cell"):
            asks = np.asarray(cell["asks"])
            if asks.all() or not asks.any():
                continue
            ids, x = np.asarray(cell["id"]), matrix(cell["vector"])
            found = nearest(ids[~asks], x[~asks], x[asks], ids[asks], k)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "id", "score"])

    cell = (F.col("curve") * RANGES + F.col("range")) * slices + F.col("slice")
    found = indexed.unionByName(asking).where(F.col("range").between(0, RANGES - 1)) \
        .select(cell.alias("cell"), "id", "vector", "asks").repartition("cell").sortWithinPartitions("cell") \
        .mapInArrow(compare, "query_id long, id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings to every hundredth one."""
    rows = read(spark, folder, "embeddings")
    return search(rows, rows.where(F.col("vec_id") % 100 == 0))
