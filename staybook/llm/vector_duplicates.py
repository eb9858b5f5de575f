"""Near-duplicate vectors by binary codes and multi-index Hamming tables.

Iterative quantisation learns a rotation after which the signs of a vector's
components are a balanced binary code that keeps angles. Each Hamming table
indexes some of the code's bits. Vectors that agree on them meet in a bucket
and are compared there by their cosine in double precision. Equal vectors are
compared once. How well the codes of two vectors at the threshold agree is
measured on the vectors themselves, and there are as many tables as it takes for
99% of such pairs to meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.llm.arrow import rows_of_key
from staybook.llm.tables import read, staged
from staybook.llm.vectors import lists, matrix, usable
from staybook.operators.graph import connected_components

BITS = 64
SLICE = 1000  # vectors of one bucket that are compared in one piece


def learn_codes(sample: np.ndarray, seed: int = 5, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions by 64 bits) learnt by iterative
    quantisation. Vectors of fewer dimensions get several rotations."""
    rng = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(0)
    _, _, axes = np.linalg.svd(unit - mean, full_matrices=False)
    parts, bits = [], 0
    while bits < BITS:
        own = axes[:min(len(axes), BITS - bits)].T
        projected = (unit - mean) @ own
        rotation = np.linalg.qr(rng.normal(size=(own.shape[1], own.shape[1])))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(projected.T @ np.where(projected @ rotation >= 0, 1.0, -1.0))
            rotation = u @ v
        parts.append(own @ rotation)
        bits += own.shape[1]
    return mean, np.concatenate(parts, 1)


def agreeing_bits(sample: np.ndarray, mean: np.ndarray, projection: np.ndarray, cosine: float, seed: int = 5) -> np.ndarray:
    """How many bits the codes of pairs at exactly `cosine` have in common: each
    vector of the sample and a copy turned towards the difference of two others."""
    rng = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    away = unit[rng.permutation(len(unit))] - unit[rng.permutation(len(unit))]
    away -= (away * unit).sum(1, keepdims=True) * unit
    length = np.linalg.norm(away, axis=1, keepdims=True)
    turned = cosine * unit + math.sqrt(1 - cosine ** 2) * away / np.where(length > 0, length, 1)
    same = ((unit - mean) @ projection >= 0) == ((turned - mean) @ projection >= 0)
    return same[length[:, 0] > 1e-9].sum(1)


def hamming_tables(count: int, agreeing: np.ndarray, missed: float = 0.01, seed: int = 5) -> np.ndarray:
    """The bits of each table, as masks. More bits make smaller buckets but take
    more tables for the pairs to meet; the number with the least work is taken.
    `agreeing` has the common bits of some pairs that should meet."""
    common, pairs = np.unique(agreeing if len(agreeing) else [BITS], return_counts=True)
    pairs = pairs / pairs.sum()
    best = None
    for bits in range(4, 33):
        # chance that all of a table's bits are among the common ones
        meet = np.array([math.comb(int(c), bits) / math.comb(BITS, bits) for c in common])
        if pairs @ (meet == 0) > missed / 2:
            break
        tables = 1
        while pairs @ (1 - meet) ** tables > missed:
            tables += 1 + tables // 50
        work = tables * (16 + count / 2 ** bits)
        if best is None or work < best[0]:
            best = work, bits, tables
    _, bits, tables = best
    rng = np.random.default_rng(seed)
    picks = [rng.permutation(BITS)[:bits] for _ in range(tables)]
    return np.array([sum(1 << int(b) for b in p) for p in picks], np.uint64)


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95,
                    sample: int = 8192) -> DataFrame:
    """`key, n_links, component_id, kept` for every row: how many other vectors
    link with it directly, the smallest key reachable by links, and whether
    that is its own. The codes are learnt from `sample` vectors; all are
    indexed. Vectors that take no part link with nothing."""
    good = staged(usable(vectors, key, vector).withColumn("node", F.xxhash64("vector")), "vectors")
    once = good.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = once.count()
    everyone = vectors.select(F.col(key).alias("_key"))
    if distinct == 0:
        return everyone.select(F.col("_key").alias(key), F.lit(0).cast("long").alias("n_links"),
                               F.col("_key").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    single = staged(good.join(once, ["node", "id"]).dropDuplicates(["node"]), "distinct-vectors")
    fitted = matrix(single.orderBy("node").limit(sample).select("vector").toArrow()["vector"])
    mean, projection = learn_codes(fitted)
    masks = hamming_tables(distinct, agreeing_bits(fitted, mean, projection, cosine))

    def index(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                x = matrix(part.column(part.schema.get_field_index("vector")))
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                code = np.packbits((x - mean) @ projection >= 0, axis=1).view(np.uint64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index("node")), part.column(part.schema.get_field_index("copies")),
                     pa.array(code.view(np.int64)), lists(x)], names=["node", "copies", "code", "vector"])

    coded = staged(single.mapInArrow(index, "node long, copies long, code long, vector array<double>"), "codes")
    tables = F.array(*[F.lit(int(m)) for m in masks.view(np.int64)])
    buckets = coded.select("node", "code", F.posexplode(tables).alias("table", "mask")).select(
        "node", "table", F.xxhash64("table", F.col("code").bitwiseAND(F.col("mask"))).alias("bucket"))
    sizes = buckets.groupBy("table", "bucket").agg(F.count("*").alias("c")).where("c > 1").select(
        "table", "bucket", F.ceil(F.col("c") / SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    cells = buckets.join(sizes, ["table", "bucket"]).withColumn("slice", own).select(
        "node", "table", "slice", "bucket",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")).select(
        "node", "table", "slice", F.xxhash64("bucket", F.least("slice", "other"), F.greatest("slice", "other")).alias("cell"),
        (F.col("slice") == F.col("other")).alias("alone"))

    def compare(batches):
        for cell in rows_of_key(batches, "cell"):
            if cell.num_rows < 2:
                continue
            x, code = matrix(cell["vector"]), np.asarray(cell["code"]).view(np.uint64)
            node, copies, part = (np.asarray(cell[c]) for c in ("node", "copies", "slice"))
            link = x @ x.T >= cosine
            np.fill_diagonal(link, False)
            if not np.asarray(cell["alone"]).all():
                link &= part[:, None] != part[None]
            a, b = np.nonzero(link)
            differ = code[a] ^ code[b]
            fresh = np.ones(len(a), bool)  # a pair counts in the first table that it meets in
            for mask in masks[:int(cell["table"][0].as_py())]:
                fresh &= (differ & mask) != 0
            a, b = a[fresh], b[fresh]
            if len(a):
                first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[a[first]]), pa.array(np.add.reduceat(copies[b], first)),
                     pa.ListArray.from_arrays(pa.array(np.append(first, len(b)), pa.int32()), pa.array(node[b]))
                     if len(a) <= 4 * len(x) else lists(node[b[first]][:, None])], names=["node", "links", "partners"])
                if len(a) > 4 * len(x):  # a dense cell: its links are tied together by labels instead of being listed
                    label = np.arange(len(x))
                    while True:
                        low = label.copy()
                        np.minimum.at(low, a, label[b])
                        low = low[low]
                        if (low == label).all():
                            break
                        label = low
                    tied = np.flatnonzero(label != np.arange(len(x)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[tied]), pa.array(np.zeros(len(tied), np.int64)), lists(node[label[tied]][:, None])],
                        names=["node", "links", "partners"])

    found = staged(cells.join(coded, "node").select("cell", "table", "slice", "alone", "node", "copies", "code", "vector")
                   .repartition("cell").sortWithinPartitions("cell")
                   .mapInArrow(compare, "node long, links long, partners array<long>"), "vector-links")
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("src"), F.explode("partners").alias("dst")))
    labelled = single.select("node", "id", "copies").join(counted, "node", "left").join(groups, "node", "left") \
        .withColumn("_group", F.coalesce("component", "node"))
    smallest = labelled.groupBy("_group").agg(F.min("id").alias("_smallest"))
    by_node = labelled.join(smallest, "_group").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"), "_smallest")
    by_id = good.join(by_node, "node").groupBy("id").agg(F.max("_links").alias("_links"), F.min("_smallest").alias("_smallest"))
    return everyone.join(by_id, F.col("_key") == F.col("id"), "left").select(
        F.col("_key").alias(key), F.coalesce("_links", F.lit(0)).alias("n_links"),
        F.coalesce("_smallest", F.col("_key")).alias("component_id"),
        (F.coalesce("_smallest", F.col("_key")) == F.col("_key")).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicates(read(spark, folder, "embeddings"))
