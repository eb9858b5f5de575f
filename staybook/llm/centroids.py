"""Clustering around centroids, with the nearest one found by a threshold.

Each dimension has the centroids in order of their component there. From where
a vector's own component falls, the lists are walked outward, all dimensions in
step, and every centroid met is compared exactly. A centroid not met yet lies
beyond the frontier in every dimension, so its squared distance is at least the
sum of the squared frontier distances. Once that sum exceeds the best distance
found, the search ends; at equality it goes on, as a tie may have a smaller
number.

All arithmetic is on whole numbers, so results do not depend on how the rows
are split among tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.llm.tables import read, staged
from staybook.llm.vectors import matrix

FAR = np.int64(1) << np.int64(40)
MOST = 1 << 26  # scaled components below this keep squared distances of 64 dimensions within 64 bits
BLOCK = 4096


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the
    smaller number at a tie."""
    count, width = centroids.shape
    lists = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, lists, 0)
    # one place beyond each end, which is never nearer than a centroid
    lists = np.vstack([lists[:1], lists, lists[:1]])
    dims = np.arange(width)
    up = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dims], 1) + 1
    down = up - 1
    values = np.vstack([np.full((1, width), -FAR), values, np.full((1, width), FAR)])
    owner = np.full(len(vectors), count)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    seen = np.zeros((len(vectors), count), bool)
    open_rows = np.arange(len(vectors))
    for _ in range(count):
        x = vectors[open_rows]
        above = values[up, dims] - x
        below = x - values[down, dims]
        frontier = np.minimum(above, below)
        going = (frontier * frontier).sum(1) <= best[open_rows]
        if not going.all():
            open_rows, up, down, above, below = (a[going] for a in (open_rows, up, down, above, below))
        if not len(open_rows):
            break
        rising = above < below
        met = np.zeros((len(open_rows), count), bool)
        np.put_along_axis(met, lists[np.where(rising, up, down), dims], True, 1)
        met &= ~seen[open_rows]
        seen[open_rows] |= met
        for number in np.flatnonzero(met.any(0)):
            rows = open_rows[met[:, number]]
            gap = vectors[rows] - centroids[number]
            distance = (gap * gap).sum(1)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < owner[rows]))
            best[rows[nearer]], owner[rows[nearer]] = distance[nearer], number
        up, down = up + rising, down - ~rising
    return owner, best


def scaled(vectors: DataFrame, key: str, vector: str, width: int, scale: int) -> DataFrame:
    """`id, vector` with whole components `floor(scale * x)`."""
    value = F.col(vector).cast("array<double>")
    fits = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < MOST))
    return vectors.select(F.col(key).alias("id"), value.alias("vector")) \
        .where((F.size("vector") == width) & fits) \
        .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def _blocks(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, matrix(part.column(1)).astype(np.int64)


def clustered(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64,
              scale: int = 1024, clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """`key, cluster, distance` for every vector, and the centroids.

    The vectors whose hashed key and `seed` come first start as centroids. In
    each round every vector goes to its nearest centroid, which then becomes the
    mean of its vectors, rounded down in each component; a centroid without
    vectors stays.

    Vectors that are null, have another width or hold null, NaN or infinite
    components are left out, as are those with a component of 2**26 or more after
    scaling, whose distances do not fit. Rows that repeat a key count each; a
    null key is the last to start a centroid. With fewer vectors than `clusters`
    there is one centroid for each, and an empty table gives none."""
    rows = staged(scaled(vectors, key, vector, width, scale), "scaled-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)

    def totals(batches):
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for _, block in _blocks(batches):
            owner, _ = nearest(block, centroids)
            counts += np.bincount(owner, minlength=len(centroids))
            for number in np.unique(owner):
                sums[number] += block[owner == number].sum(0)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"])

    for _ in range(rounds if len(centroids) else 0):
        # one row for each centroid and dimension comes back
        means = rows.mapInArrow(totals, "cluster int, n long, sums array<long>") \
            .select("cluster", "n", F.posexplode("sums").alias("dim", "part")) \
            .groupBy("cluster", "dim").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect()
        moved = centroids.copy()
        for r in means:
            moved[r["cluster"], r["dim"]] = r["total"] // r["n"]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches):
        for part, block in _blocks(batches):
            owner, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(owner, pa.int32()), pa.array(distance)], names=[key, "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with how tight each cluster and the whole
    clustering are and a digest of the cluster's centroid."""
    assigned, centroids = clustered(read(spark, folder, "embeddings"))
    assigned = staged(assigned, "clustered-vectors")
    tightness = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    total = sum(tightness.values())
    digests = [(i, tightness.get(i, 0), total, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(centroids.tolist())]
    about = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
