"""Exact k-means over vectors of 64 components, by bit planes.

Components become integers in two's complement.  Bit ``i`` of all 64 components is packed
into one 64-bit word, the vector's plane ``i``.  The dot product of two vectors is then a
weighted sum of the number of bits that their planes share, over all pairs of planes, so
distances are exact and a tie is a tie.

Planes are packed once and kept as Parquet.  In each round a task adds up its vectors of every
cluster, so only one row for each cluster and task is shuffled, and only one for each cluster is collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import work_dir
from stationpulse.sources.tables import read_table

WIDTH = 64
SCALE = 1024
#: Largest size of an integer component: 64 squared differences of such still fit a long.
LIMIT = 1 << 27
BATCH = 8192


def pack_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes of integer vectors, lowest bit first: ``(n, 64)`` integers to ``(n, bits)`` words."""
    planes = [np.packbits(((values >> i) & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for i in range(bits)]
    return np.hstack(planes) if len(values) else np.zeros((0, bits), "<u8")


def _weights(bits: int) -> list[int]:
    return [1 << i for i in range(bits - 1)] + [-(1 << (bits - 1))]


def dot(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact dot products of packed vectors with one packed vector, or row by row."""
    total = np.zeros(len(planes), np.int64)
    weights = _weights(planes.shape[1])
    for i, a in enumerate(weights):
        for j, b in enumerate(weights):
            total += a * b * np.bitwise_count(planes[:, i] & other[..., j]).astype(np.int64)
    return total


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sums of each component over packed vectors."""
    bits = np.unpackbits(np.ascontiguousarray(planes.T).view(np.uint8).reshape(planes.shape[1], len(planes), 8), axis=2, bitorder="little")
    return np.array(_weights(planes.shape[1])) @ bits.sum(axis=1, dtype=np.int64)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of a tie) and the squared distance to it."""
    packed = pack_planes(centroids, planes.shape[1])
    own = dot(planes, planes)
    distances = np.stack([own - 2 * dot(planes, c) + int(c64 @ c64) for c, c64 in zip(packed, centroids, strict=True)])
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(planes))]


def _unpack(column: pd.Series, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u8").reshape(-1, bits)


def _cluster_sums(packed: DataFrame, centroids: np.ndarray, bits: int) -> list[tuple[int, int, int, list[int]]]:
    """For each cluster with members: its number, size, summed distance and component sums."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, far = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), WIDTH), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                planes = _unpack(batch["planes"].iloc[at : at + BATCH], bits)
                cluster, distance = nearest(planes, centroids)
                for k in np.unique(cluster):
                    own = cluster == k
                    count[k] += own.sum()
                    far[k] += distance[own].sum()
                    sums[k] += component_sums(planes[own])
        table = np.column_stack((np.arange(len(centroids)), count, far, sums))[count > 0]
        yield pd.DataFrame(table, columns=names)

    names = ["cluster", "n", "distance", *(f"c{i}" for i in range(WIDTH))]
    rows = packed.select("planes").mapInPandas(add_up, ", ".join(f"{n} long" for n in names))
    rows = rows.groupBy("cluster").agg(*(F.sum(n).alias(n) for n in names[1:])).collect()
    return [(r[0], r[1], r[2], list(r[3:])) for r in rows]


def pack_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Usable rows of ``vec_id`` and ``embedding`` as packed planes, and the number of planes."""
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") == WIDTH) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LIMIT // SCALE)))
    widest = usable.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0] or 0.0
    bits = int(widest * SCALE + 1).bit_length() + 1

    @F.pandas_udf("binary")
    def pack(embedding: pd.Series) -> pd.Series:
        if embedding.empty:
            return pd.Series([], dtype=object)
        planes = pack_planes(np.floor(np.stack(embedding) * SCALE).astype(np.int64), bits)
        return pd.Series([row.tobytes() for row in planes])

    path = work_dir(spark, "planes")
    usable.select("vec_id", pack("embedding").alias("planes")).write.parquet(path)
    return spark.read.parquet(path), bits


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign each usable vector (``vec_id``, ``embedding``) to one of at most ``clusters`` centroids.

    Components ``x`` become ``floor(1024 x)``.  The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``; each round moves a centroid to the floored mean of its
    vectors, and a centroid without vectors stays.

    Returns ``vec_id``, ``cluster``, its squared ``distance``, ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256``.  Left out are vectors that are null, have
    another width or hold a null, non-finite or huge component (from 2^17 up, where distances exceed a long).
    Repeated rows count each; a null ``vec_id`` counts as an empty one; fewer vectors than
    ``clusters`` give as many centroids as there are vectors; an empty table gives no rows.
    """
    packed, bits = pack_vectors(vectors)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(key, "planes").limit(clusters).select("planes").collect()
    centroids = np.array([component_sums(np.frombuffer(r[0], "<u8").reshape(1, bits)) for r in first], np.int64).reshape(-1, WIDTH)
    for _ in range(rounds if first else 0):
        moved = centroids.copy()
        for k, n, _, sums in _cluster_sums(packed, centroids, bits):
            moved[k] = [s // n for s in sums]
        if (moved == centroids).all():
            break
        centroids = moved
    inertia = np.zeros(len(centroids), np.int64)
    for k, _, distance, _ in _cluster_sums(packed, centroids, bits) if first else ():
        inertia[k] = distance
    digests = np.array([sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)

    @F.pandas_udf("cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    def assign(planes: pd.Series) -> pd.DataFrame:
        parts = [nearest(_unpack(planes.iloc[at : at + BATCH], bits), centroids) for at in range(0, len(planes), BATCH)]
        cluster = np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)])
        return pd.DataFrame({
            "cluster": cluster, "distance": np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)]),
            "cluster_inertia": inertia[cluster], "inertia": inertia.sum(), "centroid_sha256": digests[cluster]})

    return packed.select("vec_id", assign("planes").alias("found")).select("vec_id", "found.*")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters over the table ``embeddings``."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
