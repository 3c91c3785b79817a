"""Exact k-means over vectors that lie in blocks along a space-filling curve.

The components become whole numbers, so sums and distances are exact and a rerun gives the same
clusters.  The vectors are sorted along a Hilbert curve once and packed into blocks, each with the
box of its least and greatest components.  In each round the box tells which centroids can be
nearest to any vector of the block; only these are compared, and a block with a single one is
counted whole, without a look at its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import long_array
from ledgerlens.llm.samples import least_draws
from ledgerlens.session import reliable_checkpoint, ship_package
from ledgerlens.sources.tables import read_table

SIZE = 64  # components of a vector
CLUSTERS, ROUNDS, SEED = 8, 10, 3
SCALE = 1024
LARGEST = 1 << 27  # components beyond it count as this much, so that distances fit 64 bits
BLOCK = 256  # vectors
AXES, BITS = 12, 5  # of the curve's grid
SAMPLE = 4096  # vectors that set the grid, which changes the speed but no result


class Grid(NamedTuple):
    """The cells that the curve runs through: the axes along which vectors spread most, and their steps."""

    axes: np.ndarray
    steps: np.ndarray  # for each axis, where its next cells begin

    @classmethod
    def over(cls, points: np.ndarray) -> Grid:
        axes = np.argsort(-points.std(axis=0), kind="stable")[:AXES]
        return cls(axes, np.quantile(points[:, axes], np.arange(1, 1 << BITS) / (1 << BITS), axis=0).T)

    def places(self, points: np.ndarray) -> np.ndarray:
        """The place of each point along the curve."""
        return hilbert(np.stack([np.searchsorted(s, points[:, a], side="right") for a, s in zip(self.axes, self.steps)], axis=1), BITS)


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along the Hilbert curve of each cell, a row of coordinates below 2 ** bits.

    Level by level, from the coarsest, the cube that holds the cell is turned so that its curve starts
    at the origin; the coordinates are then read as a Gray code.
    """
    x, n = cells.T.astype(np.int64), cells.shape[1]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(n):
            upper = x[axis] >> level & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[axis] ^= swap
            x[0] ^= np.where(upper, below, swap)
    place, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            parity ^= x[axis] >> level & 1
            place = place << 1 | parity
    return place


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to a point between ``low`` and ``high``.

    Each is compared with the one nearest to the middle of the box: at the corner that favours it
    most, it must be at least as near.
    """
    best = centroids[((2 * centroids - low - high) ** 2).sum(axis=1).argmin()]
    apart = centroids - best
    gain = (best ** 2).sum() - (centroids ** 2).sum(axis=1) + 2 * np.maximum(low * apart, high * apart).sum(axis=1)
    return np.flatnonzero(gain >= 0)


def _numbers(cells: pa.Array, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), kind).reshape(-1, SIZE).astype(np.int64)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """Columns vec_id and point: the vectors with SIZE components, none null or infinite, in whole numbers."""
    ship_package()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), SIZE))
            values = pc.list_flatten(batch["embedding"]).to_numpy(zero_copy_only=False).astype(float).reshape(-1, SIZE)
            whole = np.isfinite(values).all(axis=1)
            points = np.clip(np.floor(SCALE * values[whole]), -LARGEST, LARGEST).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(whole)), pa.array([p.tobytes() for p in points], pa.binary())], ["vec_id", "point"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(convert, "vec_id long, point binary")


def drawn(points: DataFrame, size: int, seed: int) -> np.ndarray:
    """The first ``size`` points of a fixed shuffle, in its order; those without a vec_id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    draw = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    shuffled = points.select(F.lit(0).alias("all"), F.coalesce(draw, F.lit(1 << 60)).alias("draw"), F.coalesce(digest, F.lit("none")).alias("digest"), "point")
    chosen = sorted((row["digest"], row["point"]) for row in least_draws(shuffled, "all", size).collect())
    return np.array([np.frombuffer(point, np.int32) for _, point in chosen], np.int64).reshape(-1, SIZE)


def curve_blocks(points: DataFrame, grid: Grid) -> DataFrame:
    """The points in blocks of up to BLOCK along the curve: vec_ids, points, and the box and sum of the points.

    Equal points are dealt to several partitions if there are many.
    """
    ship_package()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, long_array(grid.places(_numbers(batch["point"])))], [*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                own = _numbers(part["point"])
                rows.append((part["vec_id"].to_pylist(), own.astype(np.int32).tobytes(), *(x.astype(np.int64).tobytes() for x in (own.min(axis=0), own.max(axis=0), own.sum(axis=0)))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    names, kinds = ["vec_ids", "points", "low", "high", "total"], [pa.list_(pa.int64()), *[pa.binary()] * 4]
    dealt = points.mapInArrow(place, "vec_id long, point binary, place long").withColumn("row", F.monotonically_increasing_id())
    return dealt.repartitionByRange("place", "row").sortWithinPartitions("place", "row").select("vec_id", "point").mapInArrow(
        pack, "vec_ids array<long>, points binary, low binary, high binary, total binary")


def _compared(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[dict, np.ndarray]]:
    """Each block with the centroids that can be nearest to its vectors."""
    for batch in batches:
        for low, high, block in zip(_numbers(batch["low"], np.int64), _numbers(batch["high"], np.int64), batch.to_pylist()):
            yield block, candidates(low, high, centroids)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the place of the nearest centroid, the first of equals, and its squared distance."""
    distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    return distances.argmin(axis=1), distances.min(axis=1)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round; one without vectors stays."""
    ship_package()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), SIZE + 1), np.int64)
        for block, near in _compared(batches, centroids):
            if len(near) == 1:
                sums[near[0]] += np.append(np.frombuffer(block["total"], np.int64), len(block["vec_ids"]))
            else:
                points = np.frombuffer(block["points"], np.int32).reshape(-1, SIZE).astype(np.int64)
                own = near[nearest(points, centroids[near])[0]]
                for cluster in np.unique(own):
                    sums[cluster] += np.append(points[own == cluster].sum(axis=0), (own == cluster).sum())
        cluster, part = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([long_array(x.ravel()) for x in (cluster, part, sums)], ["cluster", "part", "sum"])

    sums = [[0] * (SIZE + 1) for _ in centroids]
    for row in blocks.mapInArrow(add, "cluster long, part long, sum long").groupBy("cluster", "part").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect():
        sums[row["cluster"]][row["part"]] = int(row["sum"])
    return np.array([[s // n for s in own] if n else old for (*own, n), old in zip(sums, centroids.tolist())], np.int64)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Columns vec_id, cluster and distance (squared) for each usable row of ``vectors``, and the centroids.

    vectors: columns vec_id and embedding.  Rows whose embedding is null, has another size or a
    component that is null or infinite are left out.  Repeated rows count as often as they occur.
    With fewer vectors than clusters there are as many clusters as vectors, so none for an empty table.
    """
    ship_package()
    points = whole_numbers(vectors)
    sample = drawn(points, max(SAMPLE, clusters), seed)
    centroids = sample[:clusters]
    schema = "vec_id long, cluster int, distance long"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema), centroids
    blocks = reliable_checkpoint(curve_blocks(points, Grid.over(sample)))
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, near in _compared(batches, centroids):
            own, distance = nearest(np.frombuffer(block["points"], np.int32).reshape(-1, SIZE).astype(np.int64), centroids[near])
            yield pa.RecordBatch.from_arrays([pa.array(block["vec_ids"], pa.int64()), pa.array(near[own].astype(np.int32)), long_array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, schema), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector of the table ``embeddings``, with how tight the clusters are."""
    assigned, centroids = cluster(read_table(spark, folder, "embeddings"))
    assigned = reliable_checkpoint(assigned)
    tight = {row["cluster"]: int(row["sum"]) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    told = [(i, tight.get(i, 0), sum(tight.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    summary = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
