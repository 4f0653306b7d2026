"""Cluster vectors around centroids, exactly, over blocks with zone maps.

Vectors are rounded to a grid and sorted along a Hilbert curve through the directions in which
the first centroids differ most, so neighbours lie in the same block of rows.  Each block keeps the least and greatest
value of every component.  In each round that box tells which centroids can be the nearest
to any vector in it: one is left out if another is nearer to every point of the box.  The block's vectors are compared
with the remaining ones exactly, in whole numbers.

Vectors of another length and vectors with null or non-finite components are left out.  Components
count as at most 2**19 either way.  Repeated rows count each time.  With fewer
vectors than wanted clusters each vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import cut_lineage

SCALE = 256
LARGEST = 1 << 27
#: Below this, sums of squares are exact in double precision.
EXACT = 1 << 21
BLOCK_ROWS = 256
#: Directions of the curve and bits for each.
AXES = 8
BITS = 8


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where cells (one row each, whole numbers below 2**bits) lie along the Hilbert curve.

    From the highest bit down, each bit of the cell tells how the curve is
    mirrored or turned further down.  What is left is the index in Gray code,
    dealt over the axes.
    """
    x = cells.astype(np.uint64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for k in range(n):
            mirrored = (x[k] & bit) > 0
            swap = np.where(mirrored, np.uint64(0), (x[0] ^ x[k]) & below)
            x[0] ^= np.where(mirrored, below, swap)
            x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    flip = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flip
    index = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            index = index << np.uint64(1) | (x[k] >> np.uint64(level)) & np.uint64(1)
    return index


def to_grid(vectors: DataFrame, size: int) -> DataFrame:
    """vec_id and grid: the usable rows of ``vectors`` (vec_id, embedding) in whole numbers."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("embedding") == size) & F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(wide, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * SCALE))).cast("int"))
    return vectors.where(usable).select("vec_id", whole.alias("grid"))


def first_centroids(grid: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.grid for r in grid.select("grid", order.alias("h")).orderBy("h", "grid").limit(n_clusters).collect()], np.int64)


def zone_blocks(grid: DataFrame, spread: np.ndarray, size: int) -> DataFrame:
    """Blocks of neighbouring vectors: ids, data, and the least and greatest of each component.

    The curve runs through the main directions of the vectors ``spread``.
    """
    middle = spread.mean(axis=0)
    axes = np.linalg.svd(spread - middle, full_matrices=False)[2][:AXES]
    reach = 1 + 1.5 * np.abs((spread - middle) @ axes.T).max(axis=0)
    kind = grid.schema["vec_id"].dataType.simpleString()

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(-1, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (matrix(batch.column(1)) - middle) @ axes.T / reach
            cells = np.clip((at + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
            index = hilbert_index(cells, BITS) ^ np.uint64(1 << 63)
            yield pa.record_batch([pa.array(index.view(np.int64)), *batch.columns], ["place", "vec_id", "grid"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ids = matrix(batch.column(1)), batch.column(0)
            first = np.arange(0, len(data), BLOCK_ROWS)
            if not len(first):
                continue
            offsets = np.append(first, len(data)).astype(np.int32)
            boxes = [np.minimum.reduceat(data, first), np.maximum.reduceat(data, first)]
            yield pa.record_batch([pa.ListArray.from_arrays(offsets, ids),
                                   pa.array([data[k:k + BLOCK_ROWS].tobytes() for k in first], pa.binary()),
                                   *(pa.array([row.tobytes() for row in box], pa.binary()) for box in boxes)],
                                  ["ids", "data", "low", "high"])

    # The id comes second, so equal vectors can be split between tasks.
    return (grid.mapInArrow(place, f"place long, vec_id {kind}, grid array<int>")
            .repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place").select("vec_id", "grid")
            .mapInArrow(pack, f"ids array<{kind}>, data binary, low binary, high binary"))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box (a row of ``low`` and ``high``), which centroids can be the nearest to a point in it."""
    squares = (centroids**2).sum(axis=1)
    middle = (low + high) / 2
    near = np.argmin(squares - 2 * middle @ centroids.T, axis=1)
    toward = centroids - centroids[near][:, None, :]
    gain = np.maximum(low[:, None, :] * toward, high[:, None, :] * toward).sum(axis=2)
    behind = squares - squares[near][:, None] - 2 * gain
    return behind <= 1e-9 * (squares + squares[near][:, None] + np.abs(gain))


def nearest(data: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each vector's nearest centroid, of equals the first, and the squared distance."""
    if max(np.abs(data).max(), np.abs(centroids).max()) < EXACT:
        x, c = data.astype(float), centroids.astype(float)
        distance = (x**2).sum(axis=1)[:, None] - 2 * x @ c.T + (c**2).sum(axis=1)
    else:
        distance = np.stack([((data - c)**2).sum(axis=1) for c in centroids], axis=1)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(data)), best].astype(np.int64)


def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and squared distances of each block in ``batch``."""
    size = centroids.shape[1]
    low, high = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.int32).reshape(-1, size).astype(float) for k in (2, 3))
    fits = np.concatenate([candidates(low[k:k + 64], high[k:k + 64], centroids.astype(float)) for k in range(0, len(low), 64)] or [low])
    for k in range(batch.num_rows):
        data = np.frombuffer(batch.column(1)[k].as_buffer(), np.int32).reshape(-1, size).astype(np.int64)
        some = np.flatnonzero(fits[k])
        best, distance = nearest(data, centroids[some])
        yield batch.column(0)[k].values, data, some[best], distance


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Exact sums of vectors, counts and summed distances per cluster; tasks send one row per cluster and component."""
    n, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, size + 1), np.int64)
        inertia = [0] * n
        for batch in batches:
            for _, data, cluster, distance in assign(batch, centroids):
                np.add.at(total[:, :size], cluster, data)
                total[:, size] += np.bincount(cluster, minlength=n)
                for c in np.unique(cluster):
                    inertia[c] += sum(distance[cluster == c].tolist())
        used = np.flatnonzero(total[:, size])
        rows = [(int(c), k, int(total[c, k])) for c in used for k in range(size + 1)] + [(int(c), size + 1, inertia[c]) for c in used]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([],) * 3, (pa.int32(), pa.int32(), pa.decimal128(38)))],
                              ["cluster", "part", "total"])

    rows = (blocks.mapInArrow(run, "cluster int, part int, total decimal(38,0)")
            .groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros((n, size + 2), object)
    for row in rows:
        sums[row.cluster, row.part] = int(row.total)
    return sums[:, :size], sums[:, size], list(sums[:, size + 1])


def cluster_vectors(vectors: DataFrame, n_clusters: int = 40, rounds: int = 5, seed: int = 2, size: int = 64) -> DataFrame:
    """One row per usable row of ``vectors`` (vec_id, embedding).

    vec_id, cluster, distance (squared, to its centroid), cluster_inertia and
    inertia (sums of distances, at most the greatest long), centroid_sha256 (of the centroid's components).
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    grid = to_grid(vectors, size)
    centroids = first_centroids(grid, n_clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = cut_lineage(zone_blocks(grid, centroids, size))
    for _ in range(rounds):
        sums, counts, _ = cluster_sums(blocks, centroids)
        centroids = np.array([[int(x) // int(n) for x in total] if n else list(old) for total, n, old in zip(sums, counts, centroids)], np.int64)
    inertia = cluster_sums(blocks, centroids)[2]
    whole, each = min(sum(inertia), 2**63 - 1), np.array([min(x, 2**63 - 1) for x in inertia], np.int64)
    names = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in assign(batch, centroids):
                yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(each[cluster]),
                                       pa.array(np.full(len(cluster), whole, np.int64)), names.take(pa.array(cluster))],
                                      ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(label, schema)
