"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (sign flips and Hadamard
transforms) and hashed to the axis it then lies closest to. A bucket is named by
the axes of several rotations; vectors also visit the buckets that their
second-closest axes name (multiprobe). Only vectors that share a bucket are
compared. The more vectors there are, the more rotations name a bucket, so
buckets stay small and the work grows with the rows, not with their square.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.batches import map_batches
from quoteflow.llm.linking import components, deal, saved
from quoteflow.llm.words import mix

# Unrelated vectors that may share a bucket with a vector by chance, per table.
CHANCE = 0.5
# Tables for each rotation that names a bucket. At a cosine of 0.98 a pair shares no
# bucket with a probability below 1e-5, measured for 24 to 1,024 dimensions.
TABLES_PER_HASH = 3
# Larger buckets are compared chunk by chunk; small ones share a task's group of rows.
CHUNK_ROWS = 512
BUNDLE_ROWS = 8192


def _padded(width: int) -> int:
    return 1 << max(1, (width - 1).bit_length())


def hash_count(width: int, rows: int) -> int:
    """Rotations that name a bucket, so that unrelated vectors seldom meet in one."""
    hashes = 2
    while rows * (1 + hashes) ** 2 > CHANCE * (2 * _padded(width)) ** hashes:
        hashes += 1
    return hashes


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows; their length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.concatenate((x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]), axis=2).reshape(len(x), n)
        half *= 2
    return x


def _closest_axes(x: np.ndarray) -> list[np.ndarray]:
    """The closest and second-closest signed axis of each row."""
    rows, length, axes = np.arange(len(x)), np.abs(x), []
    for _ in range(2):
        at = length.argmax(1)
        axes.append((2 * at + (x[rows, at] < 0)).astype(np.uint64))
        length[rows, at] = -1
    return axes


def bucket_keys(vectors: np.ndarray, labels: np.ndarray, hashes: int) -> np.ndarray:
    """Keys of the buckets that each vector visits, 1 + `hashes` for each table in turn."""
    n, width = vectors.shape
    size = _padded(width)
    padded = np.zeros((n, size))
    padded[:, :width] = vectors
    draw, keys = np.random.default_rng(size), []
    seed = mix(labels.astype(np.int64).view(np.uint64) * np.uint64(64) + np.uint64(width))
    for table in range(TABLES_PER_HASH * hashes):
        axes = []
        for _ in range(hashes):
            x = padded
            for _ in range(3):
                x = hadamard(x * draw.choice((-1.0, 1.0), size))
            axes.append(_closest_axes(x))
        for other in range(-1, hashes):            # -1: the closest axis of every rotation
            key = mix(seed + np.uint64(table))
            for i, found in enumerate(axes):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + found[int(i == other)])
            keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def _unit(vector: np.ndarray) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is zero or not finite."""
    vector = vector.astype(np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector / largest                      # no overflow or underflow in the squares
    return vector / np.sqrt(vector @ vector)


def _first_shared(keys: np.ndarray, a: np.ndarray, b: np.ndarray, bucket: int, probes: int) -> np.ndarray:
    """Which of the pairs (a, b) share no bucket with a smaller key: each pair counts in one bucket."""
    left = np.arange(len(a))
    for at in range(0, keys.shape[1], probes):
        x, y = keys[a[left], at:at + probes, None], keys[b[left], None, at:at + probes]
        left = left[~((x == y) & (x < bucket)).any((1, 2))]
    return left


def _links(vectors: np.ndarray, keys: np.ndarray, first: int, bucket: int, probes: int, threshold: float) -> np.ndarray:
    """Matrix of the links that count in a cell. The first rows meet the others, or, if there are none, each other."""
    if first < len(vectors):
        a, b = np.nonzero(vectors[:first] @ vectors[first:].T >= threshold)
        b += first
    else:
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    counted = _first_shared(keys, a, b, bucket, probes)
    near = np.zeros((len(vectors), len(vectors)), bool)
    near[a[counted], b[counted]] = near[b[counted], a[counted]] = True
    return near


def _least_reachable(near: np.ndarray) -> np.ndarray:
    """The least row that each row reaches along links."""
    label = np.arange(len(near))
    while True:
        spread = np.minimum(label, np.where(near, label, len(near)).min(1))
        spread = spread[spread]
        if (spread == label).all():
            return label
        label = spread


def _compare(threshold: float, rows: int, part: str):
    def compare(bundle: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector within each cell of the bundle, and a partner that connects it."""
        bundle = bundle.sort_values(["component", "i", "j", "side", "node"])
        cell = bundle[["component", "i", "j"]].to_numpy()
        ids, side = bundle["node"].to_numpy(), bundle["side"].to_numpy()
        raw, buckets = bundle["vector"].to_numpy(), bundle["buckets"].to_numpy()
        edges = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(1)) + 1), len(cell)]
        out = [np.zeros((3, 0), np.int64)]
        for start, end in zip(edges, edges[1:]):
            vectors = np.stack([_unit(np.frombuffer(v, part)) for v in raw[start:end]])
            bucket, i, j = cell[start]
            first = end - start if i == j else int((side[start:end] == 0).sum())
            if i != j and first in (0, end - start):
                continue                           # one of the two chunks is empty
            near = _links(vectors, np.stack(buckets[start:end]), first, bucket,
                          1 + hash_count(vectors.shape[1], rows), threshold)
            linked = near.any(1)
            if linked.any():
                node = ids[start:end]
                out.append(np.stack([node, near.sum(1), node[_least_reachable(near)]])[:, linked])
        return pd.DataFrame(dict(zip(("node", "links", "root"), np.concatenate(out, 1))))
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least `threshold`.

    Comes in: vec_id, embedding, label. Vectors that are null, empty, zero or hold
    null or non-finite parts, and rows without label or vec_id, link with
    nothing; vectors of different lengths are never compared. Every row gives one
    row; rows should not repeat a vec_id. The lower the threshold, the more pairs
    close to it are missed.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (vec_id is its component_id).
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    rows = vectors.count()
    part = "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"

    def start():
        def step(batch):
            out = {"id": [], "vector": [], "buckets": []}
            by_width: dict[int, list] = {}
            for key, vector, label in zip(batch["vec_id"], batch["embedding"], batch["label"]):
                if key is None or label is None or not vector or None in vector:
                    continue
                vector = np.array(vector, part)
                if (unit := _unit(vector)) is not None:
                    by_width.setdefault(len(vector), []).append((key, vector.tobytes(), unit, label))
            for width, group in by_width.items():
                ids, raw, units, labels = zip(*group)
                out["id"] += ids
                out["vector"] += raw
                out["buckets"] += bucket_keys(np.stack(units), np.array(labels), hash_count(width, rows)).tolist()
            return out
        return step

    hashed = saved(map_batches(vectors, "id long, vector binary, buckets array<long>", start), "embeddings")
    visits = hashed.select(F.col("id").alias("node"), F.explode("buckets").alias("component"))
    sizes = saved(visits.groupBy("component").agg(F.count("*").alias("n")).where("n > 1"), "embeddings")
    dealt = sizes.agg(F.sum(F.col("n") * F.ceil(F.col("n") / CHUNK_ROWS))).first()[0] or 0
    bundle = F.pmod(F.xxhash64("component", "i", "j"), F.lit(int(dealt) // BUNDLE_ROWS + 1))
    cells = deal(visits.join(sizes, "component"), CHUNK_ROWS).join(hashed.withColumnRenamed("id", "node"), "node")
    found = saved(cells.groupBy(bundle.alias("bundle")).applyInPandas(
        _compare(threshold, rows, part), "node long, links long, root long"), "embeddings")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = groups.join(links, "node")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(linked, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
