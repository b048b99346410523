"""Centroid clustering of vectors in exact integers, with Ptolemaic lower bounds.

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives

    |x c| >= ||x p| * |c q| - |x q| * |c p|| / |p q|

The distances of all vectors to the pivots are worked out once and stored with
them, those of a centroid once a round, so a bound costs no pass over the
components. A centroid whose bound is beyond the nearest distance found so far
can't win; for all others the squared distance is computed in whole numbers.
Bounds are lowered by more than the rounding of their floats can be.

Components are numbers scaled by ``SCALE`` and rounded down. A round sends the
driver only sums and counts per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import checkpointed, read_corpus

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
#: Scaled components lie within this bound, so that squared distances fit into a long.
LIMIT = 1 << 27
#: The first centroids serve as pivots, in this number at most.
PIVOTS = 6
#: Vectors compared at a time.
BLOCK = 4096
#: How much of a bound may be due to rounding, by a wide margin: a part of the products and of the bound itself.
SLACK = 1e-12


def whole_components(embedding: Column, components: int = COMPONENTS) -> Column:
    """The scaled components as longs; null for a vector of another length, or with a component that is null, not finite or beyond the limit."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * SCALE)
    fits = (F.size(embedding) == components) & F.forall(scaled, lambda x: F.coalesce((x >= -LIMIT) & (x < LIMIT), F.lit(False)))
    return F.when(fits, F.transform(F.when(fits, scaled), lambda x: F.floor(x)))


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = vectors - centre
    return np.einsum("ij,ij->i", gap, gap)


class Pivots:
    """Fixed pivots, and the pairs of them that lie apart."""

    def __init__(self, points: np.ndarray):
        self.points = points
        apart = self.distances(points)
        self.pairs = [(i, j) for i, j in combinations(range(len(points)), 2) if apart[i, j] > 0]
        self.apart = apart

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """The distance of each vector to each pivot."""
        return np.sqrt(np.stack([squared_distances(vectors, p) for p in self.points], axis=1).astype(float))

    def lower_bounds(self, near: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Bounds on the distances to one centroid, for vectors and a centroid with the given pivot distances."""
        bounds = np.zeros(len(near))
        for i, j in self.pairs:
            left, right = near[:, i] * centre[j], near[:, j] * centre[i]
            np.maximum(bounds, (np.abs(left - right) - SLACK * (left + right)) / self.apart[i, j], out=bounds)
        return bounds * (1 - SLACK)


def nearest(vectors: np.ndarray, near: np.ndarray, centres: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, the smaller number if equally near, its squared distance, and how many were computed."""
    bounds = np.stack([pivots.lower_bounds(near, c) for c in pivots.distances(centres)], axis=1)
    best, least, computed = np.full(len(vectors), len(centres)), np.full(len(vectors), np.iinfo(np.int64).max), 0
    # The most promising centroid of each vector goes first, as its distance lets most others be skipped.
    order = np.argsort(bounds, axis=1, kind="stable")
    for turn in range(len(centres)):
        numbers = order[:, turn]
        open_ = np.flatnonzero(np.square(bounds[np.arange(len(vectors)), numbers]) * (1 - SLACK) <= least)
        if not len(open_):
            break
        computed += len(open_)
        gap = vectors[open_] - centres[numbers[open_]]
        own = np.einsum("ij,ij->i", gap, gap)
        wins = (own < least[open_]) | (own == least[open_]) & (numbers[open_] < best[open_])
        best[open_[wins]], least[open_[wins]] = numbers[open_[wins]], own[wins]
    return best, least, computed


def _blocks(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the stored vectors: the rows, their components and their pivot distances."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, *(np.asarray(part[c].flatten()).reshape(len(part), -1) for c in ("components", "near"))


def with_pivot_distances(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """``vectors`` (``vec_id``, ``components``) with ``near``, their distances to the pivots."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                near = pivots.distances(np.asarray(part["components"].flatten()).reshape(len(part), -1))
                starts = np.arange(len(part) + 1, dtype=np.int32) * near.shape[1]
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["components"], pa.ListArray.from_arrays(pa.array(starts), pa.array(near.ravel()))], ["vec_id", "components", "near"])

    return vectors.select("vec_id", "components").mapInArrow(measure, f"vec_id {kind}, components array<long>, near array<double>")


def moved_centroids(stored: DataFrame, centres: list[list[int]], pivots: Pivots) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down by component; one without vectors stays."""
    now = np.array(centres, np.int64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors, near in _blocks(batches, now.shape[1]):
            cluster = nearest(vectors, near, now, pivots)[0]
            for k in np.unique(cluster).tolist():
                own = vectors[cluster == k]
                yield pa.RecordBatch.from_pydict({"cluster": [k], "n": [len(own)], "total": [own.sum(axis=0).tolist()]}, pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))

    parts = stored.mapInArrow(sums, "cluster int, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(20,0)")).alias(f"t{i}") for i in range(now.shape[1])]
    moved = [list(c) for c in centres]
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect():
        moved[row.cluster] = [int(row[f"t{i}"]) // row.n for i in range(now.shape[1])]
    return moved


def first_centroids(vectors: DataFrame, clusters: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, in that order; equal ids by their components."""
    drawn = vectors.select(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).alias("draw"), "components")
    return [row.components for row in drawn.orderBy(F.asc_nulls_last("draw"), "components").limit(clusters).collect()]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS) -> DataFrame:
    """Clusters of ``vectors`` (``vec_id``, ``embedding``) after ``rounds`` rounds of assigning and averaging.

    One row per vector: ``vec_id``, ``cluster``, ``distance`` (squared, to the final
    centroid), ``cluster_inertia``, ``inertia`` (its sum over the cluster and over
    all) and ``centroid_sha256``, a digest of the centroid's components.

    Left out are null vectors, those of another length, and those with a
    component that is null, not finite, or at 2,097,152 and beyond, whose squared
    distances no long can hold. Fewer vectors than ``clusters`` give fewer
    clusters. Repeated rows each count; other columns are not read.
    """
    whole = vectors.select("vec_id", whole_components(F.col("embedding"), components).alias("components")).where(F.col("components").isNotNull())
    centres = first_centroids(whole, clusters)
    shape = f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not centres:
        return whole.sparkSession.createDataFrame([], f"{shape}, cluster_inertia long, inertia long, centroid_sha256 string")
    pivots = Pivots(np.array(centres[:PIVOTS], np.int64))
    stored = checkpointed(with_pivot_distances(whole, pivots))
    for _ in range(rounds):
        centres = moved_centroids(stored, centres, pivots)
    final = np.array(centres, np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own, near in _blocks(batches, components):
            cluster, distance, _ = nearest(own, near, final, pivots)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = checkpointed(stored.mapInArrow(assign, shape))
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    rows = [(k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()) for k in sorted(inertia)]
    facts = F.array(*(F.struct(F.lit(k).alias("cluster"), F.lit(own).cast("long").alias("own"), F.lit(total).cast("long").alias("total"), F.lit(digest).alias("digest")) for k, own, total, digest in rows))
    fact = F.element_at(F.filter(facts, lambda f: f["cluster"] == F.col("cluster")), 1)
    return assigned.select("vec_id", "cluster", "distance", fact["own"].alias("cluster_inertia"), fact["total"].alias("inertia"), fact["digest"].alias("centroid_sha256"))


def run_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector in the embeddings table."""
    return cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
