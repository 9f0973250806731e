"""K-means over integer vectors: exact arithmetic, and a centroid search that skips by mean and deviation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored

#: Steps of one unit of a component, and the most steps on either side of 0: squared distances then fit 64 bits.
SCALE, MOST_STEPS = 256, 1 << 27
#: Bounds are lowered by this share, so that rounding never rejects a centroid that is as near.
SAFETY = 1 - 1e-9


class CentroidSearch:
    """Finds the nearest of some centroids by the equal-average equal-variance inequalities.

    With D components, two vectors are at least (sum of one - sum of the other)² / D
    plus (deviation of one - deviation of the other)² apart, squared. Centroids
    lie in order of their means; a search goes outward from the vector's own
    mean and ends where the first term alone exceeds the best distance.
    """

    def __init__(self, centroids: np.ndarray):
        means = centroids.mean(axis=1)
        order = np.argsort(means, kind="stable")
        edge = np.zeros((1, centroids.shape[1]), np.int64)
        self.size = centroids.shape[1]
        self.centroids = np.concatenate([edge, centroids[order], edge])
        self.means = np.concatenate([[-np.inf], means[order], [np.inf]])
        self.deviations = self.deviation(self.centroids)
        self.numbers = np.concatenate([[-1], order, [-1]])

    @staticmethod
    def deviation(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(vectors - vectors.mean(axis=1, keepdims=True)).sum(axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid (the smaller of equally near ones) and its squared distance."""
        means, deviations = vectors.mean(axis=1), self.deviation(vectors)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.numbers))
        above = np.searchsorted(self.means, means)
        below = above - 1
        searching = np.arange(len(vectors))
        while len(searching):
            down = means[searching] - self.means[below[searching]]
            up = self.means[above[searching]] - means[searching]
            at = np.where(down < up, below[searching], above[searching])
            apart = SAFETY * self.size * np.square(np.minimum(down, up))
            open_ = apart <= best[searching]
            searching, at, apart = searching[open_], at[open_], apart[open_]
            near = apart + SAFETY * np.square(deviations[searching] - self.deviations[at]) <= best[searching]
            row, candidate = searching[near], at[near]
            distance = np.square(vectors[row] - self.centroids[candidate]).sum(axis=1)
            found = self.numbers[candidate]
            better = (distance < best[row]) | ((distance == best[row]) & (found < number[row]))
            best[row[better]], number[row[better]] = distance[better], found[better]
            lower = at == below[searching]
            below[searching[lower]] -= 1
            above[searching[~lower]] += 1
        return number, best


def integer_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """vec_id and ``steps``, the components in steps of 1 / SCALE, of vectors with ``size`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(MOST_STEPS))), F.lit(float(-MOST_STEPS)))).cast("int")
    kept = vectors.filter((F.size("embedding") == size) & F.coalesce(finite, F.lit(False)))
    return kept.select("vec_id", F.transform("embedding", step).alias("steps"))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    count, size = centroids.shape
    shared = points.sparkSession.sparkContext.broadcast(CentroidSearch(centroids))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, size + 1), np.int64)
        for batch in batches:
            vectors = matrix(batch.column("steps"), size)
            np.add.at(total, shared.value.nearest(vectors)[0], np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count)), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = points.select("steps").mapInArrow(sums, "cluster long, sums array<long>").select("cluster", F.posexplode("sums"))
    total = np.zeros((count, size + 1), np.int64)
    for row in parts.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect():  # one row for each centroid's component
        total[row.cluster, row.pos] = row.total
    members = total[:, -1:]
    return np.where(members > 0, total[:, :-1] // np.maximum(members, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int, size: int, rounds: int, seed: int) -> DataFrame:
    """Group vectors (vec_id, embedding) with ``size`` components around ``clusters`` centroids.

    Components become whole steps of 1 / 256, held within ±2**27 steps. The
    centroids start as the vectors with the smallest SHA-256 of "seed:vec_id",
    and move ``rounds`` times to the floor of their vectors' mean. A vector
    belongs to the nearest centroid, of equally near ones to the smaller number.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256, of the
    centroid's components joined by commas. Vectors that are null, of another
    size, or hold null or non-finite components are left out. Repeated rows each
    count; one without vec_id is a first centroid only if there are too few
    others. With fewer vectors than ``clusters`` each is a centroid. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    points = stored(integer_vectors(vectors, size), "points")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(chance.asc_nulls_last(), "steps").limit(clusters).collect()
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r.steps for r in first], np.int64)
    for _ in range(rounds):
        centroids = moved(points, centroids)
    shared = spark.sparkContext.broadcast(CentroidSearch(centroids))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = shared.value.nearest(matrix(batch.column("steps"), size))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    members = stored(points.mapInArrow(assign, schema), "members")
    inertia = {r.cluster: r.total for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # one row a cluster
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    about = spark.createDataFrame(
        [(number, total, sum(inertia.values()), digest(centroids[number].tolist())) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select(*members.columns, *about.columns[1:])
