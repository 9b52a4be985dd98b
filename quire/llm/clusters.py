"""Centroid clustering that follows the centroids: an incremental distance matrix.

Every vector keeps its exact dot product with each centroid in a stored table. When
a centroid moves, only the components that changed are multiplied and added to the
stored products; the nearest centroid then follows from these and the centroids' squares.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.vectors import lists, matrix, whole_vectors
from quire.session import save_table, ship_package


@dataclasses.dataclass(frozen=True)
class Clusters:
    """``rows`` hold the input's columns, the whole components as ``vector``, ``cluster`` and ``distance``."""

    rows: DataFrame
    centroids: np.ndarray


def first_centroids(vectors: DataFrame, row_id: str, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose id has the smallest SHA-256 together with ``seed``; equal ids go by their components."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(row_id).cast("string")), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    return np.array([row["vector"] for row in first], np.int64)


def follow_centroids(vectors: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``vectors`` with ``products`` brought from the centroids ``before`` to those ``after``, and the nearest of these."""
    ship_package()
    change, squares = after - before, (after * after).sum(axis=1)
    clusters, length = after.shape
    kept = [c for c in vectors.columns if c not in ("products", "cluster", "distance")]
    schema = T.StructType([*(vectors.schema[c] for c in kept),
                           T.StructField("products", T.ArrayType(T.LongType())),
                           T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = matrix(batch.column("vector"), length)
            products = matrix(batch.column("products"), clusters)
            for number, moved in enumerate(change):
                places = np.flatnonzero(moved)
                products[:, number] += components[:, places] @ moved[places]
            distances = squares - 2 * products
            nearest = distances.argmin(axis=1)
            distance = distances[np.arange(len(nearest)), nearest] + (components * components).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), lists(products, pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance)],
                names=schema.fieldNames())

    return vectors.mapInArrow(follow, schema)


def moved_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    length = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("cluster").to_numpy()
            order = np.argsort(numbers, kind="stable")
            found, starts, counts = np.unique(numbers[order], return_index=True, return_counts=True)
            if len(found):
                sums = np.add.reduceat(matrix(batch.column("vector"), length)[order], starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(found, length), pa.int32()), pa.array(np.tile(np.arange(length), len(found)), pa.int32()),
                     pa.array(np.repeat(counts, length), pa.int64()), pa.array(sums.reshape(-1))],
                    names=["cluster", "place", "count", "total"])

    sums = rows.select("cluster", "vector").mapInArrow(add_up, "cluster int, place int, count long, total long")
    moved = centroids.copy()
    # One row for every component of a centroid, whatever the number of vectors.
    for row in sums.groupBy("cluster", "place").agg(F.sum("count").alias("count"),
                                                    F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["count"]
    return moved


def cluster_vectors(rows: DataFrame, row_id: str, vector: str, clusters: int, rounds: int,
                    length: int = 64, scale: int = 64, seed: int = 1) -> Clusters:
    """Group vectors around ``clusters`` centroids in so many rounds of assigning and moving, then assign once more.

    A vector counts in whole steps of ``1 / scale``. Rows with a NULL vector, another
    length, or a component that is NULL, NaN or infinite are left out. Repeated rows
    each count. With fewer vectors than clusters each vector starts a centroid, and
    without any the result is empty. Between equally near centroids the lower number wins.
    The input's other columns stay, but ``vector``, ``products``, ``cluster`` and ``distance`` are replaced.
    """
    names = [c for c in rows.columns if c == row_id or c not in (vector, "vector", "products", "cluster", "distance")]
    vectors = whole_vectors(rows.select(*names, F.col(vector).alias("vector")), "vector", length, scale)
    centroids = first_centroids(vectors, row_id, clusters, seed)
    if not len(centroids):
        return Clusters(vectors.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}), np.zeros((0, length), np.int64))
    start = np.zeros_like(centroids)
    none = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    found = save_table(follow_centroids(vectors.withColumn("products", none), start, centroids), "products")
    for _ in range(rounds):
        moved = moved_centroids(found, centroids)
        found = save_table(follow_centroids(found, centroids, moved), "products")
        centroids = moved
    return Clusters(found.drop("products"), centroids)
