"""Vector compression: one byte for each part of a vector, the number of the nearest entry in that part's codebook.

Codebooks follow from Lloyd's rounds over cover trees. The trees of a piece of a
partition are built once and stored. A round then gives whole subtrees to one entry, adding
up their points by running sums; only subtrees between two entries are searched further.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.covertree import Forest, assign, plant
from quire.llm.vectors import matrix, whole_vectors
from quire.session import save_table, ship_package

# Vectors that share their trees: more give larger subtrees, and need more memory in a task.
TREE_VECTORS = 20_000

FOREST = ["starts", "ends", "parents", "radii", "levels"]


@dataclasses.dataclass(frozen=True)
class Codes:
    """``rows`` hold the input's other columns, ``code`` (binary) and ``error``; ``codebooks`` go by part, entry and place."""

    rows: DataFrame
    codebooks: np.ndarray


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to at least ``TREE_VECTORS`` rows, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TREE_VECTORS:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _one_list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(values.reshape(-1), kind))


def plant_trees(vectors: DataFrame, parts: int, length: int) -> DataFrame:
    """One row for each piece of a partition: its ``rows`` without vectors, the points in the trees' order, and the trees."""
    ship_package()
    kept = [f for f in vectors.schema if f.name != "vector"]
    numbers = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("rows", T.ArrayType(T.StructType(kept))), T.StructField("points", T.ArrayType(T.IntegerType())),
                           *(T.StructField(name, numbers) for name in ["order", *FOREST])])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            whole = matrix(piece["vector"].chunk(0), length)
            points = whole.reshape(len(whole), parts, -1).transpose(1, 0, 2).reshape(-1, length // parts)
            forest = plant(points, parts)
            rows = pa.StructArray.from_arrays([piece[f.name].chunk(0) for f in kept], names=[f.name for f in kept])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), _one_list(points[forest.order], pa.int32()),
                 *(_one_list(getattr(forest, name), pa.int64()) for name in ["order", *FOREST])], names=schema.fieldNames())

    return vectors.mapInArrow(build, schema)


def _trees(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, Forest, np.ndarray]]:
    for number in range(batch.num_rows):
        forest = Forest(*(batch.column(name)[number].values.to_numpy() for name in ["order", *FOREST]))
        yield number, forest, matrix(batch.column("points").slice(number, 1), width)


def _refined(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries moved to the mean of their points, rounded down; an entry without points stays."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            for _, forest, points in _trees(batch, width):
                starts, ends, found = assign(forest, points, books)
                found = starts // (len(points) // parts) * entries + found
                running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, axis=0)])
                np.add.at(counts, found, ends - starts)
                np.add.at(totals, found, running[ends] - running[starts])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(np.repeat(counts[used], width)), pa.array(totals[used].reshape(-1))], names=["entry", "place", "count", "total"])

    sums = trees.drop("rows").mapInArrow(add_up, "entry long, place long, count long, total long")
    refined = books.reshape(parts * entries, width).copy()
    # One row for every number in the codebooks, whatever the number of vectors.
    for row in sums.groupBy("entry", "place").agg(F.sum("count").alias("count"),
                                                  F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        refined[row["entry"], row["place"]] = int(row["total"]) // row["count"]
    return refined.reshape(books.shape)


def _encode(trees: DataFrame, books: np.ndarray) -> DataFrame:
    parts, _, width = books.shape
    rows = trees.schema["rows"].dataType.elementType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, forest, points in _trees(batch, width):
                count = len(points) // parts
                starts, ends, found = assign(forest, points, books)
                run = np.argsort(starts)
                found = np.repeat(found[run], (ends - starts)[run])
                errors = ((points - books[np.arange(len(points)) // count, found]) ** 2).sum(axis=1)
                codes, error = np.zeros(len(points), np.uint8), np.zeros(len(points), np.int64)
                codes[forest.order], error[forest.order] = found, errors
                data = np.ascontiguousarray(codes.reshape(parts, count).T)
                values = batch.column("rows")[number].values
                yield pa.RecordBatch.from_arrays(
                    [*(values.field(name) for name in rows.fieldNames()), pa.array([row.tobytes() for row in data], pa.binary()),
                     pa.array(error.reshape(parts, count).sum(axis=0))], names=[*rows.fieldNames(), "code", "error"])

    return trees.mapInArrow(encode, T.StructType([*rows, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))


def compress_vectors(rows: DataFrame, row_id: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2,
                     length: int = 64, scale: int = 256) -> Codes:
    """Codes of all usable vectors, with codebooks that start as the parts of the vectors with the smallest ids.

    ``parts`` must divide ``length``, and a codebook has at most 256 entries. Rows with a NULL
    vector, another length, or a component that is NULL, NaN or infinite are left out.
    Repeated rows each count. With fewer vectors than entries the codebooks are shorter,
    and without any the result is empty. The lower of equally near entries wins. The
    input's other columns stay, but columns named ``code`` and ``error`` are replaced.
    """
    if length % parts or not 0 < entries <= 256:
        raise ValueError("parts must divide the vectors' length, and entries lie between 1 and 256")
    names = [c for c in rows.columns if c == row_id or c not in (vector, "vector", "code", "error")]
    vectors = whole_vectors(rows.select(*names, F.col(vector).alias("vector")), "vector", length, scale)
    first = vectors.orderBy(F.col(row_id).asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first:
        return Codes(vectors.drop("vector").withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}),
                     np.zeros((parts, 0, length // parts), np.int64))
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    trees = save_table(plant_trees(vectors, parts, length), "trees")
    for _ in range(rounds):
        books = _refined(trees, books)
    return Codes(_encode(trees, books), books)
