"""Embedding vectors as whole numbers, so that sums and distances are exact in any order."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances of vectors of 64 components within this range fit 64 bits.
LARGEST = 1 << 26


def usable(vector: Column | str, length: int) -> Column:
    """Whether a vector has exactly ``length`` components, none NULL, NaN or infinite; never NULL."""
    value = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(value) == length) & finite, F.lit(False))


def whole_components(vector: Column | str, scale: int) -> Column:
    """Each component times ``scale``, rounded down. One beyond ``LARGEST`` stops the job, as its square would overflow."""

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) <= LARGEST, scaled.cast("int")).otherwise(
            F.raise_error(F.concat(F.lit("vector component out of range: "), x.cast("string"))).cast("int"))

    return F.transform(vector, whole)


def whole_vectors(rows: DataFrame, vector: str, length: int, scale: int) -> DataFrame:
    """``rows`` whose vector is usable, with its whole components in its place."""
    return rows.where(usable(vector, length)).withColumn(vector, whole_components(vector, scale))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1), kind))


def joined_numbers(values: Iterable[int]) -> str:
    """Decimal numbers joined by commas."""
    return ",".join(str(int(v)) for v in values)
