"""A set of 64-bit hashes boiled down to a bitmap of fixed size, to drop most other rows before a shuffle.

It never misses a member. As the set grows, more strangers pass, so an exact join must follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.session import share

BITS = 27


def build_sieve(keys: DataFrame) -> Broadcast:
    """The bitmap of ``keys``, a DataFrame of one column of hashes. It has 16 MB whatever the number of keys."""
    place = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << BITS) - 1))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    words = (keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return share(keys.sparkSession, bitmap)


def may_hold(sieve: Broadcast, key: Column | str) -> Column:
    """False only for hashes that are not in the set."""

    @arrow_udf("boolean")
    def held(keys: pa.Array) -> pa.Array:
        places = keys.to_numpy(zero_copy_only=False) & ((1 << BITS) - 1)
        return pa.array((sieve.value[places >> 6] >> (places & 63)) & 1 == 1)

    return held(key)
