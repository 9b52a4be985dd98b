"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with more than one row in so many are joined by broadcast, so that there are fewer of them than this.
HOT_KEYS = 1000

# Rows of one key that one task may take in a join of salted keys.
ROWS_OF_A_PART = 10_000


def join_counted(rows: DataFrame, found: DataFrame, key: str | list[str], count: str) -> DataFrame:
    """``rows`` with the columns of ``found``, which has one small row per key and the key's number of rows in ``count``.

    Keys with many rows are few and go to the tasks, so their rows stay where they are; all
    others are shuffled. Rows whose key is missing in ``found`` drop out, as in an inner join.
    """
    total = found.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    hot = F.col(count) * HOT_KEYS > total
    few = F.broadcast(found.where(hot))
    rest = rows.join(F.broadcast(found.where(hot).select(*([key] if isinstance(key, str) else key))), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(found.where(~hot), key))


def parts_of_copies(count: str) -> Column:
    """The numbers of the parts that a key's rows are dealt over."""
    return F.sequence(F.lit(0), F.floor(F.col(count) / ROWS_OF_A_PART).cast("int"))


def part_of_copies(count: str, *row: str) -> Column:
    """The part that a row belongs to, by its columns ``row``."""
    return F.pmod(F.xxhash64(*row), F.floor(F.col(count) / ROWS_OF_A_PART) + 1).cast("int")
