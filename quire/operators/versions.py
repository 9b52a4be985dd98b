"""What changed between two versions of a catalog."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.catalog import Catalog

COMPARED_TABLES = ["articles", "article_types", "categories", "venues"]

# Longer texts are compared by their SHA-256 digest, so that the texts themselves are not shuffled.
DIGEST_FROM = 64


def _compared(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        value = F.when(F.octet_length(value) > DIGEST_FROM, F.concat(F.lit("sha-256 "), F.sha2(value, 256))).otherwise(value)
    return value.alias(field.name)


def diff_tables(before: DataFrame, after: DataFrame, row_id: str = "id") -> DataFrame:
    """(id, change, columns) for rows that only one table has or whose values differ.

    ``change`` is added, removed or changed, and ``columns`` names the differing
    columns of changed rows in table order. NULL equals NULL and nothing else; texts
    compare exactly. Ids must be unique in each table.
    """
    fields = [f for f in before.schema.fields if f.name != row_id]
    old = before.select(F.col(row_id).alias("id"), F.struct(*[_compared(f) for f in fields]).alias("old"))
    new = after.select(F.col(row_id).alias("id"), F.struct(*[_compared(f) for f in fields]).alias("new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("old")[f.name].eqNullSafe(F.col("new")[f.name]), F.lit(f.name)) for f in fields]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = old.join(new, "id", "full").select("id", change.alias("change"), differing.alias("columns"))
    both = both.where((F.col("change") != "changed") | (F.size("columns") > 0))
    return both.withColumn("columns", F.when(F.col("change") == "changed", F.col("columns")).otherwise(F.array().cast("array<string>")))


def diff_catalogs(before: Catalog, after: Catalog) -> DataFrame:
    """``diff_tables`` of articles and members, with the ``table_name`` of each row."""
    parts = [diff_tables(before.tables()[name], after.tables()[name]).select(F.lit(name).alias("table_name"), "id", "change", "columns")
             for name in COMPARED_TABLES]
    return functools.reduce(DataFrame.unionByName, parts)
