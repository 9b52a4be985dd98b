"""Comparison helpers: Spark rows and DuckDB rows as sortable plain values."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["articles", "article_types", "categories", "venues", "id_counters", "import_groups",
          "sheet_rows", "abstract_files", "document_files"]


def plain(value):
    if isinstance(value, Row):
        return {k: plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [plain(v) for v in value]
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def planned(df: DataFrame) -> str:
    """The physical plan that ``df`` starts with."""
    return df._jdf.queryExecution().executedPlan().toString()


def spark_rows(df: DataFrame) -> list:
    return sorted((plain(list(r)) for r in df.collect()), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return sorted((plain(list(r)) for r in rel.fetchall()), key=repr)
