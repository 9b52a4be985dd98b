"""Bulk writes to the articles table: insert, update by id, stamping, key refresh.

Each operator returns new DataFrames; nothing is mutated in place. Where a
single-row write would raise, the bulk form reports the row as rejected with
a reason and carries on with the rest.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.text import normalize_title
from quire.operators.ids import advance_counter, counter_value, number_rows
from quire.session import ntz_literal, whole_seconds

ARTICLE_COLUMNS = schemas.ARTICLES.fieldNames()


def stamp_for_write(df: DataFrame, now: _dt.datetime, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Write defaults: fresh normalized_title, created_at filled, last_updated_at = now.

    ``now`` is cut to whole seconds. last_updated_at moves even if nothing changed.
    ``defaults`` fill further fields where they are NULL, from expressions over the row as it came.
    """
    stamp = ntz_literal(whole_seconds(now))
    df = df.withColumns({field: F.coalesce(F.col(field), value) for field, value in (defaults or {}).items()})
    return df.withColumns({
        "normalized_title": normalize_title("title"),
        "created_at": F.coalesce(F.col("created_at"), stamp),
        "last_updated_at": stamp,
    })


def as_articles(df: DataFrame) -> DataFrame:
    """Project onto the declared article columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ARTICLES.fields])


def rows_at(rows: DataFrame, places: DataFrame, order: Sequence[str], place: str = "_last") -> DataFrame:
    """The rows whose ``order`` columns equal the struct ``place`` of some row of ``places``, with its other columns.

    So the last row of a key is found from its order columns alone, and its texts
    are read only once it has won.
    """
    others = [c for c in places.columns if c != place]
    wanted = places.select(*[F.col(place)[c].alias(f"_at_{c}") for c in order], *[F.col(c).alias(f"_to_{c}") for c in others])
    same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in order])
    return rows.join(wanted, same).select(*[c for c in rows.columns if c not in others], *[F.col(f"_to_{c}").alias(c) for c in others])


@dataclasses.dataclass(frozen=True)
class WriteResult:
    articles: DataFrame
    id_counters: DataFrame
    outcomes: DataFrame


def insert_rows(articles: DataFrame, id_counters: DataFrame, incoming: DataFrame,
                order: Sequence[str], now: _dt.datetime, tags: Sequence[str] = ()) -> WriteResult:
    """Append incoming articles with ids from the counter, in ``order``.

    A row that already has a non-NULL, non-zero id is rejected. Accepted rows
    get consecutive ids from the articles counter and write stamps. Outcomes
    carry ``tags`` plus status, new_id, normalized_title and last_updated_at.
    """
    preset = F.coalesce(F.col("id"), F.lit(0)) != 0
    accepted = incoming.where(~preset)
    rejected = incoming.where(preset)
    start = counter_value(id_counters, "articles")
    numbered = number_rows(accepted.drop("id"), order, start, id_col="id")
    stored = stamp_for_write(numbered, now)
    added = stored.count()
    outcomes = stored.select(*tags, F.lit("inserted").alias("status"), F.col("id").alias("new_id"),
                             "normalized_title", "last_updated_at").unionByName(
        rejected.select(*tags, F.lit("rejected").alias("status"), F.lit(None).cast("bigint").alias("new_id"),
                        F.lit(None).cast("string").alias("normalized_title"),
                        F.lit(None).cast("timestamp_ntz").alias("last_updated_at")))
    return WriteResult(
        articles=articles.unionByName(as_articles(stored)),
        id_counters=advance_counter(id_counters, "articles", start + added),
        outcomes=outcomes,
    )


def update_by_id(articles: DataFrame, changes: DataFrame, order: Sequence[str], now: _dt.datetime,
                 tags: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Replace whole rows by id; returns (new articles, outcomes).

    A change with a NULL id is rejected as 'missing id', one naming no article
    as 'unknown id'. A valid change replaces every non-id column, NULLs
    included, keeps the stored created_at and is stamped; when an id has
    several changes the last in ``order`` wins.
    """
    known = articles.select("id", F.col("created_at").alias("_stored_created_at"), F.lit(True).alias("_known"))
    checked = changes.join(known, "id", "left")
    reason = F.when(F.col("id").isNull(), F.lit("missing id")).when(F.col("_known").isNull(), F.lit("unknown id"))
    checked = checked.withColumn("_reason", reason)
    outcomes = checked.select(*tags, F.when(F.col("_reason").isNull(), F.lit("updated")).otherwise(F.lit("rejected")).alias("status"),
                              F.col("_reason").alias("reason"))
    valid = checked.where(F.col("_reason").isNull())
    order = [c for c in order if c != "id"]
    last = valid.groupBy("id").agg(F.max(F.struct("id", *order)).alias("_last"), F.first("_stored_created_at").alias("created_at"))
    winners = rows_at(changes, last, ["id", *order])
    updated = as_articles(stamp_for_write(winners, now))
    kept = articles.join(updated.select("id"), "id", "left_anti")
    return kept.unionByName(updated), outcomes


def refresh_normalized_titles(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, rewritten articles) for rows whose stored key disagrees with the rule.

    The report lists id, stored and fresh keys; the rewritten table changes
    only normalized_title and leaves every stamp alone.
    """
    fresh = normalize_title("title")
    report = articles.where(~F.col("normalized_title").eqNullSafe(fresh)).select(
        "id", F.col("normalized_title").alias("stored"), fresh.alias("fresh"))
    return report, articles.withColumn("normalized_title", fresh)
