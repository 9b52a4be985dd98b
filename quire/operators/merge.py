"""Merge incoming articles into the catalog on the natural key.

The key is (normalized title, year, venue_id); stored rows match on their
stored normalized_title. Writing rows one at a time, a later row sees the
effect of every earlier one. Because an update keeps a row inside its key,
keys never interact, and that row-by-row outcome is reproduced per key:

* no stored match: one insert, whose id follows the key's first incoming row
  and whose values come from its last;
* one stored match: the last incoming row replaces all user fields; id,
  created_at and last_indexed_at stay, and the row is stamped;
* two or more: the table is left alone and the rows are reported ambiguous.

Both sides are aggregated to one row per key before they meet (partial
aggregation absorbs hot keys), so no key ever ships all of its rows to one
task. Only keys and order columns are aggregated; the texts of a key's last row are
fetched afterwards. NULL key parts match each other, so a repeat run never re-inserts.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import normalize_title
from quire.operators.ids import advance_counter, counter_value, number_rows
from quire.operators.maintain import as_articles, rows_at, stamp_for_write
from quire.schemas import ARTICLE_USER_FIELDS
from quire.session import checkpoint

KEY = ["_key_title", "_key_year", "_key_venue"]


def _distinct(columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(columns))


@dataclasses.dataclass(frozen=True)
class MergeResult:
    articles: DataFrame
    id_counters: DataFrame
    outcomes: DataFrame
    inserted: int
    touched: DataFrame


def _keyed(df: DataFrame, title: Column) -> DataFrame:
    return df.withColumns({"_key_title": title, "_key_year": F.col("year"), "_key_venue": F.col("venue_id")})


def _null_safe(left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for k in KEY:
        test = left[k].eqNullSafe(right[k])
        cond = test if cond is None else cond & test
    return cond


def upsert_articles(articles: DataFrame, id_counters: DataFrame, incoming: DataFrame, order: Sequence[str],
                    now: _dt.datetime, tags: Sequence[str] = (), batch: Sequence[str] = ()) -> MergeResult:
    """Merge ``incoming`` (user fields + ``order`` + ``tags``) into ``articles``.

    ``order`` must be a total order of the incoming rows. When ``batch`` names
    the leading order columns that identify a batch, rows of later batches for
    a newly inserted key are reported 'updated', as each batch sees the ones
    before it. Outcomes: ``tags``, status, article_id.
    """
    order = list(order)
    keyed = _keyed(incoming, normalize_title("title"))
    place = F.struct(*order)
    per_key = keyed.groupBy(*KEY).agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    # Only stored rows of the incoming venues and years can match.
    groups = incoming.select(F.col("venue_id").alias("_venue"), F.col("year").alias("_year")).distinct()
    same = articles["venue_id"].eqNullSafe(groups["_venue"]) & articles["year"].eqNullSafe(groups["_year"])
    stored = _keyed(articles.join(groups, same, "left_semi"), F.col("normalized_title")).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_matches"),
        F.min_by(F.struct("id", "created_at", "last_indexed_at"), "id").alias("_only"),
    )
    joined = per_key.join(stored, _null_safe(per_key, stored), "left").select(
        *[per_key[k] for k in KEY], "_first", "_last", F.coalesce("_matches", F.lit(0)).alias("_matches"), "_only")
    decided = checkpoint(joined)

    new_keys = decided.where(F.col("_matches") == 0).select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in order])
    start = counter_value(id_counters, "articles")
    numbered = checkpoint(number_rows(new_keys, order, start, id_col="id"))  # keys only; texts follow below
    inserted_count = numbered.count()

    no_time = F.lit(None).cast("timestamp_ntz")
    written = decided.join(numbered, _null_safe(decided, numbered)).select(
        "_last", numbered["id"], no_time.alias("created_at"), no_time.alias("last_indexed_at"))
    written = written.unionByName(decided.where(F.col("_matches") == 1).select("_last", "_only.*"))
    stored_rows = as_articles(stamp_for_write(rows_at(incoming.select(*_distinct(order + ARTICLE_USER_FIELDS)), written, order), now))
    # The updated ids and per-key verdicts grow with the batch: adaptive execution
    # broadcasts them when their measured size is small and shuffles otherwise.
    kept = articles.join(decided.where(F.col("_matches") == 1).select("_only.id"), "id", "left_anti")
    merged = kept.unionByName(stored_rows)

    new_ids = numbered.select(*KEY, F.col("id").alias("_new_id"))
    verdicts = decided.select(*KEY, "_matches", F.col("_only.id").alias("_old_id"),
                              *[F.col(f"_first.{c}").alias(f"_first_{c}") for c in batch])
    verdicts = verdicts.join(new_ids, _null_safe(verdicts, new_ids), "left").select(
        *[verdicts[k] for k in KEY], "_matches", "_old_id", "_new_id", *[f"_first_{c}" for c in batch])
    rows = keyed.join(verdicts, _null_safe(keyed, verdicts), "left")
    same_batch = F.lit(True)
    for c in batch:
        same_batch = same_batch & rows[c].eqNullSafe(F.col(f"_first_{c}"))
    status = (F.when(F.col("_matches") >= 2, F.lit("ambiguous"))
              .when(F.col("_matches") == 1, F.lit("updated"))
              .when(same_batch, F.lit("inserted"))
              .otherwise(F.lit("updated")))
    article_id = F.when(F.col("_matches") == 1, F.col("_old_id")).when(F.col("_matches") == 0, F.col("_new_id"))
    outcomes = rows.select(*[rows[t] for t in tags], status.alias("status"), article_id.cast("bigint").alias("article_id"))
    # Rows keep their key, so only the (venue, year) partitions of inserted and
    # updated keys differ from the stored table.
    touched = decided.where(F.col("_matches") <= 1).select(
        F.col("_key_venue").alias("venue_id"), F.col("_key_year").alias("year")).distinct()
    return MergeResult(
        articles=merged,
        id_counters=advance_counter(id_counters, "articles", start + inserted_count),
        outcomes=outcomes,
        inserted=inserted_count,
        touched=touched,
    )


def merge_duplicate_articles(articles: DataFrame, now: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(report, articles) after every natural key is held by one article only.

    Keys are computed afresh. Articles without a year or venue, or whose title has an
    empty key, are never merged. The lowest id of a key stays, with its created_at
    and last_indexed_at; all other fields come from the holder updated last (the highest id of
    several), and the article is stamped. The report lists every holder of such a key: id,
    kept_id, and the source_id whose fields it takes.
    """
    keyed = _keyed(articles.select("id", "title", "year", "venue_id", "last_updated_at"), normalize_title("title")).where(
        (F.col("_key_title") != "") & F.col("year").isNotNull() & F.col("venue_id").isNotNull())
    held = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_holders"), F.min("id").alias("kept_id"),
                                   F.max(F.struct("last_updated_at", "id"))["id"].alias("source_id"))
    report = checkpoint(keyed.join(held.where("_holders > 1"), KEY).select("id", "kept_id", "source_id"))
    pairs = report.where(F.col("id") == F.col("kept_id"))
    stamps = articles.join(pairs, "id").select("source_id", F.col("id").alias("kept_id"), "created_at", "last_indexed_at")
    values = articles.select(F.col("id").alias("source_id"), *ARTICLE_USER_FIELDS)
    merged = stamp_for_write(values.join(stamps, "source_id").withColumnRenamed("kept_id", "id"), now)
    return report, articles.join(report.select("id"), "id", "left_anti").unionByName(as_articles(merged))
