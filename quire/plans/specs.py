"""Checks on every import batch's spec, made before any sheet row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.abstracts import read_abstracts


MIN_YEAR = 1500

# Reasons in the order the checks run; the first failing one is reported.
UNKNOWN_VENUE = "unknown venue"
BAD_YEAR = "bad year"
BAD_GROUP = "bad group"
MISSING_LISTING = "missing listing"
BAD_LISTING = "bad listing"


def validate_import_specs(import_groups: DataFrame, venues: DataFrame, abstract_files: DataFrame,
                          records: DataFrame | None = None) -> DataFrame:
    """One row per batch: batch_id, valid, reason (first failing check), venue_id.

    Venue abbreviations match exactly (case-sensitive); years must be at least
    1500; group numbers must be positive and not given twice with different
    values; every listing must exist and parse without error. ``records`` may
    pass listings already parsed by ``read_abstracts``.
    """
    groups = import_groups
    venue_ids = venues.where(F.col("abbreviation").isNotNull()).groupBy(
        F.col("abbreviation").alias("venue_abbreviation")).agg(F.min("id").alias("_venue_id"))
    listing_paths = groups.where(F.col("abstracts_path").isNotNull()).select(F.col("abstracts_path").alias("path")).distinct()
    files = abstract_files.join(listing_paths, "path", "left_semi")
    parsed = records if records is not None else read_abstracts(files)
    listing_state = files.select("path").withColumn("_exists", F.lit(True)).join(
        parsed.where(F.col("error").isNotNull()).select("path").distinct().withColumn("_broken", F.lit(True)),
        "path", "left")
    listing_state = listing_state.withColumnRenamed("path", "abstracts_path")
    rows = (groups.join(venue_ids, "venue_abbreviation", "left")
            .join(listing_state, "abstracts_path", "left"))
    variants = groups.groupBy("batch_id", "group_rank").agg(
        F.count_distinct(F.struct(*[c for c in groups.columns])).alias("_variants"))
    per_batch = rows.groupBy("batch_id").agg(
        F.bool_or(F.col("_venue_id").isNull()).alias("_unknown_venue"),
        F.bool_or(F.coalesce(F.col("year"), F.lit(0)) < MIN_YEAR).alias("_bad_year"),
        F.bool_or(F.coalesce(F.col("group_rank"), F.lit(0)) <= 0).alias("_bad_rank"),
        F.bool_or(F.col("abstracts_path").isNotNull() & F.col("_exists").isNull()).alias("_missing_listing"),
        F.bool_or(F.coalesce(F.col("_broken"), F.lit(False))).alias("_bad_listing"),
        F.min("_venue_id").alias("venue_id"),
    )
    clashes = variants.groupBy("batch_id").agg(F.bool_or(F.col("_variants") > 1).alias("_rank_twice"))
    per_batch = per_batch.join(clashes, "batch_id", "left")
    reason = (F.when(F.col("_unknown_venue"), F.lit(UNKNOWN_VENUE))
              .when(F.col("_bad_year"), F.lit(BAD_YEAR))
              .when(F.col("_bad_rank") | F.coalesce(F.col("_rank_twice"), F.lit(False)), F.lit(BAD_GROUP))
              .when(F.col("_missing_listing"), F.lit(MISSING_LISTING))
              .when(F.col("_bad_listing"), F.lit(BAD_LISTING)))
    return per_batch.select("batch_id", reason.isNull().alias("valid"), reason.alias("reason"),
                            F.col("venue_id").cast("bigint").alias("venue_id"))
