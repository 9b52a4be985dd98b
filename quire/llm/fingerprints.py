"""I-Match fingerprints: hashes of a text's telling terms under several random lexicons.

The lexicon holds the terms whose share of texts lies in a band: rarer ones are
often misspelt, more frequent ones say little. Each random subset of it gives one
hash over a text's distinct terms, whatever their order. Small subsets often escape an edit, so
the share of equal hashes tells how much two texts have in common.

The terms of a large group of near copies are all too frequent for the band. A text
with few terms in the band therefore uses its other terms in subsets where it has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import save_table

# The band of document frequency. A lexicon has at most (mean distinct terms of a text / LEAST_SHARE) terms.
LEAST_SHARE = 0.002
MOST_SHARE = 0.1

# A text has few terms in the band when they are less than this part of its distinct terms.
FEW = 1 / 3

# Random subsets of the lexicon by the terms' places on a wheel: six of 16 places, twelve of 4, and twelve of 1.
WHEEL = 512
SUBSETS = 30


def terms(text: Column) -> Column:
    """Distinct lower-case words, and the empty one that every text has.

    Take them apart with ``explode_outer``: ``explode`` would first work them out once more to see if there are any.
    """
    return F.array_distinct(F.concat(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), F.array(F.lit(""))))


def build_lexicon(texts: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """Hashes of the terms in the band, as one column ``term``.

    Copies count towards the least share, as a repeated term is not misspelt, but
    not towards the most: a large group of copies does not make its terms common.
    """
    texts = texts.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("content"))
    copies = save_table(texts.groupBy("text_hash").agg(F.count("*").alias("copies")), "copies")
    rows, distinct = copies.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.count("*")).first()
    # Each of n copies counts as the n-th part of a text, so that no text has to meet its copies.
    part = F.coalesce(1 / F.col("copies"), F.lit(1.0))
    counts = (texts.join(copies.where("copies > 1"), "text_hash", "left")
              .select(part.alias("part"), F.explode_outer(terms(F.col("content"))).alias("word"))
              .groupBy(F.xxhash64("word").alias("term")).agg(F.count("*").alias("copies"), F.round(F.sum("part")).alias("texts")))
    return counts.where((F.col("copies") >= max(2, rows * least)) & (F.col("texts") <= distinct * most)).select("term")


def fingerprint_texts(rows: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """``keys`` and ``hashes``, one row per distinct key: a hash of all terms, then one per subset, NULL without a term.

    Rows with equal keys must have equal texts. When a text has no term at all,
    NULL and empty ones included, the first hash is that of the whole text.
    """
    rows = rows.select(*keys, F.col(text).alias("content"), F.monotonically_increasing_id().alias("row"))
    words = rows.select(*keys, "row", F.xxhash64(F.coalesce("content", F.lit(""))).alias("whole"),
                        F.explode_outer(terms(F.col("content"))).alias("word"))
    met = words.select(*keys, "row", "whole", F.when(F.col("word") != "", F.xxhash64("word")).alias("term")).join(
        F.broadcast(lexicon.select("term", F.col("term").alias("telling"))), "term", "left")
    # One number for a subset's terms in any order. It fits Spark's hash aggregation, where lists of terms would be sorted by row.
    parts = met.groupBy(*keys, "row", "whole", subset_of(F.col("term")).alias("subset")).agg(
        F.bit_xor("telling").alias("telling"), F.bit_xor("term").alias("terms"),
        F.count("telling").alias("n_telling"), F.count("term").alias("n_terms"))
    sets = parts.groupBy(*keys).agg(
        F.first("whole").alias("whole"), (F.sum("n_telling") < F.sum("n_terms") * FEW).alias("few"),
        F.array_sort(F.collect_set(F.when(F.col("n_terms") > 0, F.struct("subset", "telling", "terms")))).alias("parts"))
    used = F.transform("parts", lambda p: F.struct(p["subset"].alias("subset"), F.coalesce(
        p["telling"], F.when(F.col("few"), p["terms"])).alias("terms")))
    sets = sets.withColumn("parts", F.filter(used, lambda p: p["terms"].isNotNull()))
    by_subset = F.map_from_entries("parts")
    hashes = [F.element_at(by_subset, F.lit(number)) for number in range(SUBSETS)]
    return sets.select(*keys, F.array(F.when(F.size("parts") == 0, F.col("whole")).otherwise(F.xxhash64("parts")), *hashes).alias("hashes"))


def subset_of(term: Column) -> Column:
    """The subset that a term is in, or ``SUBSETS`` for most terms."""
    place = F.pmod(F.xxhash64(term), F.lit(WHEEL)).cast("int")
    return (F.when(place < 96, F.shiftright(place, 4)).when(place < 144, F.shiftright(place - 96, 2) + 6)
            .when(place < 156, place - 126).otherwise(SUBSETS))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets of which either text has a term."""
    both = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), (x.eqNullSafe(y)).cast("int")))
    used = F.filter(both, lambda same: same.isNotNull())
    equal = F.size(F.filter(used, lambda same: same == 1))
    return F.when(F.size(used) == 0, 0.0).otherwise(equal / F.size(used))


def fingerprint_text(hashes: Column) -> Column:
    """Hashes as hexadecimal digits, ``-`` for an empty one."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.hex(h), F.lit("-"))), ".")
