"""Groups of similar texts: an exact Jaccard join of word shingles.

Two texts link when their sets of distinct shingles overlap by a given share of
their union. Texts with equal sets count as one. Every set is put in one global
order, common shingles last; linked sets then share a shingle within their
prefixes. Sets with the same prefix and size form a group, and groups meet by
shared prefix shingles.

Large clusters are never expanded to all pairs. First each set is verified
against one leader per shared shingle. After that only pairs in different
components are left, and of these only such as could still reach the
threshold by their sizes and by the shingles they share with any other candidate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.arrays import mix, repeated_values, shingle_sets
from quire.llm.sieve import build_sieve, may_hold
from quire.operators.components import connected_components
from quire.session import release_shuffles, save_table, share

# A shingle counts as common when so many texts of one batch have it; the most common ones, up to this number,
# are ordered last. The order moves work, never results, so any list of common shingles is right.
COMMON_ROWS = 2
COMMON_SHINGLES = 1_000_000


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Common shingles, sorted, and the rank of each by falling rarity."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = repeated_values(np.concatenate(list(shingle_sets(batch.column(0), words))), COMMON_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(rows)], names=["shingle", "rows"])

    counts = texts.mapInArrow(count, "shingle long, rows long").groupBy("shingle").agg(F.sum("rows").alias("rows"))
    found = counts.orderBy(F.desc("rows"), "shingle").limit(COMMON_SHINGLES).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    ranks = np.empty(len(found), np.int64)
    ranks[np.lexsort((shingles, found["rows"].to_numpy()))] = np.arange(len(found))
    return shingles[order], ranks[order]


# Prefixes are longer than one common shingle needs by this share of the set, so that linked sets have as many
# in common there. A text that merely quotes another's passage has fewer and drops out early.
SURPLUS = 0.05


def _digest(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def least_overlap(size: Column, percent: int) -> Column:
    """Fewest shingles that a set of this size shares with any linked one."""
    return F.ceil(size * percent / 100)


def _linked(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return overlap * (100 + percent) >= (size_a + size_b) * percent


def _prefixes(text: Column, words: int, percent: int, common: tuple[np.ndarray, np.ndarray], spark) -> Column:
    shared = share(spark, common)

    @arrow_udf("struct<node:long,size:int,prefix_group:long,prefix:array<long>>")
    def prefix(texts: pa.Array) -> pa.Array:
        shingles, ranks = shared.value
        nodes, sizes, groups, parts = [], [], [], []
        for found in shingle_sets(texts, words):
            size = len(found)
            length = min(size, size - -(-size * percent // 100) + max(1, int(size * SURPLUS)))
            if size and len(shingles):
                slot = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                late = shingles[slot] == found
                tail = found[late][np.argsort(ranks[slot[late]])]
                start = np.concatenate([found[~late], tail])[:length]
            else:
                start = found[:length]
            nodes.append(_digest(found))
            sizes.append(size)
            groups.append(_digest(np.append(start, np.uint64(size))))
            parts.append(start.view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(groups, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
            names=["node", "size", "prefix_group", "prefix"])

    return prefix(text)


def _whole_sets(text: Column, words: int) -> Column:
    @arrow_udf("array<long>")
    def whole(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, words))
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))

    return whole(text)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really link."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(first, "a").join(second, "b")
            .where(_linked(overlap, F.size("set_a"), F.size("set_b"), percent)).select("a", "b"))


def _postings(groups: DataFrame, percent: int) -> DataFrame:
    """A row for every prefix shingle that a group shares with another of similar size, with the leader of their bucket.

    A bucket holds the groups with one shingle and sizes in two neighbouring
    bands; linked sets always meet in one. The group whose prefix is shared most widely leads.
    """
    posted = groups.select("prefix_group", "size", F.posexplode("prefix").alias("place", "shingle"))
    shared = save_table(posted.groupBy("shingle").count().where("count > 1").select("shingle"), "shared")
    release_shuffles(groups.sparkSession)
    posted = posted.where(may_hold(build_sieve(shared), "shingle"))
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent)))
    banded = save_table(posted.join(shared, "shingle").withColumn("band", F.explode(F.array(band, band + 1)))
                        .select(F.xxhash64("shingle", "band").alias("bucket"), "prefix_group", "size", "place"), "banded")
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("groups")).where("groups > 1")
    banded = banded.join(buckets, "bucket")
    # A linked set can be smaller by the threshold, and so can the number of shingles that both prefixes hold.
    needed = F.greatest(F.lit(1), F.floor(F.col("size") * (SURPLUS * percent / 100)) - 1)
    enough = banded.groupBy("prefix_group", "size").agg(F.count_distinct("place").alias("places")).where(
        F.col("places") >= needed).select("prefix_group")
    banded = save_table(banded.join(enough, "prefix_group"), "banded")
    typical = banded.groupBy("prefix_group").agg(F.sum("groups").alias("weight"))
    leaders = banded.join(typical, "prefix_group").groupBy("bucket").agg(
        F.max(F.struct("weight", "prefix_group", "size", "place")).alias("leader"))
    return save_table(banded.join(leaders, "bucket").select("bucket", "prefix_group", "size", "place", "leader"), "postings")


def _star_pairs(postings: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and the leader of a bucket it is in, or the first set of its own group."""
    reach = F.least(F.col("size") - F.col("place"), F.col("leader.size") - F.col("leader.place"))
    close = postings.where((F.col("prefix_group") != F.col("leader.prefix_group"))
                           & _linked(reach, F.col("size"), F.col("leader.size"), percent))
    heads = members.groupBy("prefix_group").agg(F.min("node").alias("head"))
    to_leader = (close.select("prefix_group", F.col("leader.prefix_group").alias("leader")).distinct()
                 .join(heads.select(F.col("prefix_group").alias("leader"), "head"), "leader")
                 .select("prefix_group", "head"))
    pairs = members.join(to_leader.unionByName(heads), "prefix_group").where("node <> head")
    return pairs.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()


def _open_pairs(postings: DataFrame, members: DataFrame, sets: DataFrame, component: DataFrame,
                percent: int) -> DataFrame:
    """Pairs in different components that share a bucket, or a group, and could still link."""
    labelled = members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    places = postings.select("bucket", "prefix_group", "place")
    own = members.groupBy("prefix_group").count().where("count > 2").select(
        F.col("prefix_group").alias("bucket"), "prefix_group", F.lit(0).alias("place"))
    rows = places.unionByName(own).join(labelled, "prefix_group")
    buckets = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                          F.max("component").alias("high"), F.mode("component").alias("main"))
    rows = save_table(rows.join(buckets.where("n > 2 and low <> high").select("bucket", "main"), "bucket"), "open")
    # A set can share no more than those of its shingles that some other open set has, too.
    values = sets.join(rows.select("node").distinct(), "node").select("node", F.explode("shingles").alias("value"))
    alone = values.groupBy("value").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    alone = alone.groupBy("node").agg(F.count("*").cast("int").alias("alone"))
    most = F.col("size") - F.coalesce("alone", F.lit(0))
    rows = save_table(rows.join(alone, "node", "left").withColumn("most", most).drop("alone")
                      .where(F.col("most") * 100 >= F.col("size") * percent), "open")
    left = rows.where("component <> main").select("bucket", *(F.col(c).alias(f"{c}_a") for c in
                                                              ("node", "size", "place", "component", "most")))
    right = rows.select("bucket", "main", *(F.col(c).alias(f"{c}_b") for c in
                                             ("node", "size", "place", "component", "most")))
    # In the bucket of their first common shingle, two sets share at most what follows it in either.
    reach = F.least("most_a", "most_b", F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    once = (F.col("component_b") == F.col("main")) | (F.col("node_a") < F.col("node_b"))
    pairs = left.join(right, "bucket").where((F.col("component_a") != F.col("component_b")) & once
                                              & _linked(reach, F.col("size_a"), F.col("size_b"), percent))
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def similar_texts(rows: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(text_hash, size, node, component) for every distinct text, keyed by ``xxhash64`` of the text.

    ``size`` counts distinct ``words``-word shingles. Texts that can be reached
    from one another over links, where ``100 * shared >= percent * union``, have
    the same ``component``. A text with fewer words has its whole sequence as its only
    shingle; one without words (or NULL) has size 0 and component NULL, and links with nothing.
    """
    spark = rows.sparkSession
    texts = rows.select(F.col(text).alias("text"))
    common = _common_shingles(texts, words)
    found = texts.select(F.xxhash64("text").alias("text_hash"),
                         _prefixes(F.col("text"), words, percent, common, spark).alias("found"))
    prefixes = save_table(found.select("text_hash", "found.*"), "prefixes")
    distinct = prefixes.select("text_hash", "size", "node", "prefix_group").distinct()
    members = save_table(distinct.where("size > 0").groupBy("node", "size", "prefix_group")
                         .agg(F.min("text_hash").alias("text_hash")), "members")

    groups = prefixes.where("size > 0").groupBy("prefix_group", "size").agg(F.first("prefix").alias("prefix"))
    postings = _postings(groups, percent)

    candidates = members.join(postings.select("prefix_group").union(
        members.groupBy("prefix_group").count().where("count > 1").select("prefix_group")).distinct(), "prefix_group")
    wanted = save_table(candidates.select("text_hash", "node").distinct(), "wanted")
    whole = (texts.withColumn("text_hash", F.xxhash64("text"))
             .where(may_hold(build_sieve(wanted.select("text_hash")), "text_hash")).groupBy("text_hash").agg(F.first("text").alias("text"))
             .join(wanted, "text_hash").select("node", _whole_sets(F.col("text"), words).alias("shingles")))
    release_shuffles(spark)
    sets = save_table(whole, "sets")
    release_shuffles(spark)

    members = members.drop("text_hash")
    links = save_table(_verify(_star_pairs(postings, candidates.select("prefix_group", "node"), percent), sets, percent), "links")
    component = connected_components(links)
    release_shuffles(spark)
    more = _verify(_open_pairs(postings, candidates.drop("text_hash"), sets, component, percent), sets, percent)
    component = connected_components(links.union(more))
    return (distinct.select("text_hash", "size", "node").join(component, "node", "left")
            .withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "node"))))


def keep_one_of_similar(rows: DataFrame, row_id: str, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One whole row of each group of similar texts: that with the smallest id (a NULL id comes first).

    Rows without words have no group and stay. Rows that repeat both id and text are one row.
    """
    found = similar_texts(rows, text, words, percent)
    keys = rows.select(F.col(row_id).alias("_id"), F.xxhash64(text).alias("text_hash")).distinct().join(found, "text_hash")
    best = keys.where("component is not null").groupBy("component").agg(F.min(F.struct("_id", "text_hash")).alias("best"))
    kept = best.select("best.*").union(keys.where("component is null").select("_id", "text_hash"))
    marked = rows.withColumns({"_row_id": F.col(row_id), "_row_hash": F.xxhash64(text)})
    same = marked["_row_id"].eqNullSafe(kept["_id"]) & (marked["_row_hash"] == kept["text_hash"])
    return (marked.join(kept, same, "left_semi").dropDuplicates(["_row_id", "_row_hash"]).drop("_row_id", "_row_hash"))
