"""Full-text search over the catalog: a stored inverted index and ranked queries.

An index row says how often a term occurs in an article and how many terms the
article has. An article's rows are made inside its own row, so indexing shuffles
nothing; texts are read only for the articles that changed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import terms
from quire.operators.predicates import update_where
from quire.operators.query import stale_condition
from quire.session import save_table

INDEXED_FIELDS = ["title", "abstract", "content", "summary"]

# Weights of the ranking: how soon repeats of a term stop counting, and how much long articles are marked down.
SATURATION = 1.2
LENGTH_SHARE = 0.75

# So many ids are sent to every task, a few MB; more are dealt by id.
FEW_IDS = 100_000


def index_articles(articles: DataFrame, fields: list[str] = INDEXED_FIELDS) -> DataFrame:
    """(term, id, n, length) for every term of every article; ``length`` counts all its terms, repeats included.

    A field that is NULL holds no terms, and an article without terms has no rows.
    """
    # Sorted, equal terms are neighbours, and the distance of their first places is their number.
    sorted_terms = articles.select("id", F.sort_array(F.concat(*[terms(f) for f in fields])).alias("terms"))
    sorted_terms = sorted_terms.withColumn("length", F.size("terms")).where("length > 0")
    first = F.filter(F.sequence(F.lit(0), F.col("length") - 1),
                     lambda k: (k == 0) | (F.get("terms", k) != F.get("terms", k - 1)))
    placed = sorted_terms.withColumn("firsts", first)
    entries = F.transform("firsts", lambda place, k: F.struct(
        F.get("terms", place).alias("term"), (F.coalesce(F.get("firsts", k + 1), F.col("length")) - place).alias("n")))
    # The outer form keeps Spark from working the entries out once more to see whether there are any.
    return placed.select("id", "length", F.inline_outer(entries)).select(
        "term", "id", F.col("n").cast("bigint").alias("n"), F.col("length").cast("bigint").alias("length"))


def update_index(index: DataFrame, articles: DataFrame, now: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(index, articles) after indexing what is new or changed and dropping what is gone.

    Entries of articles whose indexing is up to date stay as they are; all others go, whatever they
    say. The result equals an index of all articles made afresh, provided that the kept entries
    did. Articles indexed here get ``now`` as their last_indexed_at.
    """
    stale = stale_condition()
    # One id per article and file of the index is compared. Few outdated ones go to the entries, which stay in place;
    # otherwise both meet by id, where only the ids are held in memory and the entries are not sorted.
    outdated = save_table(index.select("id").distinct().join(articles.where(~stale).select("id"), "id", "left_anti"), "outdated")
    way = "broadcast" if outdated.count() <= FEW_IDS else "shuffle_hash"
    kept = index.join(outdated.hint(way), "id", "left_anti").select(*index.columns)
    return (kept.unionByName(index_articles(articles.where(stale))),
            update_where(articles, stale, {"last_indexed_at": now.replace(microsecond=0)}))


def search_index(index: DataFrame, articles: int, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` articles for each of ``queries`` (query_id, text): query_id, rank, id and score.

    ``articles`` is the number of articles, those without terms included. A rare
    term counts more than a common one, further occurrences count ever less, and long
    articles need more of them. Case, order and repeats in a query do not matter. A
    query without terms, or with unknown ones only, has no rows. Scores are rounded to 6
    decimals; of equal ones the lower id comes first.
    """
    # Saved, the terms have a known size: few are sent to the index, which then stays in place.
    wanted = save_table(queries.select("query_id", F.explode(F.array_distinct(terms("text"))).alias("term")), "wanted-terms")
    hits = index.join(wanted.select("term").distinct(), "term", "left_semi")
    holders = hits.groupBy("term").agg(F.count("*").alias("df"))
    average = index.agg((F.sum("n") / F.lit(articles)).alias("average"))
    weight = F.log(1 + (F.lit(articles) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    mean = average.first()["average"]
    if not mean:
        return queries.limit(0).select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("id"), F.lit(0.0).alias("score"))
    damped = F.col("n") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    weighted = save_table(wanted.join(holders, "term").select("query_id", "term", weight.alias("weight")), "weighted-terms")
    scores = (hits.join(weighted, "term").groupBy("query_id", "id")
              .agg(F.round(F.sum(F.col("weight") * (SATURATION + 1) * F.col("n") / damped), 6).alias("score")))
    return top_rows(scores, ["query_id"], [F.desc("score"), F.asc("id")], best).select("query_id", "rank", "id", "score")


def top_rows(rows: DataFrame, group: list[str], order: list[Column], best: int) -> DataFrame:
    """The first ``best`` rows of each group, with their ``rank``.

    Every task first keeps the best rows of its own, so no task receives more than
    ``best`` rows of a group from another.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= best)


def rising_terms(articles: DataFrame, best: int = 20) -> DataFrame:
    """For each year the terms whose share of articles rose most clearly over the year before.

    ``growth`` is the difference of the two shares in standard errors, so a rare
    term needs a larger rise than a common one. Articles without a year do not count, and a year
    has no rows when the one before has no articles.
    """
    held = articles.where("year is not null").select("year", F.array_distinct(F.concat(*[terms(f) for f in INDEXED_FIELDS])).alias("terms"))
    totals = held.groupBy("year").agg(F.count("*").alias("total"))
    counts = held.select("year", F.explode_outer("terms").alias("term")).where("term is not null").groupBy("year", "term").agg(
        F.count("*").alias("articles"))
    counts = counts.join(totals, "year")
    earlier = counts.select((F.col("year") + 1).alias("year"), "term", F.col("articles").alias("before"))
    earlier_totals = totals.select((F.col("year") + 1).alias("year"), F.col("total").alias("total_before"))
    both = counts.join(earlier_totals, "year").join(earlier, ["year", "term"], "left").na.fill(0, ["before"])
    share, share_before = F.col("articles") / F.col("total"), F.col("before") / F.col("total_before")
    mean = (F.col("articles") + F.col("before")) / (F.col("total") + F.col("total_before"))
    error = F.sqrt(mean * (1 - mean) * (1 / F.col("total") + 1 / F.col("total_before")))
    risen = both.where(share > share_before).withColumn("growth", F.round((share - share_before) / error, 6))
    return top_rows(risen, ["year"], [F.desc("growth"), F.asc("term")], best).select(
        "year", "rank", "term", "articles", "before", "growth")
