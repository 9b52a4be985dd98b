"""Who writes with whom: the authors of listed papers and the communities they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import normalize_title
from quire.operators.components import connected_components
from quire.session import save_table


def author_network(records: DataFrame) -> DataFrame:
    """(author, papers, coauthors, community, members) for every author in ``records`` (title, authors).

    Papers with the same normalized title count once. A community is everyone whom a chain of
    joint papers links, named by its first member by code point. Equal names are one author; a record
    with NULL or no authors names nobody. All joins merge, since a broadcast would gather the names on the driver.
    """
    papers = save_table(records.where(F.size("authors") > 0).select(
        normalize_title("title").alias("paper"), F.array_sort(F.array_distinct("authors")).alias("authors")).distinct(), "papers")
    written = papers.select("paper", F.explode("authors").alias("author")).groupBy("author").agg(F.count_distinct("paper").alias("papers"))

    # Teams that publish often are looked at once.
    teams = papers.select("authors").distinct()
    pairs = teams.select("authors", F.explode("authors").alias("author")).select("author", F.explode("authors").alias("other"))
    known = pairs.where("author <> other").groupBy("author").agg(F.count_distinct("other").alias("coauthors"))

    # A chain through its first member links a team with one link for each other member.
    links = teams.select(F.get("authors", F.lit(0)).alias("a"), F.explode("authors").alias("b"))
    named = connected_components(links).select(F.col("node").alias("author"), F.col("component").alias("community"))
    rows = save_table(written.join(known.hint("merge"), "author", "left").join(named.hint("merge"), "author", "left").select(
        "author", "papers", F.coalesce("coauthors", F.lit(0)).cast("bigint").alias("coauthors"),
        F.coalesce("community", "author").alias("community")), "authors")
    # Saved, so that Spark can split the rows of a large community between tasks.
    sizes = save_table(rows.groupBy("community").agg(F.count("*").alias("members")), "communities")
    return rows.join(sizes.hint("merge"), "community").select("author", "papers", "coauthors", "community", "members")
