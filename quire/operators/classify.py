"""Categories for articles that have none, learned from the texts of those that have one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import terms
from quire.operators.search import INDEXED_FIELDS, index_articles
from quire.session import save_table


def suggest_categories(articles: DataFrame, categories: DataFrame) -> DataFrame:
    """(id, category_id, score) for every article whose category is NULL, unknown or called ''.

    The method is naive Bayes over term counts: a category scores the logarithm of its share of the
    categorized articles plus, for each occurrence of a term, the logarithm of the term's share of the category's
    terms, where every known term counts once more than it occurs. Terms that no categorized
    article holds do not count. Of equal scores, rounded to 6 decimals, the lowest
    category id wins. Without categorized articles there are no rows.
    """
    named = categories.where("name <> ''").select(F.col("id").alias("category_id"))
    examples = articles.join(named, "category_id", "left_semi")
    others = articles.join(named, "category_id", "left_anti")

    held = examples.select("category_id", F.explode_outer(F.concat(*[terms(f) for f in INDEXED_FIELDS])).alias("term"))
    counts = save_table(held.where("term is not null").groupBy("category_id", "term").agg(F.count("*").alias("held")), "category_terms")
    occurrences = counts.groupBy("category_id").agg(F.sum("held").alias("occurrences"))
    # One row that holds a small struct per category.
    model = (examples.groupBy("category_id").agg(F.count("*").alias("examples")).join(occurrences, "category_id", "left")
             .agg(F.collect_list(F.struct("category_id", "examples", F.coalesce("occurrences", F.lit(0)).alias("occurrences"))).alias("classes"),
                  F.sum("examples").alias("all_examples"))
             .crossJoin(counts.agg(F.count_distinct("term").alias("vocabulary"))))

    # Only pairs of a term and a category that holds it are joined. The NULL category adds up an article's known terms.
    weights = counts.select("term", "category_id", F.log(F.col("held") + 1).alias("weight")).union(
        counts.select("term").distinct().select("term", F.lit(None).cast("bigint"), F.lit(1.0)))
    sums = (index_articles(others).join(weights, "term").groupBy("id", "category_id")
            .agg(F.sum(F.col("n") * F.col("weight")).alias("part")))
    gains = sums.groupBy("id").agg(
        F.max(F.when(F.col("category_id").isNull(), F.col("part"))).alias("known"),
        F.map_from_entries(F.collect_list(F.when(F.col("category_id").isNotNull(), F.struct("category_id", "part")))).alias("gains"))

    def scored(c: Column) -> Column:
        gain = F.coalesce(F.try_element_at("gains", c["category_id"]), F.lit(0.0))
        loss = F.when(F.col("known") > 0, F.col("known") * F.log(c["occurrences"] + F.col("vocabulary"))).otherwise(0.0)
        score = F.round(F.log(c["examples"] / F.col("all_examples")) + gain - loss, 6)
        return F.struct((-score).alias("cost"), c["category_id"].alias("category_id"))

    judged = others.select("id").join(gains, "id", "left").crossJoin(F.broadcast(model)).where(F.size("classes") > 0)
    return judged.select("id", F.array_min(F.transform("classes", scored)).alias("best")).select(
        "id", "best.category_id", (-F.col("best.cost")).alias("score"))
