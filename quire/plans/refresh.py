"""Articles follow their document files: files that land late are attached, newer versions replace the stored text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.convert import pdf_file_name, to_epoch_seconds
from quire.operators.maintain import as_articles, stamp_for_write
from quire.session import save_table
from quire.sources.documents import Extractor, extract_documents


def refresh_documents(articles: DataFrame, document_files: DataFrame, now: _dt.datetime,
                      extractor: Extractor | None = None) -> tuple[DataFrame, DataFrame]:
    """(report, articles) after every article has taken over the newest readable version of its file.

    An article with a ``pdf_file`` follows that path; one without follows its file name in any folder.
    The latest ``modified_at`` wins (NULL is the oldest), then the lowest path, then the lowest body. Files that cannot
    be read do not count. Articles whose path or text changes are stamped with ``now``; no others change.
    The report holds id, change ('attached' or 'replaced'), pdf_file and content.
    """
    readable = extract_documents(document_files, extractor).where("error is null and path is not null")
    # Versions are chosen by time and path alone; only the chosen ones' texts are shuffled.
    readable = readable.select("path", F.coalesce(-to_epoch_seconds("modified_at"), F.lit(float("inf"))).alias("age"), "body")
    if extractor is not None:
        readable = save_table(readable, "documents")
    newest = readable.groupBy("path").agg(F.min("age").alias("age"))
    newest_named = (newest.groupBy(F.substring_index("path", "/", -1).alias("name"))
                    .agg(F.min(F.struct("age", "path")).alias("file")).select("name", "file.*"))
    held = articles.select("id", "pdf_file", F.when(F.col("downloaded_as") != "", pdf_file_name("downloaded_as")).alias("name"),
                           F.sha2("content", 256).alias("digest"))
    followed = (held.where("pdf_file is not null").join(newest, F.col("pdf_file") == F.col("path"))
                .unionByName(held.where("pdf_file is null").join(newest_named, "name").select("id", "pdf_file", "name", "digest", "path", "age")))

    wanted = followed.select("path", "age").distinct()
    texts = save_table(readable.join(wanted, ["path", "age"]).groupBy("path").agg(F.min("body").alias("body")), "bodies")
    digests = texts.select("path", F.sha2("body", 256).alias("new_digest"))
    changed = followed.join(digests, "path").where(~F.col("pdf_file").eqNullSafe(F.col("path")) | ~F.col("digest").eqNullSafe(F.col("new_digest")))
    change = F.when(F.col("pdf_file").isNull(), "attached").otherwise("replaced")
    report = save_table(changed.select("id", change.alias("change"), "path").join(texts, "path").select(
        "id", "change", F.col("path").alias("pdf_file"), F.col("body").alias("content")), "refreshed")

    taken = articles.drop("pdf_file", "content").join(report.drop("change"), "id")
    kept = articles.join(report.select("id"), "id", "left_anti")
    return report, as_articles(kept).unionByName(as_articles(stamp_for_write(taken, now)))
