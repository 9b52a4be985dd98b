"""Clean a corpus of documents for training and count its tokens, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all rows that the stage
before it kept. ``run`` writes every stage's result as Parquet and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.decontaminate import with_benchmark_matches
from quire.llm.jobs import rank_file
from quire.llm.language import UNDETERMINED, identify_language, learn_languages
from quire.llm.pii import redact_personal_data
from quire.llm.similar import keep_one_of_similar
from quire.llm.tokens import encode_and_decode, share_vocabulary
from quire.session import save_table


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without letters go.

    Without a labelled document no language can be told apart, and those with letters all stay, as undetermined.
    """
    model = learn_languages(docs)
    found = docs.withColumn("lang", identify_language(model, "text", spark)["lang"])
    return found.where(F.col("lang") != UNDETERMINED if model.languages else F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its 5-word shingles."""
    return keep_one_of_similar(docs, "doc_id", words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; NULL and empty texts hold none. Repeated rows are judged alike."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = with_benchmark_matches(docs.select(F.struct(*docs.columns).alias("docs"), "text"), benchmark)
    return found.where(F.size("matches") == 0).select("docs.*")


def redact_pii(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text. A NULL text stays NULL."""
    return docs.withColumn("text", redact_personal_data("text")).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the text's token ids as ``tokens`` and their number as ``n_tokens``, in place of columns of these names.

    The text becomes what the ids decode to, so a NULL text becomes an empty one. All other columns and rows stay.
    """
    vocabulary = share_vocabulary(spark, rank_file())
    kept = [F.col("docs")[c].alias(c) for c in docs.columns if c not in ("text", "tokens", "n_tokens")]
    both = docs.select(F.struct(*docs.columns).alias("docs"), encode_and_decode(vocabulary, "text").alias("encoded"))
    return both.select(*kept, F.decode("encoded.decoded", "utf-8").alias("text"), "encoded.tokens", F.size("encoded.tokens").alias("n_tokens"))


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_pii),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), name)
    return docs
