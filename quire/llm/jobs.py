"""Ready-made corpus jobs: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.clusters import cluster_vectors
from quire.llm.decontaminate import with_benchmark_matches
from quire.llm.fingerprints import build_lexicon, fingerprint_text, fingerprint_texts, likeness
from quire.llm.language import identify_language, learn_languages
from quire.llm.licenses import scan_licenses
from quire.llm.pii import KINDS, personal_data, spans_text
from quire.llm.sharding import place_rows
from quire.llm.similar import similar_texts
from quire.llm.token_counts import count_edited, share_counter
from quire.llm.tokens import encode_and_decode, share_vocabulary, tokens_text
from quire.llm.urls import judge_urls
from quire.llm.vector_codes import compress_vectors
from quire.llm.vectors import joined_numbers
from quire.llm.warc import header_value, read_archive, write_archive
from quire.operators.ids import number_rows
from quire.session import fresh_dir, save_table


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    A document is held out of the learning when the CRC-32 of its id, written in
    decimal, leaves 2 when divided by 4.
    """
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return documents.select("doc_id", "text", held_out.alias("held_out")).select(
        "doc_id", "held_out", identify_language(model, "text", spark).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four basic kinds, their digest, and all spans."""
    found = _read(spark, tables_dir, "documents").select("doc_id", personal_data("text").alias("spans"))
    basic = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, "")).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in KINDS[:4]]
    return found.select("doc_id", *(n.alias(f"n_{kind}") for kind, n in zip(KINDS, counts)), F.sha2(spans_text(basic), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its edits and the q-grams they share."""
    documents = with_benchmark_matches(_read(spark, tables_dir, "documents").select("doc_id", "text"), _read(spark, tables_dir, "benchmark"))
    return documents.select("doc_id", F.inline("matches"))


SHARDS = 40
ROW_BYTES = 16


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes; equal texts share a shard.

    A document counts its UTF-8 bytes and 16 more. Only texts whose copies
    exceed a whole shard are spread over several.
    """
    text = F.coalesce("text", F.lit(""))
    rows = save_table(_read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row_number")), "sizes")
    placed = place_rows(rows, ["text_hash", "text_crc32", "size"], SHARDS).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "row_number")
    return number_rows(placed, ["doc_id", "row_number"], 0, "slot", within=["shard"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of 4-word shingles and its group at a Jaccard similarity of 0.85.

    A group is named by its smallest document id.
    """
    documents = _read(spark, tables_dir, "documents")
    found = similar_texts(documents, words=4, percent=85)
    rows = save_table(documents.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, "text_hash"), "groups")
    names = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def rank_file() -> str:
    """The rank file of the multilingual 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of the ids and the decoded bytes."""
    vocabulary = share_vocabulary(spark, rank_file())
    documents = _read(spark, tables_dir, "documents").select("doc_id", encode_and_decode(vocabulary, "text").alias("both"))
    return documents.select("doc_id", F.size("both.tokens").cast("long").alias("n_tokens"),
                            F.sha2(tokens_text(F.col("both.tokens")), 256).alias("ids_sha256"),
                            F.sha2("both.decoded", 256).alias("decoded_sha256"))


def edited_token_counts(documents: DataFrame, ranks: str) -> DataFrame:
    """Token counts of ``documents`` (doc_id, text, edits) before and after their edits, and the characters encoded again.

    Every row counts, repeated ones too; ``count_edited`` says what NULLs and places beyond a text's end mean.
    """
    counter = share_counter(documents.sparkSession, ranks)
    return documents.select("doc_id", count_edited(counter, "text", "edits").alias("counts")).select("doc_id", "counts.*")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of a document that is a license notice, with the license and the match's coefficient."""
    return scan_licenses(_read(spark, tables_dir, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and their likeness to each other and to the next document.

    Documents are in order of falling id; the first follows the last. The copy's
    last third is replaced by as many characters from the next document's start.
    """
    documents = _read(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("doc_id", F.lit(-1)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    documents = documents.withColumn("text_hash", F.xxhash64("text"))
    order = number_rows(documents.select("key", "text_hash", F.length("text").alias("n_chars")).distinct(),
                        ["key", "text_hash"], 0, "place")
    total = order.count()
    following = order.select(F.pmod(F.col("place") + 1, F.lit(total)).alias("place"),
                             F.col("key").alias("next_key"), F.col("text_hash").alias("next_hash"))
    taker = order.select(F.pmod(F.col("place") - 1, F.lit(total)).alias("place"), F.col("key").alias("taker_key"),
                         F.col("text_hash").alias("taker_hash"), F.floor(F.col("n_chars") / 3).cast("int").alias("taken"))
    order = save_table(order.join(following, "place").join(taker, "place").drop("place"), "order")
    lexicon = save_table(build_lexicon(documents), "lexicon")

    texts = documents.join(order, ["key", "text_hash"])
    heads = (texts.select(F.col("taker_key").alias("key"), F.col("taker_hash").alias("text_hash"),
                          F.left("text", F.col("taken")).alias("head"))
             .groupBy("key", "text_hash").agg(F.first("head").alias("head")))
    kept = F.col("n_chars") - F.floor(F.col("n_chars") / 3).cast("int")
    both = texts.join(heads, ["key", "text_hash"]).select(
        "key", "text_hash", "text", F.concat(F.left("text", kept), "head").alias("edited"))
    versions = both.select("key", "text_hash", F.explode(F.array(
        F.struct(F.lit("").alias("edited_sha256"), "text"),
        F.struct(F.sha2("edited", 256).alias("edited_sha256"), F.col("edited").alias("text")))).alias("version"))
    found = save_table(fingerprint_texts(versions.select("key", "text_hash", "version.*"), ["key", "text_hash", "edited_sha256"],
                                         "text", lexicon), "fingerprints")
    own = found.where("edited_sha256 = ''").select("key", "text_hash", "hashes")
    edited = found.where("edited_sha256 <> ''").withColumnRenamed("hashes", "edited_hashes")
    after = own.select(F.col("key").alias("next_key"), F.col("text_hash").alias("next_hash"), F.col("hashes").alias("next_hashes"))
    rows = (documents.select("doc_id", "key", "text_hash").join(order, ["key", "text_hash"])
            .join(own, ["key", "text_hash"]).join(edited, ["key", "text_hash"]).join(after, ["next_key", "next_hash"]))
    return rows.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
                       fingerprint_text(F.col("hashes")).alias("fingerprint"),
                       fingerprint_text(F.col("edited_hashes")).alias("edited_fingerprint"),
                       likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
                       likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


# Domains with a path's start, and what happens to their pages.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by which rule, or else by which path template."""
    return judge_urls(_read(spark, tables_dir, "pages").select("page_id", "url"), "url", URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with its error, that of its label, and a digest of the codebooks.

    A NULL label counts as a label of its own.
    """
    embeddings = _read(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    found = compress_vectors(embeddings, "vec_id", "embedding", parts=16, entries=64, rounds=2)
    rows = save_table(found.rows, "codes")
    labels = rows.groupBy(F.col("label").alias("name")).agg(F.sum(F.col("error").cast("decimal(38,0)")).cast("long").alias("label_error"))
    digest = hashlib.sha256(joined_numbers(found.codebooks.reshape(-1)).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster of 16, its squared distance, the sums of these, and a digest of its centroid."""
    found = cluster_vectors(_read(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "vec_id", "embedding", clusters=16, rounds=3)
    sums = {row["cluster"]: int(row["inertia"]) for row in
            found.rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digests = [hashlib.sha256(joined_numbers(centroid).encode()).hexdigest() for centroid in found.centroids]
    clusters = spark.createDataFrame([(number, inertia, sum(sums.values()), digests[number]) for number, inertia in sums.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.rows.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


# The capture time that archived pages carry, as the table of pages has none.
CAPTURED_AT = _dt.datetime(2030, 1, 1)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from a new archive: its payload's size and digest, and the page that it revisits, if any."""
    folder = fresh_dir(spark, "archive")
    write_archive(_read(spark, tables_dir, "pages").select("page_id", "url", "html"), folder, "page_id", "url", "html", CAPTURED_AT)
    page_id = header_value("header", "WARC-Record-ID")
    return read_archive(spark, folder).select(
        F.when(page_id != "", page_id).cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(header_value("header", "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        header_value("header", "WARC-Type").alias("record_type"), header_value("header", "WARC-Refers-To").cast("long").alias("refers_to"))
