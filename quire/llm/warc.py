"""A content-addressed archive of web records.

Each distinct payload is stored once, under its SHA-256 digest. The exact header of every
record is stored apart from it. Reading joins the two and checks each payload
against its digest, so that the original records come back byte by byte.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.hotkeys import join_counted, part_of_copies, parts_of_copies

RESPONSE, REVISIT = "response", "revisit"
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
ID_PREFIX = "urn:record:"

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest as 32 upper-case base32 digits, as archives write it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are 40 bits, which are eight base32 digits.
    eights = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*eights), _DIGITS, _BASE32)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value. Line ends in a value would end the header early and are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(END)), F.lit(""))


def _id_line(name: str, record: Column) -> Column:
    return _line(name, F.concat(F.lit(f"<{ID_PREFIX}"), record.cast("string"), F.lit(">")))


def record_header(record_type: Column, record_id: Column, url: Column, digest: Column, refers_to: Column, size: Column,
                  captured_at: _dt.datetime) -> Column:
    """The WARC header and the HTTP header of one record. A revisit has no payload of its own."""
    length = F.when(record_type == RESPONSE, size).otherwise(0) + len(HTTP_HEADER)
    return F.concat(
        F.lit(f"WARC/1.1{END}"), _line("WARC-Type", record_type), _id_line("WARC-Record-ID", F.coalesce(record_id.cast("string"), F.lit(""))),
        _line("WARC-Date", F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))), _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)), _id_line("WARC-Refers-To", refers_to),
        _line("WARC-Profile", F.when(record_type == REVISIT, PROFILE)), _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", length.cast("string")), F.lit(END + HTTP_HEADER))


def header_value(header: str, name: str) -> Column:
    """The value of a header line, without the marks around an id; NULL where there is no such line."""
    found = F.regexp_extract(header, rf"\r\n{name}: (?:<{ID_PREFIX})?([^\r>]*)", 1)
    return F.when(F.contains(F.col(header), F.lit(f"{END}{name}: ")), found)


def write_archive(rows: DataFrame, folder: str, record_id: str, url: str, payload: str, captured_at: _dt.datetime,
                  least_bytes: int = 0) -> None:
    """Archive one record per row in the new ``folder``, as the tables ``payloads`` and ``records``.

    Of the rows with one payload of at least ``least_bytes``, that with the smallest id becomes a
    response and the others revisit it; rows that repeat the smallest id are responses, too.
    Smaller payloads are responses always. A NULL payload is an empty one, and a NULL id comes after all others.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = rows.select(F.col(record_id).alias("record_id"), F.col(url).alias("url"), text.alias("payload"))
    rows = rows.withColumn("address", F.unhex(F.sha2("payload", 256)))
    stored = rows.groupBy("address").agg(F.first("payload").alias("payload"), F.min("record_id").alias("owner"), F.count("*").alias("copies"))
    stored.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    spark = rows.sparkSession
    owners = spark.read.parquet(f"{folder}/payloads").select(
        "address", "owner", "copies", F.octet_length("payload").alias("size"), sha1_base32(F.col("payload")).alias("digest"))
    revisit = (F.col("size") >= least_bytes) & ~F.col("record_id").eqNullSafe(F.col("owner"))
    met = join_counted(rows.select("record_id", "url", "address"), owners, "address", "copies")
    header = record_header(F.when(revisit, REVISIT).otherwise(RESPONSE), F.col("record_id"), F.col("url"), F.col("digest"),
                           F.when(revisit, F.col("owner")), F.col("size"), captured_at)
    records = met.select("address", part_of_copies("copies", "record_id", "url").alias("part"), header.alias("header"))
    records.write.option("compression", "zstd").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record with its exact ``header`` and its full ``payload``, which revisits take from the record they name.

    A payload that no longer has the digest it is stored under stops the job.
    """
    intact = F.unhex(F.sha2("payload", 256)) == F.col("address")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "address", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(
            F.lit("damaged payload "), F.hex("address"))).cast("string")).alias("payload"),
        F.explode(parts_of_copies("copies")).alias("part"))
    return spark.read.parquet(f"{folder}/records").join(payloads, ["address", "part"]).select("header", "payload")


def record_text(header: str, payload: str) -> Column:
    """A whole record as it stands in a WARC file, but for the two line ends after it.

    Written by ``write.text`` with these as ``lineSep``, such records make up valid files.
    """
    return F.concat(header, F.when(header_value(header, "WARC-Type") == RESPONSE, F.col(payload)).otherwise(""))
