"""Abstract listings: each file's text becomes records of (start, title, body).

A listing is one row (the whole file). It is parsed with array expressions
inside that row: lines, record starts and bodies are computed without any
shuffle, and each file is parsed by exactly one task.

Format: a record starts at each line whose first character is not white
space. Its first line is '#', digits, white space, an optional '[tag]', then
the title. The next line names the authors, with a middle dot between them; the
remaining lines, joined with LF and stripped, are the body. Leading blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import EDGE_SPACE_CLASS, normalize_title, strip_edges

_ASCII_SPACE = "[ \\t\\n\\r\\f\\x{0b}]"
_TITLE_LINE = f"(?s)^#[0-9]+{_ASCII_SPACE}+(?:\\[[^\\]]*\\])?{_ASCII_SPACE}*(.*)$"
_STARTS_RECORD = f"^[^{EDGE_SPACE_CLASS[1:-1]}]"
_BLANK = f"^{EDGE_SPACE_CLASS}*$"
_BETWEEN_AUTHORS = "\u00b7"


def _record(lines: Column, count: Column, starts: Column, path: Column, with_authors: bool) -> Column:
    def build(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get(starts, k + 1), count)
        head = F.get(lines, start)
        matched = head.rlike(_TITLE_LINE)
        title = strip_edges(F.regexp_extract(head, _TITLE_LINE, 1))
        body_lines = F.slice(lines, start + 3, F.greatest(end - start - 2, F.lit(0)))
        bad = ~matched | (title == "")
        authors = F.array().cast("array<string>")
        if with_authors:
            names = F.transform(F.split(F.get(lines, start + 1), _BETWEEN_AUTHORS), strip_edges)
            authors = F.when(~bad & (start + 1 < end), F.filter(names, lambda name: name != "")).otherwise(authors)
        line_no = (start + 1).cast("int")
        error = F.when(bad, F.format_string("Error on line %d of %s: Abstract title is missing", line_no, path))
        return F.struct(
            line_no.alias("start"),
            F.when(~bad, title).alias("title"),
            authors.alias("authors"),
            F.when(~bad, strip_edges(F.array_join(body_lines, "\n"))).alias("body"),
            error.alias("error"),
        )

    return F.transform(starts, build)


def read_abstracts(files: DataFrame, path: str = "path", text: str = "text", with_authors: bool = False) -> DataFrame:
    """Parse every listing into (path, start, title, authors, body, error) records.

    A malformed title line gives a record with NULL title and body and an
    ``error`` naming the line; parsing of that file stops there. An empty
    file gives no records. ``authors`` is filled only on request, in the order of the listing.
    """
    lines = F.transform(F.split(F.col(text), "\n", -1), lambda l: F.regexp_replace(l, "\r\\z", ""))
    parsed = files.select(F.col(path).alias("path"), lines.alias("lines"))
    parsed = parsed.withColumn("n", F.size("lines"))
    first = F.array_position(F.transform("lines", lambda l: ~l.rlike(_BLANK)), F.lit(True)) - 1
    parsed = parsed.withColumn("first", first)
    starts = F.filter(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda i: (F.col("first") >= 0) & ((i == F.col("first")) | ((i > F.col("first")) & F.get(F.col("lines"), i).rlike(_STARTS_RECORD)))
    )
    # Each array is computed once per file and then referenced, so parsing
    # stays linear in the number of lines.
    parsed = parsed.withColumn("starts", starts)
    parsed = parsed.withColumn("records", _record(F.col("lines"), F.col("n"), F.col("starts"), F.col("path"), with_authors))
    parsed = parsed.withColumn(
        "failed_at", F.array_position(F.transform("records", lambda r: r["error"].isNotNull()), F.lit(True)))
    kept = F.filter("records", lambda r, k: (F.col("failed_at") == 0) | (k < F.col("failed_at")))
    return parsed.select("path", F.inline(kept))


def dedupe_abstracts(records: DataFrame) -> DataFrame:
    """One body per (path, normalized title): the record with the largest start wins."""
    good = records.where(F.col("error").isNull()).withColumn("normalized_title", normalize_title("title"))
    return good.groupBy("path", "normalized_title").agg(
        F.max("start").alias("start"), F.max_by("body", "start").alias("body"))


def read_with(files: DataFrame, reader: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Read listings with a user reader: a DataFrame-to-DataFrame function that
    takes (path, text) rows and returns the read_abstracts columns."""
    result = files.transform(reader)
    expected = ["path", "start", "title", "authors", "body", "error"]
    missing = [c for c in expected if c not in result.columns]
    if missing:
        raise ValueError(f"abstract reader output lacks columns {missing}")
    return result.select(*expected)


def tab_separated_reader(files: DataFrame) -> DataFrame:
    """A second listing format: one record per line, 'number<TAB>title<TAB>body'.

    Lines without two tabs are errors; blank lines are skipped. It shows how a
    user-supplied format plugs into the same records as the default reader.
    """
    lines = files.select("path", F.posexplode(F.split(F.col("text"), "\r?\n", -1)).alias("pos", "line"))
    lines = lines.where(~F.col("line").rlike(_BLANK))
    parts = F.split(F.col("line"), "\t", 3)
    ok = F.size(parts) == 3
    return lines.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("start"),
        F.when(ok, strip_edges(F.get(parts, 1))).alias("title"),
        F.array().cast("array<string>").alias("authors"),
        F.when(ok, strip_edges(F.get(parts, 2))).alias("body"),
        F.when(~ok, F.format_string("Error on line %d of %s: expected number, title and body", (F.col("pos") + 1).cast("int"), F.col("path"))).alias("error"),
    )
