"""Corpus operators against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from quire.llm import jobs
from quire.llm.arrays import SLICE_BYTES
from quire.llm.decontaminate import with_benchmark_matches
from quire.llm.fingerprints import build_lexicon, fingerprint_texts, likeness
from quire.llm.language import build_model, count_phrases, fold_letters, identify_language
from quire.llm.licenses import NOTICES, scan_licenses
from quire.llm.pii import find_spans, personal_data, redact_personal_data
from quire.llm.sharding import best_fit, place_rows
from quire.llm.similar import keep_one_of_similar, similar_texts
from quire.llm.token_counts import count_edited, share_counter
from quire.llm.tokens import (PATTERN, Vocabulary, decode_tokens, encode_and_decode, encode_and_decode_slices, encode_text, read_ranks,
                              share_vocabulary)
from quire.llm.urls import judge_urls

# Odd texts: NULL, empty, blank, marks only, repeated, one very long word, many scripts.
ODD = [None, "", "  \n ", "!!! 123", "same text here", "same text here", "x" * 3000, "é ß 中文 1² don't we'll  \n\n go…", "a"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def library():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(jobs.rank_file()), special_tokens={})


def test_tokens_equal_the_library_and_decode(spark):
    vocabulary = share_vocabulary(spark, jobs.rank_file())
    rows = frame(spark, ODD).withColumn("tokens", encode_text(vocabulary, "text"))
    for row in rows.withColumn("back", decode_tokens(vocabulary, "tokens")).collect():
        assert row.tokens == library().encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_tokens_of_unusual_texts_equal_the_library(spark):
    # Two words whose letters alternate by the Thue-Morse sequence: polynomial hashes modulo 2**64 cannot tell them apart.
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    draw = random.Random(1)
    newer = [chr(c) for c in [*range(0x1C80, 0x1C90), *range(0xA7C0, 0xA7E0), *range(0x16D40, 0x16D7A), *range(0x10D40, 0x10D66), *range(0x31350, 0x31360)]]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    texts += ["".join(draw.choices([*newer, "a", "1", " ", "."], k=60)) for _ in range(300)]
    vocabulary = share_vocabulary(spark, jobs.rank_file())
    for row in frame(spark, texts).coalesce(1).withColumn("tokens", encode_text(vocabulary, "text")).collect():
        assert row.tokens == library().encode_ordinary(row.text)


def test_a_very_long_text_returns_from_its_tokens(spark):
    vocabulary = share_vocabulary(spark, jobs.rank_file())
    rows = spark.range(1).select(F.repeat(F.lit("some words, "), F.lit(1_700_000)).alias("text"))
    both = rows.select("text", encode_and_decode(vocabulary, "text").alias("both"))
    assert both.select(F.octet_length("text"), F.col("both.decoded") == F.encode("text", "utf-8")).first()[:] == (20_400_000, True)


def test_results_of_a_batch_leave_slice_by_slice():
    texts = ["some words, " * 50_000, None, "", "other words; " * 50_000, "a"] * 3
    parts = encode_and_decode_slices(Vocabulary(read_ranks(jobs.rank_file())), iter([pa.array(texts), pa.array([], pa.string())]))
    decoded = []
    for part in parts:
        pieces = part.field("decoded").to_pylist()
        assert sum(map(len, pieces)) <= SLICE_BYTES
        decoded += pieces
    assert [piece.decode() for piece in decoded] == [text or "" for text in texts]


def test_counts_follow_edits(spark):
    draw = random.Random(7)
    pieces = ["'", " ", "\n", "ll", "re", "é", "12", "word", "  ", "'s"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 120))) for _ in range(60)] + [None]
    edits = [[(draw.randint(0, 200), draw.randint(0, 200), draw.choice([*pieces, None])) for _ in range(4)] for _ in texts]
    counter = share_counter(spark, jobs.rank_file())
    rows = spark.createDataFrame(list(zip(texts, edits)), "text string, edits array<struct<start:int,stop:int,replacement:string>>")
    for row in rows.withColumn("counts", count_edited(counter, "text", "edits")).collect():
        text = row.text or ""
        assert row.counts.tokens_before == len(library().encode_ordinary(text))
        for start, stop, replacement in row.edits:
            text = text[:start] + (replacement or "") + text[max(min(start, len(text)), stop):]
        assert (row.counts.chars_after, row.counts.tokens_after) == (len(text), len(library().encode_ordinary(text)))


def shingles(text, words):
    found = (text or "").split()
    return {tuple(found[k:k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set())


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_texts_equal_all_pairs(spark, words, percent):
    draw = random.Random(words)
    bases = [[draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(60)] for _ in range(4)]
    texts = list(ODD)
    for _ in range(60):
        copy = list(draw.choice(bases))
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(60)] = draw.choice("klmnop")
        texts.append(" ".join(copy))
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    rows = frame(spark, texts)
    found = rows.withColumn("text_hash", F.xxhash64("text")).join(similar_texts(rows, "text", words, percent), "text_hash").collect()
    assert len(found) == len(texts)
    names = {r.doc_id: r.component for r in found}
    assert all(r.size == len(sets[r.doc_id]) for r in found)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b]:
                assert (names[a] == names[b]) == (group[a] == group[b])
    kept = {r.doc_id for r in keep_one_of_similar(rows, "doc_id", words=words, percent=percent).collect()}
    assert kept == {k for k in range(len(texts)) if not sets[k] or k == min(j for j, g in enumerate(group) if g == group[k])}


def test_benchmark_items_with_few_edits_are_found(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards boil a pot of strange green soup by the river."
    texts = [f"Before it. {item.upper()} And after.", item.replace("seven", "sevn").replace("green", "grxen"), item[:40], *ODD]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id bigint, text string")
    found = {r.doc_id: [(m.item_id, m.edits) for m in r.found]
             for r in with_benchmark_matches(frame(spark, texts), benchmark, matches="found").collect()}
    assert found.pop(0) == [(5, 0)] and found.pop(1) == [(5, 2)]
    assert not any(found.values())


def edits_of_best_part(item, text):
    """Fewest character edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return min(row)


def folded(text):
    return " ".join("".join(c.lower() if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text).split())


def test_all_items_within_the_budget_are_found(spark):
    draw = random.Random(8)
    letters = "abcdefg éß中 hij"
    items = ["".join(draw.choices(letters, k=draw.randint(40, 200))).strip() for _ in range(30)] + ["E = mc2 x", "ñu", "a-b", "!?"]

    def edit(text):
        for _ in range(draw.randint(0, 1 + len(text) // 20)):
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice(["", "z", "中"]) + text[at + draw.randint(0, 1):]
        return text

    texts = [f"{'zz yy ' * draw.randint(0, 5)}{edit(draw.choice(items))} {'xx ' * draw.randint(0, 3)}" for _ in range(150)]
    want = set()
    for i, text in enumerate(texts):
        for k, item in enumerate(map(folded, items)):
            budget = max(0, min(int(len(item) * 0.05), len(item) // 12 - 1))
            if item and (edits_of_best_part(item, folded(text)) <= budget if len(item) >= 12 else f" {item} " in f" {folded(text)} "):
                want.add((i, k))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, m.item_id) for r in with_benchmark_matches(frame(spark, texts), benchmark).collect() for m in r.matches}
    assert found == want and len(want) > 80


def test_phrases_equal_a_plain_search_for_the_longest_ones():
    draw = random.Random(5)
    samples = {"a": "abcabcabc bca cab aabbcc" + "".join(draw.choices("abc ", k=300)), "b": "".join(draw.choices("abd ", k=300)), "c": "abcab"}
    texts = ["", "a", "x", "abc" * 900, "abcab" * 700, "ab" * 1500 + "x", *("".join(draw.choices("abcdx ", (9, 9, 9, 2, 1, 3), k=draw.randint(1, 1500)))
                                                                      for _ in range(60))]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    letters, offsets = fold_letters(data, np.cumsum([0, *map(len, texts)]))
    model = build_model(samples)
    found = count_phrases(model, letters, offsets)
    for column, language in enumerate(model.languages):
        sample = samples[language]
        while "  " in sample:
            sample = sample.replace("  ", " ")
        for row in range(len(texts)):
            text, at, phrases = letters[offsets[row] : offsets[row + 1]].tobytes().decode(), 0, 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at : at + size + 1] in sample:
                    size += 1
                at, phrases = at + size, phrases + 1
            assert found[row, column] == phrases, (language, texts[row][:40])


def test_language_of_mixed_rows(spark):
    model = build_model({"en": "the cat and the dog were in the house with that man " * 4, "de": "der hund und die katze waren in dem haus mit dem mann " * 4})
    rows = frame(spark, ["The man and the cat", "Die Katze und der Mann", *ODD]).select("doc_id", identify_language(model, "text", spark).alias("f"))
    got = {r.doc_id: r.f for r in rows.collect()}
    assert (got[0].lang, got[1].lang) == ("en", "de")
    assert all(got[k].lang == "und" and got[k].score == 0 for k in (2, 3, 4, 5))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and the account only have valid check digits.
    text = "Mail a_b@x.example.com, host 10.0.0.256 or 10.0.0.1, card 4111 1111 1111 1111, +1 (555) 555-0100, GB82 WEST 1234 5698 7654 32"
    rows = frame(spark, [text, *ODD]).select("doc_id", personal_data("text").alias("spans"), redact_personal_data("text").alias("clean"))
    first, *rest = rows.orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.stop]) for s in first.spans] == [
        ("email", "a_b@x.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"),
        ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert "@" not in first.clean and [r.clean for r in rest] == ODD and not any(r.spans for r in rest)


@pytest.mark.parametrize("after", ["BIC", "SWIFT", "BANK CODE", "DE89 3704 0044 0532 0130 00", ""])
def test_accounts_end_before_words_in_capitals(after):
    # Account numbers made up for the documentation of IBANs, and a reference made up here.
    for account in ("ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034"):
        text = f"REF AB12 3456 7890 {account} {after}"
        found = [text[s["start"]:s["stop"]] for s in find_spans(text) if s["kind"] == "iban"]
        assert found == [account] + [after] * after.startswith("DE89")


def test_license_notices(spark):
    found = scan_licenses(frame(spark, ["Text\nReleased under the MIT license!\nMore", "MIT", *ODD])).collect()
    assert [(r.doc_id, r.line, r.license, r.dice) for r in found] == [(0, 1, "MIT", 1.0)]


def test_license_notices_among_other_words_and_over_lines(spark):
    mit, gpl = (max((t for name, t in NOTICES if name == license), key=len) for license in ("MIT", "GPL-3.0"))
    texts = ["Copyright 2020 Foo Bar. Released under the MIT License. Licensed under CC BY 4.0, too.", "Title\n\n" + textwrap.fill(mit, 70), f"See: {gpl} End.",
             "Released under\nthe BSD License", "Released by them under a license"]
    found = scan_licenses(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.line, r.license, r.dice) for r in found) == [
        (0, 0, "CC-BY-4.0", 1.0), (0, 0, "MIT", 1.0), (1, 2, "MIT", 1.0), (2, 0, "GPL-3.0", 1.0), (3, 0, "BSD", 1.0)]


def test_equal_texts_have_equal_fingerprints(spark):
    rows = frame(spark, [*ODD, "one two three four", "one two five six", "one two five six"])
    found = {r.doc_id: r.hashes for r in fingerprint_texts(rows, ["doc_id"], "text", build_lexicon(rows, most=0.9)).collect()}
    assert len(found) == len(ODD) + 3
    assert found[0] == found[1] and found[4] == found[5] and found[10] == found[11] and found[9] != found[10]


def test_near_copies_in_a_large_group_are_alike(spark):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(2000)]
    base = draw.sample(words, 200)
    copies = [" ".join([*base[:k], draw.choice(words), *base[k + 1:]]) for k in range(40)]
    rows = frame(spark, [*copies, *[" ".join(base)] * 20, *(" ".join(draw.sample(words, 100)) for _ in range(80))])
    found = fingerprint_texts(rows, ["doc_id"], "text", build_lexicon(rows)).where("doc_id in (0, 1, 50, 100, 101)")
    pairs = found.alias("a").join(found.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    alike = {(r.a, r.b): r.l for r in pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"),
                                                  likeness(F.col("a.hashes"), F.col("b.hashes")).alias("l")).collect()}
    assert min(alike[0, 1], alike[0, 50], alike[1, 50]) > 0.5 and alike[100, 101] < 0.1


def test_shards_are_even_and_keep_groups(spark):
    draw = random.Random(2)
    sizes = {group: draw.randint(1, 500) for group in range(400)}
    data = [(k, k % 400, sizes[k % 400]) for k in range(600)] + [(1000 + k, 999, 100) for k in range(600)]
    # Columns named like the operator's own come through unchanged.
    rows = spark.createDataFrame([(*row, k) for k, row in enumerate(data)], "row_number bigint, name int, size bigint, part int").withColumns(
        {name: F.col("part") for name in ("bytes", "rows", "parts", "block", "own", "group_0")})
    placed = place_rows(rows, ["name"], 8).collect()
    assert sorted(placed, key=lambda r: r.part)[7].asDict() == {**dict.fromkeys(("part", "bytes", "rows", "parts", "block", "own", "group_0"), 7), "row_number": 7,
                                                                "name": 7, "size": sizes[7], "shard": next(r.shard for r in placed if r.part == 7)}
    assert len(placed) == len(data)
    loads = [sum(r.size for r in placed if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) <= 0.02 * sum(loads) / 8
    assert all(len({r.shard for r in placed if r.name == name}) == 1 for name in sizes)
    assert place_rows(rows.limit(0), ["name"], 8).count() == 0


def test_packing_equals_a_plain_search_for_the_tightest_bin():
    draw = random.Random(6)
    sizes = sorted((draw.randint(1, 90) for _ in range(200)), reverse=True)
    room, plain = [1000.0] * 7, [1000.0] * 7
    for size, chosen in zip(sizes, best_fit(sizes, room)):
        fitting = [r for r in plain if r >= size]
        assert plain[chosen] == (min(fitting) if fitting else max(plain))
        plain[chosen] -= size
    assert room == plain


def test_one_group_with_half_of_all_rows(spark):
    rows = spark.range(20_000).selectExpr("id AS row_number", "IF(id % 2 = 0, 0, id) AS name", "10L AS size")
    loads = [r["count"] for r in place_rows(rows, ["name"], 10).groupBy("shard").count().collect()]
    assert sum(loads) == 20_000 and len(loads) == 10 and max(loads) - min(loads) < 60


def test_url_verdicts(spark):
    urls = [f"http://a.example.com/{lang}/{k}" for k in range(20) for lang in ("de", "en")] + [None, "no scheme", "HTTP://A.Example.COM/de/x?q=/en/", "http://com"]
    got = {r.url: r for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", {"example.com/de/": "block"}).collect()}
    assert got["http://a.example.com/en/3"].verdict == "allow" and got["http://a.example.com/de/3"].verdict == "block"
    odd = got["HTTP://A.Example.COM/de/x?q=/en/"]
    assert (odd.host, odd.path, odd.rule) == ("a.example.com", "/de/x", "example.com/de/")
    assert (got[None].host, got["no scheme"].path, got["http://com"].verdict) == ("", "", "allow")


def test_a_rare_blocked_segment_leaves_its_siblings_allowed(spark):
    urls = [f"http://example.com/{'de' if k < 10 else 'en' if k % 2 else 'fr'}/{k}" for k in range(1000)]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", {"example.com/de/": "block"})
    assert {(r.verdict, r.template) for r in got.collect()} == {("block", "/de/*"), ("allow", "/en/*"), ("allow", "/fr/*")}


def test_templates_speak_for_urls_without_a_rule(spark):
    # The rule covers members whose number begins with 1 to 3; the others have the same kind of page.
    urls = [f"http://example.com/{k}/wall" for k in range(100, 500)] + [f"http://example.com/help/{k}" for k in range(40)]
    rules = {f"example.com/{k}": "block" for k in (1, 2, 3)}
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", rules).collect()}
    assert got["http://example.com/450/wall"] == (None, "block") and got["http://example.com/150/wall"] == ("example.com/1", "block")
    assert all(got[u] == (None, "allow") for u in urls if "help" in u)


@pytest.mark.parametrize("job", [jobs.document_languages, jobs.document_personal_data, jobs.benchmark_leaks, jobs.document_shards,
                                 jobs.similar_documents, jobs.document_tokens, jobs.license_notices, jobs.document_fingerprints, jobs.page_verdicts])
def test_jobs_take_odd_tables(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = job(spark, folder).collect()
    if job not in (jobs.benchmark_leaks, jobs.license_notices):
        table = "pages" if job is jobs.page_verdicts else "documents"
        assert len(rows) == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_edited_copies_follow_the_order(spark, sf0001):
    texts = sorted(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect(), reverse=True)
    found = {r.doc_id: r.edited_sha256 for r in jobs.document_fingerprints(spark, sf0001).collect()}
    for k, (doc_id, text) in enumerate(texts):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + texts[(k + 1) % len(texts)][1][:cut]
        assert found[doc_id] == hashlib.sha256(edited.encode()).hexdigest()
