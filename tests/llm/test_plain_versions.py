"""Corpus operators against plain Python loops over random rows. All texts, addresses and numbers are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import reduce
from operator import xor

import numpy as np
import xxhash

from quire.llm import fingerprints, urls
from quire.llm.arrays import repeated_values
from quire.llm.fingerprints import build_lexicon, fingerprint_texts
from quire.llm.licenses import scan_licenses
from quire.llm.pii import find_spans, luhn
from quire.llm.urls import judge_urls


def hash64(data: bytes, seed: int = 42) -> int:
    """Spark's xxhash64, a signed number."""
    return int.from_bytes(xxhash.xxh64(data, seed=seed % 2**64).digest(), "big", signed=True)


def number64(value: int, size: int = 8, seed: int = 42) -> int:
    return hash64(value.to_bytes(size, "little", signed=True), seed)


def plain_lexicon(texts, least, most):
    rows, distinct = Counter(), Counter()
    for text, copies in Counter(texts).items():
        for word in plain_terms(text):
            rows[word] += copies
            distinct[word] += 1
    return {w for w in rows if rows[w] >= max(2, len(texts) * least) and distinct[w] <= len(set(texts)) * most}


def plain_terms(text):
    return {w for w in re.split(r"[\W_]+", (text or "").lower()) if w}


def plain_subset(term):
    place = number64(hash64(term.encode())) % fingerprints.WHEEL
    bounds = [*range(16, 97, 16), *range(100, 145, 4), *range(145, 157)]
    return next((k for k, bound in enumerate(bounds) if place < bound), fingerprints.SUBSETS)


def plain_fingerprint(text, lexicon):
    words = plain_terms(text)
    few = len(words & lexicon) < len(words) * fingerprints.FEW
    by_subset = defaultdict(set)
    for word in words:
        by_subset[plain_subset(word)].add(word)
    values = {}
    for subset, members in by_subset.items():
        used = members & lexicon or (members if few else set())
        if used:
            values[subset] = reduce(xor, (hash64(w.encode()) for w in used))
    seed = 42
    for subset in sorted(values):
        seed = number64(values[subset], seed=number64(subset, 4, seed))
    return [seed if values else hash64((text or "").encode()), *(values.get(k) for k in range(fingerprints.SUBSETS))]


def test_fingerprints_equal_a_plain_loop(spark):
    draw = random.Random(11)
    words = [f"w{k}é" for k in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice((1, 5, 60)))) for _ in range(60)]
    texts += [texts[2]] * 30 + [None, "", "?!", "W1é w1É, W2é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fingerprint_texts(rows, ["doc_id"], "text", build_lexicon(rows, least=0.05, most=0.2)).collect()
    lexicon = plain_lexicon(texts, 0.05, 0.2)
    assert 20 < len(lexicon) < 300 and len(found) == len(texts)
    for row in found:
        assert row.hashes == plain_fingerprint(texts[row.doc_id], lexicon)


def plain_templates(paths, level=0):
    """The template of each (path, label) by what follows its first ``level`` segments."""
    if level == urls.LEVELS:
        return {path: "/**" if len(segments(path)) > level else "" for path, _ in paths}
    children = defaultdict(list)
    for path, label in paths:
        children[(segments(path) + [None] * urls.LEVELS)[level]].append((path, label))
    ended = children.pop(None, [])
    found = {path: "" for path, _ in ended}
    everything = [label for child in children.values() for _, label in child]
    merged = []
    for segment, child in children.items():
        own = [label for _, label in child]
        if keeps_branch(own, everything):
            found |= {path: f"/{segment}{rest}" for path, rest in plain_templates(child, level + 1).items()}
        else:
            merged += child
    if merged:
        found |= {path: f"/*{rest}" for path, rest in plain_templates(merged, level + 1).items()}
    return found


def segments(path):
    return path.lstrip("/").split("/")


def keeps_branch(own, everything):
    labelled, all_labelled = (sum(x is not None for x in part) for part in (own, everything))
    if not labelled:
        return len(own) >= max(urls.FIXED_URLS, urls.FIXED_SHARE * len(everything))
    others = all_labelled - labelled
    if not others:
        return True
    blocked, all_blocked = own.count("block"), everything.count("block")
    rate = all_blocked / all_labelled
    error = (rate * (1 - rate) * (1 / labelled + 1 / others)) ** 0.5
    return abs(blocked / labelled - (all_blocked - blocked) / others) > urls.DIFFERENT * error


def test_templates_equal_a_plain_tree(spark):
    draw = random.Random(5)
    rules = {"a.example/x/": "block", "a.example/y/1": "block", "a.example/y/": "allow", "b.example/z/": "allow"}
    hosts, names = ["a.example", "www.a.example", "b.example"], ["x", "y", "z", "", *map(str, range(30))]
    pages = [(draw.choice(hosts), "".join("/" + draw.choice(names[: draw.choice((3, 34))]) for _ in range(draw.randint(0, 6)))) for _ in range(1500)]
    found = judge_urls(spark.createDataFrame([(f"http://{h}{p}",) for h, p in pages], "url string"), "url", rules).collect()
    assert len(found) == len(pages)

    def rule_of(host, path):
        fitting = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
        return max(fitting, key=len, default=None)

    expected = {}
    for host in hosts:
        labelled = [(p, rules.get(rule_of(h, p))) for h, p in pages if h == host]
        templates = plain_templates(labelled)
        counts = defaultdict(list)
        for path, label in labelled:
            counts[templates[path]].append(label)
        for path, label in labelled:
            known = [x for x in counts[templates[path]] if x]
            purity = known.count("block") / (len(known) + urls.SMOOTHING)
            expected[host, path] = (rule_of(host, path), templates[path], round(purity, 9), label or ("block" if purity >= urls.REJECTED else "allow"))
    assert {(r.host, r.path): (r.rule, r.template, round(r.purity, 9), r.verdict) for r in found} == expected
    assert {"block", "allow"} == {r.verdict for r in found if r.rule is None}


def test_basic_personal_data_equals_plain_patterns():
    draw = random.Random(8)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "b.c", "é", "x@y.zz", "10.0.0.1", "255.256.1.1", "4111 1111 1111 1111", "+1 555 555 0100", "\n", "٣", *"0123456789"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def confirmed(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind == "ip" and max(map(int, match.split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    seen = Counter()
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 40)))
        plain = {(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if confirmed(kind, m[0])}
        assert {(s["kind"], s["start"], s["stop"]) for s in find_spans(text) if s["kind"] in patterns} == plain, text
        seen.update(kind for kind, *_ in plain)
    assert min(seen[kind] for kind in patterns) > 100


def plain_notices(text, notices, least=0.8):
    """(line, license, dice) of the best windows that do not overlap, after a look at all windows."""
    words = [(line, w) for line, content in enumerate(text.split("\n")) for w in re.split(r"[\W_]+", content.lower()) if w]
    pairs = [(a[0], f"{a[1]} {b[1]}") for a, b in zip(words, words[1:])]
    runs = []
    for license, notice in notices:
        given = re.split(r"[\W_]+", notice.lower())
        known = {f"{a} {b}" for a, b in zip(given, given[1:])}
        for start in range(len(pairs)):
            best = (0.0, 0)
            for stop in range(start, len(pairs)):
                window = [p for _, p in pairs[start:stop + 1]]
                shared = known & set(window)
                size = len(shared) + sum(p not in known for p in window)
                best = max(best, (2 * len(shared) / (size + len(known)), -stop))
            if best[0] >= least and pairs[start][1] in known:
                runs.append((-best[0], start + best[1], license, start, -best[1]))
    taken = []
    for run in sorted(set(runs)):
        if all(run[4] < t[3] or t[4] < run[3] for t in taken):
            taken.append(run)
    return {(pairs[start][0], license, round(-dice, 9)) for dice, _, license, start, _ in taken}


def test_notices_equal_a_look_at_all_windows(spark):
    draw = random.Random(4)
    notices = [("A", "free to use and to copy by all"), ("B", "free to use and to copy by members only"), ("C", "all rights kept")]
    words = sorted({w for _, notice in notices for w in notice.split()}) + ["other"]
    texts = []
    for _ in range(150):
        text = draw.choices(words, k=draw.randint(0, 8))
        for _, notice in draw.choices(notices, k=draw.randint(1, 3)):
            given = notice.split()
            if draw.random() < 0.5:
                given[draw.randrange(len(given))] = draw.choice(words)
            text += given + draw.choices(words, k=draw.randint(0, 3))
        texts.append("".join(w + draw.choice("    \n") for w in text))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(set)
    for r in scan_licenses(rows, notices=notices).collect():
        found[r.doc_id].add((r.line, r.license, round(r.dice, 9)))
    assert len(found) > 100
    for k, text in enumerate(texts):
        assert found[k] == plain_notices(text, notices), text


def test_repeated_values_equal_a_plain_count():
    draw = random.Random(9)
    for size in [0, 1, 2, 3, *range(4, 200)]:
        values = [draw.randrange(1 + size // 2) for _ in range(size)]
        for least in (2, 3):
            found, counts = repeated_values(np.array(values, np.uint64), least)
            assert dict(zip(found.tolist(), counts.tolist())) == {v: n for v, n in Counter(values).items() if n >= least}
