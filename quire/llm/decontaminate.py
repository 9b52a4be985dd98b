"""Benchmark decontamination by q-gram filtering and banded alignment.

A text that holds a benchmark item of ``m`` characters with at most ``k`` edits
shares at least ``m + 1 - q * (k + 1)`` of the item's q-grams with it, all near
one diagonal. Shared q-grams are counted in overlapping diagonal bands; bands
that reach that number are verified by a banded alignment. Items shorter than a
q-gram leave no room for edits and are found as whole words, unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.arrays import mix, utf8_slices
from quire.session import save_table, share

# Length of a q-gram in characters, and the share of an item's characters that may be edited.
Q = 12
EDIT_SHARE = 0.05

# The benchmark is held in memory in blocks of at most about this many bytes; each block reads the texts once.
BLOCK_BYTES = 8_000_000

FILTER_BITS = 22
MATCHES_TYPE = "array<struct<item_id:bigint,edits:int,shared:int>>"
_MATCHES_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("shared", pa.int32())]))

# Letters A-Z become small, other ASCII characters but digits become blanks; all others stay.
BLANK = 32
_FOLDED = np.full(128, BLANK, dtype=np.uint32)
_FOLDED[48:58] = np.arange(48, 58)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)

_MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items and their q-grams: sorted distinct ``grams`` with their places in the items."""

    ids: np.ndarray
    texts: tuple[np.ndarray, ...]
    budgets: np.ndarray
    needed: np.ndarray
    seen: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray
    items: np.ndarray
    places: np.ndarray
    short: dict[bytes, list[int]]


def fold_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters with runs of blanks cut to one, and the rows' offsets among them."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    folded = np.where(points < 128, _FOLDED[np.minimum(points, 127)], points)
    keep = folded != BLANK
    keep[1:] |= keep[:-1]
    sizes = np.concatenate([[0], np.cumsum(keep)])
    return folded[keep], sizes[characters[offsets]]


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the 12 characters at every position that has so many after it."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    wide = text.astype(np.uint64)
    # A character has 21 bits, so three of them fit a number as they are.
    threes = mix(wide[:-2] | wide[1:-1] << np.uint64(21) | wide[2:] << np.uint64(42))
    first, second, third = (np.uint64(m) for m in _MIXERS)
    return mix(threes[:-9] + threes[3:-6] * first + threes[6:-3] * second + threes[9:] * third)


def index_items(rows: list[tuple[int, str]], edit_share: float = EDIT_SHARE) -> ItemIndex:
    """Index of benchmark items. Only items without any letter, digit or other sign left after folding are left out."""
    ids, texts, short = [], [], {}
    for item_id, text in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        folded, _ = fold_words(data, np.array([0, len(data)]))
        signs = np.flatnonzero(folded != BLANK)
        folded = folded[signs[0] : signs[-1] + 1] if len(signs) else folded[:0]
        if len(folded) >= Q:
            ids.append(item_id)
            texts.append(folded)
        elif len(folded):
            short.setdefault(folded.tobytes(), []).append(item_id)
    sizes = np.array([len(t) for t in texts], np.int64)
    budgets = np.maximum(0, np.minimum((sizes * edit_share).astype(np.int64), sizes // Q - 1))
    hashes = np.concatenate([gram_hashes(t) for t in texts]) if texts else np.zeros(0, np.uint64)
    counts = sizes - Q + 1
    items = np.repeat(np.arange(len(texts)), counts)
    places = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.argsort(hashes, kind="stable")
    grams, firsts = np.unique(hashes[order], return_index=True)
    seen = np.zeros(1 << FILTER_BITS, dtype=bool)
    seen[grams >> np.uint64(64 - FILTER_BITS)] = True
    return ItemIndex(np.array(ids, np.int64), tuple(texts), budgets, sizes + 1 - Q * (budgets + 1), seen,
                     grams, np.append(firsts, len(hashes)), items[order], places[order], short)


def banded_distance(item: np.ndarray, text: np.ndarray, budget: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``, or ``budget + 1`` if there are more.

    The band reaches ``budget`` diagonals beyond both ends of ``text``, which may be cut off there.
    """
    at = text.tobytes().find(item.tobytes())
    if at >= 0 and at % item.itemsize == 0:
        return 0
    width = max(1, len(text) - len(item) + 2 * budget + 1)
    padded = np.concatenate([np.zeros(budget, text.dtype), text, np.zeros(len(item) + width, text.dtype)])
    steps = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i, symbol in enumerate(item):
        costs = costs + (padded[i : i + width] != symbol)
        costs[:-1] = np.minimum(costs[:-1], previous[1:] + 1) if i else np.minimum(costs[:-1], 1)
        costs = np.minimum.accumulate(costs - steps) + steps
        previous = costs
        if costs.min() > budget:
            return budget + 1
    return int(costs.min())


def find_short_items(short: dict[bytes, list[int]], text: np.ndarray, bounds: np.ndarray) -> dict[int, list[dict]]:
    """Items shorter than a q-gram that stand in a row as whole words."""
    found: dict[int, set[int]] = {}
    edge = np.zeros(len(text) + 1, bool)  # between two words, or at a row's end
    edge[bounds] = True
    edge[:-1] |= text == BLANK
    edge[1:] |= text == BLANK
    starts = np.flatnonzero(edge[:-1] & (text != BLANK))
    for length in sorted({len(item) // text.itemsize for item in short}):
        at = starts[starts + length <= len(text)]
        at = at[edge[at + length]]
        wanted = np.array([np.frombuffer(item, text.dtype) for item in short if len(item) == length * text.itemsize])
        for place in range(length):
            at = at[np.isin(text[at + place], wanted[:, place])]
        rows = np.searchsorted(bounds, at, side="right") - 1
        for start, row in zip(at.tolist(), rows.tolist()):
            if start + length <= bounds[row + 1]:
                found.setdefault(row, set()).update(short.get(text[start : start + length].tobytes(), ()))
    return {row: [{"item_id": int(i), "edits": 0, "shared": 0} for i in sorted(items)] for row, items in found.items() if items}


def find_items(index: ItemIndex, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[dict]]:
    """Matched items by row; rows without a match are absent."""
    text, bounds = fold_words(data, offsets)
    found = find_short_items(index.short, text, bounds) if index.short else {}
    for row, matches in find_long_items(index, text, bounds).items():
        found.setdefault(row, []).extend(matches)
    return found


def find_long_items(index: ItemIndex, text: np.ndarray, bounds: np.ndarray) -> dict[int, list[dict]]:
    """Matched items of at least a q-gram by row."""
    hashes = gram_hashes(text)
    hits = np.flatnonzero(index.seen[hashes >> np.uint64(64 - FILTER_BITS)])
    if not len(hits) or not len(index.grams):
        return {}
    slots = np.searchsorted(index.grams, hashes[hits])
    slots[slots == len(index.grams)] = 0
    exact = index.grams[slots] == hashes[hits]
    hits, slots = hits[exact], slots[exact]
    rows = np.searchsorted(bounds, hits, side="right") - 1
    inside = hits + Q <= bounds[rows + 1]
    hits, slots, rows = hits[inside], slots[inside], rows[inside]
    if not len(hits):
        return {}
    # One entry for each place of a shared q-gram in an item.
    copies = index.firsts[slots + 1] - index.firsts[slots]
    entries = np.repeat(index.firsts[slots] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    hits, rows = np.repeat(hits, copies), np.repeat(rows, copies)
    items, places = index.items[entries], index.places[entries]
    # Pairs that share too few q-grams anywhere need no bands.
    _, pair, totals = np.unique(rows * len(index.ids) + items, return_inverse=True, return_counts=True)
    enough = totals[pair] >= index.needed[items]
    hits, rows, items, places = hits[enough], rows[enough], items[enough], places[enough]
    if not len(hits):
        return {}
    # Bands of 2 * (budget + 1) diagonals overlap by half: each diagonal is in two of them.
    half = index.budgets[items] + 1
    band = (hits - places + len(text)) // half
    keys = np.stack([np.tile(rows, 2), np.tile(items, 2), np.concatenate([band, band - 1]), np.tile(places, 2)])
    keys = np.unique(keys, axis=1)  # a place counts once in a band
    change = np.flatnonzero(np.append(True, (np.diff(keys[:3], axis=1) != 0).any(axis=0)))
    shared = np.diff(np.append(change, keys.shape[1]))
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for at, count in zip(change[shared >= index.needed[keys[1, change]]], shared[shared >= index.needed[keys[1, change]]]):
        row, item, band_number = (int(x) for x in keys[:3, at])
        budget = int(index.budgets[item])
        if found.get((row, item), (1, 0))[0] == 0:
            continue
        start = max(int(bounds[row]), band_number * (budget + 1) - len(text) - budget)
        stop = (band_number + 2) * (budget + 1) - len(text) + len(index.texts[item]) + budget
        edits = banded_distance(index.texts[item], text[start : min(stop, int(bounds[row + 1]))], budget)
        if edits <= budget and edits < found.get((row, item), (budget + 1, 0))[0]:
            found[row, item] = edits, int(count)
    by_row: dict[int, list[dict]] = {}
    for (row, item), (edits, count) in sorted(found.items()):
        by_row.setdefault(row, []).append({"item_id": int(index.ids[item]), "edits": edits, "shared": count})
    return by_row


def _matches_in(index: ItemIndex, text: Column | str, spark) -> Column:
    shared = share(spark, index)

    @arrow_udf(MATCHES_TYPE)
    def matches(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for first, last, data, offsets in utf8_slices(texts):
            found = find_items(shared.value, data, offsets)
            out += [found.get(k, []) for k in range(last - first)]
        return pa.array(out, _MATCHES_ARROW)

    return matches(text)


def with_benchmark_matches(rows: DataFrame, benchmark: DataFrame, text: str = "text", matches: str = "matches",
                           item_id: str = "item_id", item_text: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """``rows`` with the benchmark items that each whole text contains, with their edits and shared q-grams, as ``matches``.

    Case, punctuation and runs of blanks do not count. NULL and empty texts match
    nothing; repeated items are each reported; NULL items are ignored. The
    benchmark is the query set: it goes to the tasks in blocks of bounded size, one
    after another, so that a worker holds one of them at a time.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        found = _matches_in(index_items([tuple(r) for r in part], edit_share), text, spark)
        if block:
            rows = save_table(rows.withColumn(matches, F.concat(F.col(matches), found)), "matches")
        else:
            rows = rows.withColumn(matches, found)
    return rows
