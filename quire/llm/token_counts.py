"""Token counts that follow edits.

Each text has a tree whose leaves are runs of whole pre-tokens, with the
characters and tokens of every subtree. An edit descends to the leaves it
touches, encodes these again with the little text around them that can change a
pre-token's end, and updates the sums on the way up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from quire.llm.arrays import utf8_slices
from quire.llm.tokens import PATTERN, Vocabulary, read_ranks
from quire.session import share

# Leaves begin at the first pre-token in each stretch of so many characters.
LEAF_CHARS = 64

# Where a pre-token ends depends on at most this many characters behind its end.
CONTEXT = 2

COUNTS_TYPE = "struct<tokens_before:long,tokens_after:long,chars_after:long,encoded_chars:long>"

_WORDS = regex.compile(PATTERN)


class Counter(Vocabulary):
    """A vocabulary that encodes new words with the tokenizer library."""

    @property
    def library(self) -> tiktoken.Encoding:
        if "_library" not in self.__dict__:
            self._library = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self._library

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        return [np.array(self.library.encode_ordinary(word.decode()), np.int32) for word in words]


def build_tree(leaves: list[int]) -> list[int]:
    """Subtree sums; entry 1 is the root and entry ``k`` has the children ``2k`` and ``2k + 1``."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for k in range(width - 1, 0, -1):
        tree[k] = tree[2 * k] + tree[2 * k + 1]
    return tree


def set_leaf(tree: list[int], leaf: int, value: int) -> None:
    """Change one leaf and the sums above it."""
    k = leaf + len(tree) // 2
    change = value - tree[k]
    while k:
        tree[k] += change
        k //= 2


def find_leaf(tree: list[int], position: int) -> tuple[int, int]:
    """The leaf that holds a position, and the leaf's first position; the last used leaf beyond the end."""
    position = min(position, tree[1] - 1)
    k, first = 1, 0
    while 2 * k < len(tree):
        k *= 2
        if position - first >= tree[k]:
            first += tree[k]
            k += 1
    return k - len(tree) // 2, first


def apply_edit(library: tiktoken.Encoding, text: str, chars: list[int], tokens: list[int],
               start: int, stop: int, replacement: str) -> tuple[str, int]:
    """Replace ``text[start:stop]``, updating both trees; returns the new text and the characters encoded again."""
    start = min(max(start, 0), len(text))
    stop = min(max(stop, start), len(text))
    edited = text[:start] + replacement + text[stop:]
    grown = len(edited) - len(text)
    half = len(chars) // 2
    if not text:
        set_leaf(chars, 0, len(edited))
        set_leaf(tokens, 0, len(library.encode_ordinary(edited)))
        return edited, len(edited)
    low, begin = find_leaf(chars, max(0, start - CONTEXT))
    high, end = find_leaf(chars, stop)
    end += chars[half + high]
    while True:
        target = end + grown - begin
        # The window shows what follows, since white space splits by the character behind it.
        words = _WORDS.findall(edited[begin : begin + target + CONTEXT])
        ends = [0, *accumulate(len(w) for w in words)]
        if end == len(text) or target in ends:
            break
        high += 1
        end += chars[half + high]
    set_leaf(chars, low, target)
    set_leaf(tokens, low, sum(len(library.encode_ordinary(w)) for w in words[: ends.index(target)]))
    for leaf in range(low + 1, high + 1):
        set_leaf(chars, leaf, 0)
        set_leaf(tokens, leaf, 0)
    return edited, target


def share_counter(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary of a rank file for the column function below."""
    return share(spark, Counter(read_ranks(path)))


def token_trees(counter: Counter, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[list[int], list[int]]]:
    """Characters and tokens of every subtree, for each text in turn; entry 1 counts the whole text."""
    starts, counts = counter.count(data, offsets)
    leads = (data & 0xC0) != 0x80
    places = np.cumsum(leads)[starts] - 1 if len(data) else starts
    lengths = np.diff(np.append(places, leads.sum()))
    firsts = np.searchsorted(starts, offsets)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if a == b:
            yield [0, 0], [0, 0]
            continue
        stretch = (places[a:b] - places[a]) // LEAF_CHARS
        leaves = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
        yield build_tree(np.add.reduceat(lengths[a:b], leaves).tolist()), build_tree(np.add.reduceat(counts[a:b], leaves).tolist())


def count_edited(counter: Broadcast, text: Column | str, edits: Column | str) -> Column:
    """A text's tokens before and after its edits, its characters after them, and how many of these were encoded again.

    Edits apply in order; each replaces characters ``start`` to ``stop`` (exclusive, both cut to the
    text's ends) of the text as it then stands. A NULL replacement deletes; NULL edits change
    nothing. A NULL text counts as an empty one. Texts are taken in slices of bounded
    size, and of each only these numbers are kept.
    """

    @arrow_udf(COUNTS_TYPE)
    def follow(texts: pa.Array, changes: pa.Array) -> pa.Array:
        library, out = counter.value.library, []
        for first, last, data, offsets in utf8_slices(texts):
            for row, (chars, tokens) in zip(range(first, last), token_trees(counter.value, data, offsets)):
                before, again, current = tokens[1], 0, texts[row].as_py() or ""
                for step in changes[row].as_py() or []:
                    current, encoded = apply_edit(library, current, chars, tokens, step["start"], step["stop"], step["replacement"] or "")
                    again += encoded
                out.append((before, tokens[1], len(current), again))
        names = ["tokens_before", "tokens_after", "chars_after", "encoded_chars"]
        columns = np.array(out, np.int64).reshape(-1, len(names)).T
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], names=names)

    return follow(text, edits)
