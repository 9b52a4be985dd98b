"""Byte-level BPE with a given rank file: encoding, decoding, and counting.

Texts are cut into words by one fixed pattern (see ``WordSplitter``). Each distinct new
word becomes a list of byte tokens in an in-process DuckDB table, and a recursive
query contracts its leftmost pair of lowest rank until no pair has a rank.
Encoded words are kept for later texts of the same worker.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.arrays import byte_run_hashes, gather_runs, utf8_slices
from quire.session import share

# The split pattern of the rank files: contractions, words, numbers and signs with a blank before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A worker forgets its encoded words when it knows this many.
KNOWN_WORDS = 1_500_000

# Words that one recursive query encodes, and tokens that one query decodes; this bounds their memory.
QUERY_WORDS = 20_000
QUERY_TOKENS = 500_000

# The recursive query copies a word for every contraction, so longer words go to the tokenizer library.
LONG_WORD_BYTES = 500

SPACE, LETTER, NUMBER, SIGN = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

MERGE_WORDS = """
WITH RECURSIVE parts AS (
    SELECT word, tokens, 0 AS step FROM words
    UNION ALL
    SELECT parts.word, tokens[:place - 1] || [merged] || tokens[place + 2:], step + 1
    FROM parts JOIN (
        SELECT word, (best // 65536)::INTEGER AS merged, (best % 65536)::INTEGER AS place
        FROM (
            SELECT word, min(merged::BIGINT * 65536 + place) AS best
            FROM (SELECT word, unnest(tokens[:-2]) AS first, unnest(tokens[2:]) AS second,
                         generate_subscripts(tokens[2:], 1) AS place FROM parts)
            JOIN merges ON pair = first * 65536::BIGINT + second
            GROUP BY word)
    ) USING (word)
)
SELECT arg_max(tokens, step) AS tokens FROM parts GROUP BY word ORDER BY word
"""

DECODE_TEXTS = """
SELECT array_to_string(list(piece ORDER BY place), '') AS text, number
FROM texts JOIN pieces USING (token) GROUP BY number
"""


def character_classes() -> np.ndarray:
    """The pattern's class of every code point, as the tokenizer library itself tells letters and numbers."""
    classes = np.full(0x110000, SIGN, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    singles = {bytes([b]): b for b in range(256)}
    for name, kind in (("L", LETTER), ("N", NUMBER)):
        library = tiktoken.Encoding(name, pat_str=rf"\p{{{name}}}", mergeable_ranks=singles, special_tokens={})
        found = bytes(library.encode_ordinary(everything)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    classes[WHITE_SPACE] = SPACE
    return classes


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a local rank file, which holds a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Ranks and everything derived from them; shared as a broadcast, it remembers the words a worker has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.classes = character_classes()
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.forget()

    def __getstate__(self):
        return {"ranks": self.ranks, "classes": self.classes, "single": self.single}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.firsts = np.zeros(1, np.int64)
        self.tokens = np.zeros(0, np.int32)

    @property
    def database(self) -> duckdb.DuckDBPyConnection:
        """A private in-memory database with the tables ``merges`` (pair, merged) and ``pieces`` (token, piece)."""
        if "_database" not in self.__dict__:
            merges = [(left << 16 | right, rank) for token, rank in self.ranks.items() for k in range(1, len(token))
                      if (left := self.ranks.get(token[:k])) is not None and (right := self.ranks.get(token[k:])) is not None]
            pair, merged = np.array(merges, np.int64).reshape(-1, 2).T
            self._merges = pa.table({"pair": pair, "merged": merged.astype(np.int32)})
            self._pieces = pa.table({"token": pa.array(self.ranks.values(), pa.int32()),
                                     "piece": [token.decode("latin-1") for token in self.ranks]})
            self._database = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
            for name in ("merges", "pieces"):
                self._database.register("given", getattr(self, f"_{name}"))
                self._database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
                self._database.unregister("given")
        return self._database

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which the pattern's matches begin; every text begins anew."""
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kinds = self.classes[points]
        count = len(points)
        rows = np.zeros(count + 4, bool)
        rows[np.searchsorted(leads, offsets[:-1])] = True
        rows[count:] = True
        starts = rows.copy()
        starts[1:count] |= kinds[1:] != kinds[:-1]
        # The last of some blanks before other text stands apart; a plain blank joins what follows.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~rows[1:count])
        starts[last] = True
        starts[last[points[last] == 0x20] + 1] = False
        # Contractions: one apostrophe that begins a match, then s, t, m, d, re, ve or ll.
        marks = np.flatnonzero((points == 0x27) & starts[:count])
        after = np.append(points, np.zeros(3, np.uint32)).astype(np.uint64)
        near = marks[~rows[marks + 1] & np.isin(after[marks + 1], [ord(c) for c in "stmd"])]
        pairs = after[marks + 1] << np.uint64(32) | after[marks + 2]
        two = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
        far = marks[~rows[marks + 1] & ~rows[marks + 2] & np.isin(pairs, np.array(two, np.uint64))]
        starts[near + 1] = starts[far + 1] = False
        starts[near + 2] = starts[far + 3] = True
        return leads[starts[:count]]

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Tokens of distinct words."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        short = []
        for number, word in enumerate(words):
            if (rank := self.ranks.get(word)) is not None:
                out[number] = np.array([rank], np.int32)
            elif len(word) > LONG_WORD_BYTES:
                library = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
                out[number] = np.array(library.encode_ordinary(word.decode()), np.int32)
            else:
                short.append(number)
        for first in range(0, len(short), QUERY_WORDS):
            part = short[first : first + QUERY_WORDS]
            sizes = np.cumsum([0] + [len(words[n]) for n in part]).astype(np.int32)
            singles = self.single[np.frombuffer(b"".join(words[n] for n in part), np.uint8)]
            table = pa.table({"word": np.arange(len(part), dtype=np.int32),
                              "tokens": pa.ListArray.from_arrays(pa.array(sizes), pa.array(singles))})
            self.database.register("words", table)
            found = self.database.sql(MERGE_WORDS).to_arrow_table()["tokens"].combine_chunks()
            self.database.unregister("words")
            bounds, values = found.offsets.to_numpy(), found.values.to_numpy()
            for k, number in enumerate(part):
                out[number] = values[bounds[k] : bounds[k + 1]]
        return out

    def _known_slots(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The place of every word among the encoded ones, after encoding those not met before."""
        ends = np.append(starts[1:], len(data))
        distinct, at, inverse = np.unique(byte_run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self.forget()
        new = np.ones(len(distinct), bool)
        if len(self.known):
            slot = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
            new = self.known[slot] != distinct
        if new.any():
            encoded = self.encode_words([data[a:b].tobytes() for a, b in zip(starts[at[new]], ends[at[new]])])
            place = np.searchsorted(self.known, distinct[new])
            self.slots = np.insert(self.slots, place, np.arange(len(encoded)) + len(self.firsts) - 1)
            self.known = np.insert(self.known, place, distinct[new])
            self.firsts = np.append(self.firsts, self.firsts[-1] + np.cumsum([len(e) for e in encoded]))
            self.tokens = np.concatenate([self.tokens, *encoded])
        return self.slots[np.searchsorted(self.known, distinct)][inverse]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in order, and the position of each text's first one."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = self.word_starts(data, offsets)
        slots = self._known_slots(data, starts)
        tokens, bounds = gather_runs(self.tokens, self.firsts[slots], self.firsts[slots + 1])
        return tokens, bounds[np.searchsorted(starts, offsets)]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte position and the number of tokens of every word."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts = self.word_starts(data, offsets)
        slots = self._known_slots(data, starts)
        return starts, self.firsts[slots + 1] - self.firsts[slots]

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each text's tokens; a token without a piece has none."""
        numbers = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
        out: list[list[bytes]] = [[] for _ in range(len(offsets) - 1)]
        for first in range(0, len(tokens), QUERY_TOKENS):
            part = slice(first, first + QUERY_TOKENS)
            table = pa.table({"number": numbers[part], "token": tokens[part],
                              "place": np.arange(len(tokens[part]), dtype=np.int32)})
            self.database.register("texts", table)
            rows = self.database.execute(DECODE_TEXTS).fetchall()
            self.database.unregister("texts")
            for text, number in rows:
                out[number].append(text.encode("latin-1"))
        return [b"".join(pieces) for pieces in out]


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary of a rank file, ready for the column functions below."""
    return share(spark, Vocabulary(read_ranks(path)))


def encode_text(vocabulary: Broadcast, text: Column | str) -> Column:
    """Token ids of a whole text, without special tokens; none for a NULL or empty one."""

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in utf8_slices(texts):
            tokens, bounds = vocabulary.value.encode(data, offsets)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def encode_and_decode_slices(vocabulary: Vocabulary, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
    """Each text's ``tokens`` and the bytes ``decoded`` from them, slice by slice, so that nobody holds those of a whole batch."""
    for texts in batches:
        for _, _, data, offsets in utf8_slices(texts):
            tokens, bounds = vocabulary.encode(data, offsets)
            encoded = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens))
            decoded = pa.array(vocabulary.decode(tokens, bounds), pa.binary())
            yield pa.StructArray.from_arrays([encoded, decoded], names=["tokens", "decoded"])


def encode_and_decode(vocabulary: Broadcast, text: Column | str) -> Column:
    """A struct of a text's ``tokens`` and the bytes ``decoded`` from them, worked out side by side in one worker."""

    @arrow_udf("struct<tokens:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_and_decode_slices(vocabulary.value, batches)

    # Spark repeats deterministic functions in every filter and column that uses their result.
    return both.asNondeterministic()(text)


def decode_tokens(vocabulary: Broadcast, tokens: Column | str) -> Column:
    """The bytes that token ids stand for; none for NULL or an empty list. Ids that no token has are left out."""

    @arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([]) if lists.null_count else lists
        out, first, bounds = [], 0, lists.offsets.to_numpy().astype(np.int64)
        values = lists.values.to_numpy()
        while first < len(lists):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 1_000_000, side="right")) - 1)
            last = min(last, len(lists))
            out += vocabulary.value.decode(values[bounds[first] : bounds[last]], bounds[first : last + 1])
            first = last
        return pa.array(out, pa.binary())

    return decode(tokens)


def tokens_text(tokens: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.array_join(tokens.cast("array<string>"), ",")
