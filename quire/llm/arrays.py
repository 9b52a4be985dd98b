"""Vectorised views of Arrow text columns: UTF-8 bytes, word hashes, shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows are worked on in slices of about this many bytes, which bounds memory; a longer text is a slice of its own.
SLICE_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection, so equal results mean equal values)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)

# Words are runs of anything but a blank and the five ASCII control blanks (tab to carriage return).
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def utf8_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) for runs of rows; a NULL has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, content[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


# Polynomials modulo a power of two have known collisions, which need long runs; these get a digest instead.
LONG_RUN = 32


def byte_run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run of bytes: a polynomial taken from running sums, so that only long runs are cut out."""
    powers = np.full(len(data) + 1, _ODD)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    backward = np.full(int(starts[-1]) + 1 if len(starts) else 1, _ODD_INVERSE)
    backward[0] = 1
    np.multiply.accumulate(backward, out=backward)
    hashes = mix((sums[ends] - sums[starts]) * backward[starts])
    for place in np.flatnonzero(ends - starts > LONG_RUN):
        run = data[starts[place] : ends[place]].tobytes()
        hashes[place] = int.from_bytes(hashlib.blake2b(run, digest_size=8).digest(), "little")
    return hashes


def gather_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` one after another, and the position of each run's first value."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds


def repeated_values(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur at least ``least`` (2 or more) times, and how often. Sorts ``values`` in place, so it needs little more memory."""
    values.sort()
    same = np.zeros(len(values) + 1, dtype=bool)
    np.equal(values[1:], values[:-1], out=same[1:-1])
    starts = np.flatnonzero(same[1:] & ~same[:-1])
    counts = np.flatnonzero(same[:-1] & ~same[1:]) - starts + 1
    often = counts >= least
    return values[starts[often]], counts[often]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased) in order, and the index of each row's first word.

    The second array has one entry more than there are rows.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.empty(len(data) + 1, dtype=bool)
    inside[:-1] = ~_BLANK[data]
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    stops[row_starts[row_starts > 0] - 1] = inside[row_starts[row_starts > 0] - 1]
    ends = np.flatnonzero(stops) + 1
    hashes = byte_run_hashes(_LOWER[data], starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """Per text, its distinct ``words``-word shingles as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole sequence; one without
    words (or NULL) has none.
    """
    for _, _, data, offsets in utf8_slices(texts):
        hashes, firsts = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            rolled = (rolled ^ (hashes[k : k + len(rolled)])) * _ODD + np.uint64(k + 1)
        rolled = mix(rolled)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = mix(np.array([whole ^ h], np.uint64) * _ODD)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
