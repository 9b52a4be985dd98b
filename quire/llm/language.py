"""Language identification by cross-parsing entropy.

A suffix automaton of sample text is built per language. A text is cut from
left to right into the longest phrases that occur in that sample; the language
that needs the fewest phrases per letter is the closest one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from quire.llm.arrays import utf8_slices
from quire.session import share

UNDETERMINED = "und"

# Learning reads one passage of this many characters from this many documents of each language.
PASSAGE_CHARS = 400
PASSAGES = 40

# A text is parsed in blocks of this many letters side by side, at most so many times.
BLOCK = 256
ROUNDS = 4

# UTF-8 bytes folded to letters: a-z, any byte of a non-ASCII character, and one blank for all else.
_FOLDED = np.full(256, 32, dtype=np.uint8)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Transition tables by language. ``symbols`` maps a folded byte to its column; 0 is padding."""

    languages: tuple[str, ...]
    symbols: np.ndarray
    width: int
    tables: tuple[np.ndarray, ...]


def fold_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes with runs of blanks cut to one, and the rows' new offsets."""
    folded = _FOLDED[data]
    keep = folded != 32
    keep[1:] |= keep[:-1]
    sizes = np.concatenate([[0], np.cumsum(keep)])
    return folded[keep], sizes[offsets]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return moves


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Automata of the sample texts; a language whose sample has no letter is left out."""
    folded = {}
    for language, text in sorted(samples.items()):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        letters, _ = fold_letters(data, np.array([0, len(data)]))
        if (letters != 32).any():
            folded[language] = letters
    used = np.unique(np.concatenate(list(folded.values()))) if folded else np.zeros(0, np.uint8)
    symbols = np.ones(256, dtype=np.int32)
    symbols[used] = np.arange(2, len(used) + 2)
    width = len(used) + 2
    tables = []
    for letters in folded.values():
        moves = suffix_automaton(symbols[letters].tolist())
        # An entry is the next state's first cell; a phrase that ends before the symbol gives its complement.
        root = np.zeros(width, dtype=np.int32)
        for symbol, state in moves[0].items():
            root[symbol] = state * width
        table = np.tile(~root, (len(moves), 1))
        table[:, 0] = 0
        for number, found in enumerate(moves[1:], 1):
            for symbol, state in found.items():
                table[number, symbol] = state * width
        tables.append(table.ravel())
    return LanguageModel(tuple(folded), symbols, width, tuple(tables))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS) -> LanguageModel:
    """Learn from at most ``passages`` passages per language, taken from the middle of texts.

    Rows with a NULL text or language teach nothing. Texts are picked by hash, so
    the same rows give the same model however they are partitioned.
    """
    texts = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    middle = F.greatest(F.lit(1), ((F.length("text") - passage_chars) / 2).cast("int"))
    texts = texts.withColumn("pick", F.xxhash64("text"))
    # Picked among distinct texts, so that copies of one text do not take the places of others.
    order = Window.partitionBy("lang").orderBy("pick")
    picked = texts.select("lang", "pick").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= passages)
    found = (texts.join(F.broadcast(picked), ["lang", "pick"])
             .select("lang", "place", F.substring("text", middle, F.lit(passage_chars)).alias("passage"))
             .dropDuplicates(["lang", "place"]).orderBy("lang", "place").collect())
    samples: dict[str, list[str]] = {}
    for row in found:
        samples.setdefault(row["lang"], []).append(row["passage"])
    return build_model({language: "\n".join(parts) for language, parts in samples.items()})


def _parse(table: np.ndarray, steps: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states after all ``steps`` of blocks that begin in ``state``, and the phrases that begin in each block."""
    phrases = np.zeros(len(state), dtype=np.int32)
    for step in steps:
        state = table.take(state + step)
        ended = state >> 31
        phrases -= ended
        state ^= ended
    return state, phrases


def count_phrases(model: LanguageModel, letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases needed per row and language.

    Blocks are first parsed as if a phrase began with each, then again from the phrase in which the
    block before ended. Two parses of a text soon fall into step, so few blocks need a third round. What
    never does, such as one word repeated on and on, is finished block after block.
    """
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK)
    firsts = np.concatenate([[0], np.cumsum(blocks)])
    total = int(firsts[-1])
    padded = np.zeros(total * BLOCK, dtype=np.int32)
    padded[np.arange(len(letters)) + np.repeat(firsts[:-1] * BLOCK - offsets[:-1], sizes)] = model.symbols[letters]
    padded = padded.reshape(-1, BLOCK)
    steps = np.ascontiguousarray(padded.T)
    opens_text = np.zeros(total + 1, dtype=bool)
    opens_text[firsts] = True
    counts = np.zeros((len(sizes), len(model.languages)), dtype=np.int64)
    for number, table in enumerate(model.tables):
        start = np.zeros(total, dtype=np.int32)
        end, phrases = _parse(table, steps, start)
        changed = np.arange(total)
        for _ in range(ROUNDS):
            after = changed[~opens_text[changed + 1]] + 1
            changed = after[start[after] != end[after - 1]]
            start[changed] = end[changed - 1]
            if not len(changed):
                break
            end[changed], phrases[changed] = _parse(table, steps[:, changed], start[changed])
        cells = memoryview(table)
        for block in changed.tolist():
            while not opens_text[block + 1] and start[block + 1] != end[block]:
                block += 1
                state, begun = int(end[block - 1]), 0
                start[block] = state
                for symbol in padded[block].tolist():
                    state = cells[state + symbol]
                    if state < 0:
                        state, begun = ~state, begun + 1
                end[block], phrases[block] = state, begun
        running = np.concatenate([[0], np.cumsum(phrases, dtype=np.int64)])
        counts[:, number] = running[firsts[1:]] - running[firsts[:-1]]
    return counts


def identify_language(model: LanguageModel, text: Column | str, spark) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    The score is the share of phrases that the best language saves against the
    second; with one learned language it is 1. Texts that are NULL or hold no
    letter, and all texts when nothing was learned, give ('und', 0). Ties go to
    the first language in alphabetical order.
    """
    shared = share(spark, model)

    @arrow_udf("struct<lang:string,score:double>")
    def closest(texts: pa.Array) -> pa.Array:
        known = shared.value
        names, scores = [], []
        for first, last, data, offsets in utf8_slices(texts):
            counts = count_phrases(known, *fold_letters(data, offsets))
            order = np.sort(counts, axis=1)
            best = counts.argmin(axis=1)
            second = order[:, 1] if order.shape[1] > 1 else np.full(len(best), np.inf)
            names += [known.languages[k] for k in best]
            scores.append(1 - order[:, 0] / np.maximum(second, 1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            names=["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    text = F.col(text) if isinstance(text, str) else text
    # Spark repeats deterministic functions in every filter and column that uses their result.
    return F.when(text.rlike(r"\p{L}"), closest.asNondeterministic()(text)).otherwise(nothing)
