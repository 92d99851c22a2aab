"""Stretches of a text that repeat the same words over and over, found on a grammar of the texts.

The words of many texts are written as one grammar in the way of Re-Pair: word
pairs that stand more than once become a symbol, then pairs of those, until
nothing repeats; what is left of a text is joined up as a balanced tree. A
repetition that fits into a symbol lies in its left half, in its right half, or
across its middle. So only those across a middle are looked for, once for each
symbol, however often the symbol stands in the texts. They are then carried to
all its places, where longer stretches take in the shorter ones that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.llm.text import Words, mix, powers, slices, utf8, words

#: Numbers compared in one numpy operation, about.
_BLOCK = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar(NamedTuple):
    """Symbols below ``n_words`` are words; symbol n_words + i has the halves left[i] and right[i].

    Such a symbol first stands at the words start[i]:end[i], and its right half
    starts at cut[i]. Symbols are numbered from the bottom up: ``levels`` cuts
    them into steps whose halves come from earlier ones. ``roots`` has one
    symbol for each text with words, and ``places`` where it starts.
    """

    n_words: int
    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    cut: np.ndarray
    end: np.ndarray
    levels: list[int]
    roots: np.ndarray
    places: np.ndarray


def word_ids(data: np.ndarray, found: Words) -> np.ndarray:
    """A number for each word, equal for equal words."""
    sizes = found.ends - found.starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(found.starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    column = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def _repeated(symbols: np.ndarray, open_pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, pair): pairs of neighbours to join, none sharing a symbol; frequent pairs go first.

    ``open_pairs`` lists the places that may hold repeated pairs.
    """
    pairs, pair, counts = np.unique(symbols[open_pairs] << 32 | symbols[open_pairs + 1], return_inverse=True, return_counts=True)
    # Pairs of a similar frequency come in random order, so that many places can be settled at once.
    often = np.flatnonzero(counts > 1)
    order = np.zeros(len(pairs), np.int64)
    order[often[np.lexsort((mix(pairs[often].view(np.uint64)), np.log2(counts[often]).astype(np.int8)))]] = np.arange(1, len(often) + 1)
    rank = np.zeros(len(symbols) + 1, np.int64)
    rank[open_pairs] = order[pair]
    before, after = np.concatenate([[0], rank[:-2]]), rank[1:]
    rank = rank[:-1]
    # In a row of equal pairs, as in "a a a a", every other one is joined.
    new = rank != before
    offset = np.arange(len(rank)) - np.maximum.accumulate(np.where(new, np.arange(len(rank)), 0))
    chosen = (rank > 0) & (offset % 2 == 0) & ~(new & (before > rank)) & (after <= rank)
    at = np.flatnonzero(chosen)
    return at, np.unique(rank[at], return_inverse=True)[1]


def build_grammar(ids: np.ndarray, bounds: np.ndarray) -> Grammar:
    """The grammar of texts with the words ids[bounds[d]:bounds[d + 1]]."""
    n_words = symbol = int(ids.max()) + 1 if len(ids) else 0
    symbols, start = ids, np.arange(len(ids))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    may_repeat = np.append(text[1:] == text[:-1], False) if len(ids) else np.zeros(0, bool)
    parts, levels, repeats = [], [0], True
    while True:
        together = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
        if not together.any():
            break
        if repeats:
            at, pair = _repeated(symbols, np.flatnonzero(may_repeat & together))
            repeats = len(at) > 0
        if not repeats:
            first = np.searchsorted(text, text)
            at = np.flatnonzero(together & ((np.arange(len(text)) - first) % 2 == 0))
            pair = np.arange(len(at))
        one = np.unique(pair, return_index=True)[1]
        ends = np.append(start[1:], len(ids))
        parts.append((symbols[at[one]], symbols[at[one] + 1], start[at[one]], start[at[one] + 1], ends[at[one] + 1]))
        symbols, may_repeat = symbols.copy(), may_repeat.copy()
        symbols[at] = symbol + pair
        # Pairs without a new symbol can't become more frequent than they were.
        may_repeat[at] = True
        may_repeat[np.maximum(at - 1, 0)] = True
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, start, text, may_repeat = (x[stays] for x in (symbols, start, text, may_repeat))
        symbol += len(one)
        levels.append(symbol - n_words)
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    return Grammar(n_words, *columns, levels, symbols, start)


def _agreeing(ids: np.ndarray, x: np.ndarray, y: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from x on equal those from y on, ``most`` at most, going forwards (step 1) or backwards (-1)."""
    same, going, width = np.zeros(len(x), np.int64), np.flatnonzero(most > 0), 8
    while len(going):
        rows = max(1, _BLOCK // width)
        left = []
        for some in (going[i:i + rows] for i in range(0, len(going), rows)):
            ahead = same[some, None] + np.arange(min(width, int((most - same)[some].max())))
            inside = ahead < most[some, None]
            ahead = np.where(inside, ahead, 0) * step
            equal = (ids[x[some, None] + ahead] == ids[y[some, None] + ahead]) & inside
            run = np.where(equal.all(axis=1), equal.shape[1], equal.argmin(axis=1))
            same[some] += run
            left.append(some[(run == equal.shape[1]) & (same[some] < most[some])])
        going, width = np.concatenate(left), width * 4
    return same


def _squares(ids: np.ndarray, grammar: Grammar, repeats: int) -> tuple[np.ndarray, ...]:
    """(symbol, side, period, place): where two equal stretches in a row end or start at a symbol's middle.

    A stretch of ``repeats`` periods across the middle has half of them on one
    side, and so at least two. Stretches are compared by a hash, so a few may differ; none is missed.
    """
    up, down = powers(len(ids) + 1)
    sums = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(mix(ids.astype(np.uint64) + np.uint64(1)) * up[:len(ids)], out=sums[1:])

    def value(a, b):
        return (sums[b] - sums[a]) * down[a]

    periods = (grammar.end - grammar.start) // repeats
    half = repeats // 2
    total = np.concatenate([[0], np.cumsum(periods)])
    found = []
    for low in range(0, int(total[-1]), _BLOCK):
        at = np.arange(low, min(low + _BLOCK, int(total[-1])))
        symbol = np.searchsorted(total, at, "right") - 1
        period = at - total[symbol] + 1
        cut = grammar.cut[symbol]
        for side, first, fits in ((0, cut, cut + half * period <= grammar.end[symbol]),
                                  (1, cut - 2 * period, cut - half * period >= grammar.start[symbol])):
            some = np.flatnonzero(fits)
            a, q = first[some], period[some]
            near = a + (q - 1) * side
            some = some[ids[near] == ids[near + q]]
            a, q = first[some], period[some]
            some = some[value(a, a + q) == value(a + q, a + 2 * q)]
            found.append((symbol[some], np.full(len(some), side), period[some], first[some]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _crossing(ids: np.ndarray, grammar: Grammar, min_words: int, repeats: int) -> tuple[np.ndarray, ...]:
    """(symbol, start, end, period), in order of the symbols: repetitions across the middle, as far as they go within it."""
    symbol, side, period, place = _squares(ids, grammar, repeats)
    order = np.lexsort((period, side, symbol))
    symbol, side, period, place = (x[order] for x in (symbol, side, period, place))
    out = []
    while len(symbol):
        group = symbol * 2 + side
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        s, q, at = symbol[first], period[first], place[first]
        start = at - _agreeing(ids, at - 1, at - 1 + q, at - grammar.start[s], -1)
        end = at + q + _agreeing(ids, at, at + q, grammar.end[s] - at - q, 1)
        long = end - start >= np.maximum(min_words, repeats * q)
        out.append((s[long], start[long], end[long], q[long]))
        # Two or three rounds of a repetition are no period of their own.
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(symbol))))
        within = (period % q[of] == 0) & (start[of] <= place) & (place + 2 * period <= end[of])
        within[first] = True
        symbol, side, period, place = (x[~within] for x in (symbol, side, period, place))
    if not out:
        return (np.zeros(0, np.int64),) * 4
    columns = [np.concatenate(x) for x in zip(*out)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(x[order] for x in columns)


def _everywhere(grammar: Grammar, symbol: np.ndarray, start: np.ndarray, end: np.ndarray,
                period: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, period) of the given repetitions at all places of their symbols."""
    holds = np.zeros(grammar.n_words + len(grammar.left), bool)
    holds[grammar.n_words + symbol] = True
    for a, b in zip(grammar.levels, grammar.levels[1:]):
        holds[grammar.n_words + a:grammar.n_words + b] |= holds[grammar.left[a:b]] | holds[grammar.right[a:b]]
    symbols, places, out = grammar.roots, grammar.places, []
    while len(symbols):
        some = holds[symbols]
        at, places = symbols[some] - grammar.n_words, places[some]
        low, high = np.searchsorted(symbol, at), np.searchsorted(symbol, at, "right")
        which = np.repeat(np.arange(len(at)), high - low)
        run = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)
        move = places[which] - grammar.start[at[which]]
        out.append((start[run] + move, end[run] + move, period[run]))
        symbols = np.concatenate([grammar.left[at], grammar.right[at]])
        places = np.concatenate([places, places + grammar.cut[at] - grammar.start[at]])
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def runs(ids: np.ndarray, bounds: np.ndarray, min_words: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all repetitions that no neighbouring word extends, by start and period."""
    grammar = build_grammar(ids, bounds)
    start, end, period = _everywhere(grammar, *_crossing(ids, grammar, min_words, repeats))
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Of one period, a stretch is whole if it reaches beyond all that start before it.
    reach = end + period * (len(ids) + 1)
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[:len(reach)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(data: np.ndarray, found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    document = found.documents()[kept]
    starts, ends = found.starts[kept], found.ends[kept]
    later = np.append(False, document[1:] == document[:-1])[:len(document)]
    # The byte before a word that isn't the first of its text is white space.
    data = data.copy()
    data[starts[later] - 1] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts - later] += 1
    edges[ends] -= 1
    sizes = np.bincount(document, weights=ends - starts + later, minlength=len(found.bounds) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    text = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(text)]).cast(pa.string())


def find_runs(documents: DataFrame, min_words: int = 6, repeats: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``documents`` (doc_id, text).

    A run is a stretch of words in which each word equals the one a fixed
    number of words before it: the period, the smallest such number. It has
    ``min_words`` words and ``repeats`` periods at least, and no neighbouring
    word extends it. ``runs`` lists (start, length, period) in words from 0,
    by start and period. ``collapsed`` has the text's words joined by single
    spaces, without those that only repeat a run's first period.

    Words end at ASCII white space. Texts without words, null included, have
    no runs and an empty ``collapsed``. Each row counts by itself, so rows that
    repeat a doc_id, or have none, have their own results. Runs of fewer than
    four periods can't be asked for.
    """
    if repeats < 4:
        raise ValueError("repeats must be 4 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            found = words(data, offsets)
            start, end, period = runs(word_ids(data, found), found.bounds, min_words, repeats)
            text = np.searchsorted(found.bounds, start, "right") - 1
            edges = np.zeros(len(found.starts) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            listed = pa.StructArray.from_arrays([pa.array(x) for x in (start - found.bounds[text], end - start, period)], fields=list(_RUN))
            by_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32()), listed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), by_text, _joined(data, found, np.cumsum(edges)[:-1] == 0)], ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
