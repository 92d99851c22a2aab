"""Licence names and notices in texts, also shortened or reworded ones, by a suffix automaton of licence words.

The automaton knows every stretch of words of all notices. Reading a text word
by word, it tells at each word the longest stretch of any notice that ends
there. Long ones that follow each other in a text as they do in a notice form a
chain, and a chain that covers enough of its notice is a finding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.llm.license_texts import NOTICES, PHRASES
from ironbook.llm.text import slices, span_hashes, utf8, words

#: Stretches of fewer words only count where they are a whole name.
LONG = 4
#: Words that a text may have between two parts of a notice.
GAP = 20
#: A notice is found where this part of its words stands.
COVERED = 0.5

#: Words are digits, ASCII letters and everything beyond ASCII.
_SEPARATOR = np.arange(256) < 128
_SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_FOUND = "doc_id long, n_words long, phrases array<struct<label: string, start: long>>, " \
         "notices array<struct<label: string, start: long, end: long, covered: double>>"


class Chain(NamedTuple):
    """Words start:end of a text that follow a notice up to its word ``at``, ``covered`` of them word for word."""

    start: int
    end: int
    at: int
    covered: int


class Automaton:
    """A suffix automaton of several word sequences.

    A state stands for stretches of words that end at the same places; it is
    reached by reading any of them. Its link leads to the state of the longest
    stretch that also ends elsewhere.
    """

    def __init__(self, sequences: Iterable[list[bytes]]):
        self.after: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.whole = []
        places = {}
        for k, sequence in enumerate(sequences):
            state = 0
            for i, word in enumerate(sequence, 1):
                state = self._extended(state, word)
                places.setdefault(state, []).append((k, i))
            self.whole.append(state)
        #: (sequence, number of words up to there) for all places where a state's stretches end.
        self.ends: list[list[tuple[int, int]]] = [places.get(state, []) for state in range(len(self.link))]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] = self.ends[self.link[state]] + self.ends[state]

    def _state(self, length: int, after: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.after.append(after)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the stretches of ``state`` with one more word, apart from longer ones that lead to the same place."""
        target = self.after[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(self.length[state] + 1, dict(self.after[target]), self.link[target])
        self.link[target] = own
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = own
            state = self.link[state]
        return own

    def _extended(self, state: int, word: bytes) -> int:
        if word in self.after[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def read(self, text: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """After each word, the number of words of the longest known stretch that ends there, and its state."""
        state = length = 0
        for word in text:
            while state and word not in self.after[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.after[state]:
                state, length = self.after[state][word], length + 1
            yield length, state

    def suffixes(self, length: int, state: int) -> Iterator[tuple[int, int]]:
        """(length, state) for a stretch and its ends, the longest of each state."""
        while state > 0:
            yield min(length, self.length[state]), state
            state = self.link[state]


class Scanner:
    """Finds phrases and notices, given as texts by label, in the words of a text."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, list[str]]):
        known = [*phrases.items(), *((label, text) for label, texts in notices.items() for text in texts)]
        self.labels = [label for label, _ in known]
        self.n_phrases = len(phrases)
        self.sequences = [_words_of(text) for _, text in known]
        self.automaton = Automaton(self.sequences)
        self.shortest = min(map(len, self.sequences))
        #: For each state the places of notices where its stretches are long enough to count.
        self.ends = [[(k, at) for k, at in ends if k >= self.n_phrases and size >= min(LONG, len(self.sequences[k]))]
                     for ends, size in zip(self.automaton.ends, self.automaton.length)]
        self.vocabulary = np.unique(np.concatenate([_hashes(text.encode()) for _, text in known]))
        self.whole: dict[int, list[int]] = {}
        for k in range(self.n_phrases):
            self.whole.setdefault(self.automaton.whole[k], []).append(k)

    def scan(self, parts: Iterable[tuple[int, list[bytes]]]) -> tuple[list[tuple], list[tuple]]:
        """(label, start) of the phrases and (label, start, end, covered) of the notices in ``parts`` of one text.

        A part is a word number and the words from there on. No word between
        the parts is known from a phrase or notice.
        """
        phrases, notices, open_chains = [], [], {}
        for first, part in parts:
            for end, ((length, state), following) in enumerate(zip(self.automaton.read(part), [*part[1:], None]), first + 1):
                if length >= self.shortest:
                    for size, suffix in self.automaton.suffixes(length, state):
                        phrases += [(self.labels[k], end - size) for k in self.whole.get(suffix, ()) if size == len(self.sequences[k])]
                    self._chain(open_chains, notices, end, length, state, following)
        for k, chain in open_chains.items():
            self._close(notices, k, chain)
        return sorted(phrases, key=lambda x: x[::-1]), sorted(notices, key=lambda x: (*x[1:3], x[0]))

    def _chain(self, open_chains: dict[int, Chain], notices: list[tuple], end: int, length: int, state: int,
               following: bytes | None) -> None:
        """Go on with the chains of notices that hold the stretch before word ``end`` but not the following word, or start them."""
        places: dict[int, tuple[int, list[int]]] = {}
        for size, suffix in self.automaton.suffixes(length, state):
            for k, at in self.ends[suffix]:
                if size >= min(LONG, len(self.sequences[k])) and places.setdefault(k, (size, []))[0] == size:
                    places[k][1].append(at)
        for k, (size, ends) in places.items():
            if any(at < len(self.sequences[k]) and self.sequences[k][at] == following for at in ends):
                continue
            chain = open_chains.get(k)
            if chain:
                new = min(size, end - chain.end)
                later = [at for at in ends if at - new >= chain.at]
                if later and end - new - chain.end <= GAP:
                    open_chains[k] = Chain(chain.start, end, min(later), chain.covered + new)
                    continue
                self._close(notices, k, chain)
            open_chains[k] = Chain(end - size, end, min(ends), size)

    def _close(self, notices: list[tuple], k: int, chain: Chain) -> None:
        covered = chain.covered / len(self.sequences[k])
        if covered >= COVERED:
            notices.append((self.labels[k], chain.start, chain.end, covered))


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


def _words_of(text: str) -> list[bytes]:
    data = _lower(np.frombuffer(text.encode(), np.uint8))
    found = words(data, np.array([0, len(data)]), _SEPARATOR)
    return [data[a:b].tobytes() for a, b in zip(found.starts, found.ends)]


def _hashes(text: bytes) -> np.ndarray:
    data = _lower(np.frombuffer(text, np.uint8))
    found = words(data, np.array([0, len(data)]), _SEPARATOR)
    return span_hashes(data, found.starts, found.ends)


@lru_cache(maxsize=2)
def _scanner(phrases: tuple, notices: tuple) -> Scanner:
    return Scanner(dict(phrases), dict(notices))


def _known_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, documents: np.ndarray,
                 scanner: Scanner) -> tuple[np.ndarray, np.ndarray]:
    """First and last word + 1 of the stretches, within texts, of words that may be known from a phrase or notice."""
    hashes = span_hashes(data, starts, ends)
    at = np.searchsorted(scanner.vocabulary, hashes)
    known = np.flatnonzero(scanner.vocabulary[np.minimum(at, len(scanner.vocabulary) - 1)] == hashes)
    cut = (np.diff(known) > 1) | (np.diff(documents[known]) > 0)
    first = known[np.append(True, cut)[:len(known)]]
    last = known[np.append(cut, True)[:len(known)]] + 1
    enough = last - first >= scanner.shortest
    return first[enough], last[enough]


def find_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """(doc_id, n_words, phrases, notices) for every row of ``documents`` (doc_id, text).

    Words are runs of digits, ASCII letters and characters beyond ASCII; ASCII
    letters count in lower case. ``phrases`` lists (label, start) for every
    place where all words of a phrase stand in a row, by start. ``notices``
    lists (label, start, end, covered) for the words, from 0, that follow a
    notice: at least half of its words in stretches of four or more, or all of
    a shorter name, with up to 20 other words between two stretches.

    Texts without words, null included, have no findings. Each row counts by
    itself, so rows that repeat a doc_id, or have none, have their own results.
    """
    known = tuple(phrases.items()), tuple((label, tuple(texts)) for label, texts in notices.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*known)
        schema = pa.schema([
            ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
            ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])))])
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            data = _lower(data)
            found = words(data, offsets, _SEPARATOR)
            documents_of = found.documents()
            first, last = _known_parts(data, found.starts, found.ends, documents_of, scanner)
            cuts = np.searchsorted(documents_of[first], np.arange(batch.num_rows + 1))
            results = [([], [])] * batch.num_rows
            for d in np.flatnonzero(np.diff(cuts)):
                base = found.bounds[d]
                results[d] = scanner.scan(
                    (int(a - base), [data[s:e].tobytes() for s, e in zip(found.starts[a:b], found.ends[a:b])])
                    for a, b in zip(first[cuts[d]:cuts[d + 1]], last[cuts[d]:cuts[d + 1]]))
            columns = [pa.array([[dict(zip((x.name for x in field.type.value_type), row)) for row in result[i]] for result in results], field.type)
                       for i, field in enumerate(schema)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(found.bounds)), *columns],
                                             ["doc_id", "n_words", "phrases", "notices"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)
