"""Recompression of word sequences: equal stretches get equal interior symbols.

Runs of one word are named first.  Then, in rounds, symbols are split by their
hash into left and right ones, and each left symbol followed by a right one
is named as a pair.  Names are hashes of what they stand for, so they agree
over the whole corpus.  A symbol's context is the stretch of words that alone
decides that it arises: wherever those words occur, the symbol does, too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricefeed.llm.words import mixed

# No window reaches beyond its document; contexts that do are this far off.
OUTSIDE = 1 << 40


@dataclass
class Symbols:
    """Names, and the context of each: from word ``start`` up to before ``end``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    document: np.ndarray

    def of(self, chosen: np.ndarray) -> Symbols:
        return Symbols(self.name[chosen], self.start[chosen], self.end[chosen], self.document[chosen])


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether the next symbol is of the same document, where the previous context starts, where the next one ends."""
    joined = s.document[1:] == s.document[:-1]
    before = np.full(len(s.name), -OUTSIDE)
    after = np.full(len(s.name), OUTSIDE)
    before[1:][joined] = s.start[:-1][joined]
    after[:-1][joined] = s.end[1:][joined]
    return joined, before, after


def name_runs(s: Symbols) -> Symbols:
    """Each run of one symbol becomes one symbol; single ones keep their name."""
    if not len(s.name):
        return s
    joined, _, _ = _neighbours(s)
    first = np.append(True, ~joined | (s.name[1:] != s.name[:-1]))
    at = np.flatnonzero(first)
    length = np.diff(np.append(at, len(first))).astype(np.uint64)
    last = at + length.astype(np.int64) - 1
    runs = Symbols(np.where(length > 1, mixed(s.name[at] + length), s.name[at]), s.start[at], s.end[last], s.document[at])
    # A run ends where another word comes, so that word belongs to its context.
    joined, _, _ = _neighbours(runs)
    start, end = np.full(len(at), -OUTSIDE), np.full(len(at), OUTSIDE)
    start[1:][joined] = s.end[last][:-1][joined] - 1
    end[:-1][joined] = s.start[at][1:][joined] + 1
    return Symbols(runs.name, start, end, runs.document)


def name_pairs(s: Symbols, turn: int) -> Symbols:
    """Each left symbol followed by a right one becomes one symbol with it."""
    if not len(s.name):
        return s
    left = (mixed(s.name ^ np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
    joined, before, after = _neighbours(s)
    opens = np.append(left[:-1] & ~left[1:] & joined, False)
    closes = np.append(False, opens[:-1])
    # A left symbol stays single if no right one follows; a right one, if no left one precedes.
    name = s.name.copy()
    at = np.flatnonzero(opens)
    name[at] = mixed(s.name[at] * np.uint64(3) + s.name[at + 1])
    start = np.where(left, s.start, np.minimum(before, s.start))
    end = np.where(left, np.maximum(after, s.end), s.end)
    return Symbols(name, start, end, s.document).of(~closes)


def parse(words: np.ndarray, document: np.ndarray, rounds: int) -> Symbols:
    """Symbols of the words' hashes after one round of runs and some of pairs."""
    place = np.arange(len(words))
    symbols = name_runs(Symbols(words, place, place + 1, document))
    for turn in range(rounds):
        symbols = name_pairs(symbols, turn)
    return symbols
