"""Words of many texts at once: 64-bit hashes by numpy, straight from Arrow's buffers.

A word is a run of anything but ASCII white space (bytes 9 to 13 and 32).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; each takes about 40 bytes of working memory.
BLOCK_BYTES = 1 << 18
# Bytes of text that an operator handles at once, if no single text is longer.
SLICE_BYTES = 4 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.Generator(np.random.PCG64(20))
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    np.multiply.accumulate(np.full(n - 1, base, np.uint64), out=out[1:]) if n > 1 else None
    return out


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers scrambled, so that every bit of the result depends on every bit of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_sums(x: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` numbers, a hash of them in order."""
    out = np.zeros(max(0, len(x) - width + 1), np.uint64)
    for i in range(width if len(out) else 0):
        out = out * np.uint64(_BASE) + x[i : i + len(out)]
    return mixed(out)


class Texts:
    """Some texts of one Arrow column; null counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _blocks(self, is_break: np.ndarray) -> Iterator[tuple[int, int]]:
        """Parts of the bytes that end where a word does."""
        start, end = 0, len(self.bytes)
        while start < end:
            stop = min(end, start + BLOCK_BYTES)
            while stop < end:
                at = self.offsets[np.searchsorted(self.offsets, stop, "right") - 1]
                spaces = np.flatnonzero(is_break[self.bytes[max(start, stop - 4096) : stop]])
                at = max(at, max(start, stop - 4096) + spaces[-1] + 1 if len(spaces) else 0)
                if at > start:
                    stop = at
                    break
                stop = min(end, stop + BLOCK_BYTES)  # one word longer than the block
            yield start, stop
            start = stop

    def words(
        self, lower: bool = False, is_break: np.ndarray = IS_SPACE, stem: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end of every word, and each text's first word (with the total at the end).

        ``lower``: A to Z count as a to z.  ``is_break``: the bytes between
        words.  ``stem``: hash only so many bytes of a word.
        """
        hashes, starts, ends = [], [], []
        value = _BYTE_LOWER if lower else _BYTE
        for a, b in self._blocks(is_break):
            part = self.bytes[a:b]
            space = is_break[part]
            edge = np.zeros(len(part) + 1, bool)
            edge[[0, -1]] = True
            inner = self.offsets[np.searchsorted(self.offsets, a) : np.searchsorted(self.offsets, b, "right")]
            edge[inner - a] = True
            first = ~space
            first[1:] &= space[:-1] | edge[1:-1]
            last = ~space
            last[:-1] &= space[1:] | edge[1:-1]
            first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
            up, down = (_UP, _DOWN) if len(part) <= BLOCK_BYTES else (_powers(_BASE, len(part)), _powers(_INVERSE, len(part)))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(value[part] * up[: len(part)], out=sums[1:])
            to = np.minimum(last, first + stem) if stem else last
            hashes.append(mixed((sums[to] - sums[first]) * down[first]))
            starts.append(first + a)
            ends.append(last + a)
        empty = [np.zeros(0, np.int64)]
        start = np.concatenate(starts or empty)
        found = np.concatenate(hashes).astype(np.uint64) if hashes else np.zeros(0, np.uint64)
        return found, start, np.concatenate(ends or empty), np.searchsorted(start, self.offsets)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with at most ``most`` bytes of text each, but one row at least."""
    lengths = np.diff(Texts(batch.column(text)).offsets)
    start = size = 0
    for i, n in enumerate(lengths.tolist()):
        if i > start and size + n > most:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)
