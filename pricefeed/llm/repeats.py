"""Which hashes occur repeatedly in a whole corpus, as bitmaps of fixed size.

Hashes are cut into ranges and sent packed, four bytes each, to one group per
range, which counts them and returns its slice of the bitmaps.  A bitmap has
:data:`BITS` bits whatever the corpus' size, so it can be broadcast.  Hashes
that share a bit with a repeated one count as repeated too: callers treat a
hit as "perhaps repeated" and check it, and rely on a miss only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.words import SLICE_BYTES, slices
from pricefeed.session import ship_package

BITS = 1 << 27
# Bytes of text whose hashes one range should hold on average.
RANGE_BYTES = 16 << 20
LEAST_RANGES = 64

PACKED = "range int, hashes binary"


def range_count(docs: DataFrame, text: str, part_bytes: int = RANGE_BYTES) -> int:
    """A power of two that grows with the corpus' bytes."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(BITS >> 10, max(LEAST_RANGES, 1 << (total // part_bytes).bit_length()))


def cuts(ordered: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range starts in sorted hashes, with the end."""
    firsts = np.arange(ranges, dtype=np.uint64) << np.uint64(64 - ranges.bit_length() + 1)
    return np.append(np.searchsorted(ordered, firsts), len(ordered))


class RepeatFilter:
    """Tells which hashes occur at least as often as each of some limits."""

    def __init__(self, ranges: int, bitmaps: list[np.ndarray]):
        self.ranges, self.bitmaps = ranges, bitmaps

    @staticmethod
    def place(hashes: np.ndarray, ranges: int) -> np.ndarray:
        """The bit of each hash: its range's slice, and the low bits in it."""
        within = BITS // ranges
        top = hashes >> np.uint64(64 - ranges.bit_length() + 1) if ranges > 1 else np.zeros_like(hashes)
        return top * np.uint64(within) + (hashes & np.uint64(within - 1))

    def at_least(self, limit_index: int, hashes: np.ndarray) -> np.ndarray:
        place = self.place(hashes, self.ranges)
        return (self.bitmaps[limit_index][place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _counted(ranges: int, limits: tuple[int, ...]) -> Callable[[pa.Table], pa.Table]:
    within = BITS // ranges

    def count(group: pa.Table) -> pa.Table:
        packed = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group["hashes"]])
        packed.sort()
        starts = np.flatnonzero(np.append(True, packed[1:] != packed[:-1])) if len(packed) else np.zeros(0, np.int64)
        times = np.diff(np.append(starts, len(packed)))
        maps = []
        for limit in limits:
            bits = np.zeros(within, bool)
            bits[packed[starts[times >= limit]] & np.uint32(within - 1)] = True
            maps.append(np.packbits(bits, bitorder="little").tobytes())
        return pa.table({"range": group["range"][:1], "maps": pa.array([maps], pa.list_(pa.binary()))})

    return count


def repeat_filter(
    docs: DataFrame, text: str, hashes_of: Callable[[pa.Array], np.ndarray], limits: tuple[int, ...] = (2,)
):
    """A broadcast :class:`RepeatFilter` over ``hashes_of`` every slice of the text column."""
    ship_package(docs.sparkSession)
    ranges, most = range_count(docs, text), max(limits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                hashes = np.sort(hashes_of(part.column(text)))
                # More than the highest limit of one hash tell nothing, and could fill a range.
                hashes = hashes[np.append(np.ones(min(most, len(hashes)), bool), hashes[most:] != hashes[:-most])]
                at = cuts(hashes, ranges)
                low = hashes.astype(np.uint32)
                filled = np.flatnonzero(np.diff(at))
                packed = [low[at[i] : at[i + 1]].tobytes() for i in filled]
                yield pa.record_batch({"range": pa.array(filled, pa.int32()), "hashes": pa.array(packed, pa.binary())})

    counted = (
        docs.select(text)
        .mapInArrow(pack, PACKED)
        .groupBy("range")
        .applyInArrow(_counted(ranges, limits), "range int, maps array<binary>")
    )
    bitmaps = [np.zeros(BITS // 8, np.uint8) for _ in limits]
    size = BITS // ranges // 8
    for row in counted.collect():  # BITS / 8 bytes a limit, whatever the corpus' size
        for bitmap, part in zip(bitmaps, row["maps"]):
            bitmap[row["range"] * size : (row["range"] + 1) * size] = np.frombuffer(part, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(RepeatFilter(ranges, bitmaps))
