"""Best-fit packing of documents into training sequences.

Every sequence (bin) holds at most a fixed number of words.  A document goes
to the bin with the least room that still takes it.  Bins are ordered by the
room left and carry two bitmaps: the lanes of the sources and the clusters of
duplicates that they hold.  The search goes on from the tightest bin to the
next until the bitmaps don't clash either, so copies never share a sequence
and no source crowds one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.session import ship_package

CAPACITY = 2048
# Documents are packed in blocks of about so many bytes of text.
BLOCK_BYTES = 8 << 20
# Bytes of text that a task gets on average, so that most tasks pack one block.
TASK_BYTES = 6 << 20
# A source may fill this many times its share of a sequence.
SOURCE_SLACK = 2.0

WORD = re.compile(rb"[^ \t-\r]+")
SEQUENCES = (
    "sequence_id long, n_words int, doc_ids array<long>, parts array<int>, lengths array<int>, texts array<string>"
)


class Bins:
    """Open bins by room left; within one room, bins with equal bitmaps lie together."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms = 0  # bit r: some bin has room r
        self.by_room: list[dict[tuple[int, int], list[int]]] = [defaultdict(list) for _ in range(capacity + 1)]
        self.count = 0

    def place(self, size: int, source: int, cluster: int) -> int:
        """The bin for an item of ``size``; ``source`` and ``cluster`` are single bits, or 0."""
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            for maps, bins in self.by_room[room].items():
                if not (maps[0] & source or maps[1] & cluster):
                    found = bins.pop()
                    if not bins:
                        del self.by_room[room][maps]
                        if not self.by_room[room]:
                            self.rooms ^= 1 << room
                    return self._keep(found, room - size, maps[0] | source, maps[1] | cluster)
            rooms &= rooms - 1
        self.count += 1
        return self._keep(self.count - 1, self.capacity - size, source, cluster)

    def _keep(self, number: int, room: int, sources: int, clusters: int) -> int:
        if room:
            self.by_room[room][sources, clusters].append(number)
            self.rooms |= 1 << room
        return number


def pieces(text: bytes, capacity: int) -> list[tuple[bytes, int]]:
    """The text cut before every ``capacity``-th word, with the words of each piece; joined, they give the text."""
    if len(text) <= capacity or (n := len(text.split())) <= capacity:
        return [(text, len(text.split()))]
    starts = [m.start() for i, m in enumerate(WORD.finditer(text)) if i and i % capacity == 0]
    cuts = [0, *starts, len(text)]
    return [(text[a:b], min(capacity, n - i * capacity)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def pack_block(rows: list[tuple[int, str, int, bytes]], capacity: int) -> list[list[tuple[int, int, int, bytes]]]:
    """Sequences of (key, piece, words, text) from rows of key, source, cluster and text."""
    items = []
    for key, source, cluster, text in rows:
        items += [(n, i, key, source, cluster, piece) for i, (piece, n) in enumerate(pieces(text, capacity)) if n]
    total = sum(x[0] for x in items)
    words, clusters = Counter(), Counter(x[4] for x in items)
    for x in items:
        words[x[3]] += x[0]
    counts = Counter(x[3] for x in items)
    # So many lanes, each with one item at most, let a source fill its share of every sequence.
    expected = capacity * len(items) / max(total, 1)
    lanes = {s: max(1, round(SOURCE_SLACK * expected * n / len(items))) for s, n in counts.items()}
    first_lane, seen = {}, Counter()
    for s in sorted(lanes):
        first_lane[s] = sum(lanes[t] for t in first_lane)
    bits = {c: 1 << i for i, c in enumerate(sorted(c for c, n in clusters.items() if n > 1))}
    bins, sequences = Bins(capacity), defaultdict(list)
    for n, i, key, source, cluster, piece in sorted(items, key=lambda x: (-x[0], x[2] is None, x[2] or 0, x[1])):
        lane = first_lane[source] + seen[source] % lanes[source]
        seen[source] += 1
        sequences[bins.place(n, 1 << lane, bits.get(cluster, 0))].append((key, i, n, piece))
    return [sequences[i] for i in range(bins.count)]


def _packed(capacity: int):
    def rows(found: list[list[tuple[int, int, int, bytes]]], first: int) -> pa.RecordBatch:
        def column(i: int, kind: pa.DataType) -> pa.Array:
            return pa.array([[x[i] for x in s] for s in found], pa.list_(kind))

        texts = pa.array([[x[3].decode() for x in s] for s in found], pa.list_(pa.string()))
        return pa.record_batch({
            "sequence_id": np.arange(first, first + len(found)),
            "n_words": pa.array([sum(x[2] for x in s) for s in found], pa.int32()),
            "doc_ids": column(0, pa.int64()), "parts": column(1, pa.int32()), "lengths": column(2, pa.int32()), "texts": texts,
        })

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, first = [], 0, None
        for batch in batches:
            names = ("key", "source", "cluster", "part")  # the first row's part makes the sequences' ids unique
            texts = batch.column("text").cast(pa.binary())
            for key, source, cluster, part, text in zip(*(batch.column(n).to_pylist() for n in names), texts):
                first = part << 40 if first is None else first
                text = text.as_py() or b""
                block.append((key, source, cluster, text))
                size += len(text)
                if size >= BLOCK_BYTES:
                    found = pack_block(block, capacity)
                    yield rows(found, first)
                    block, size, first = [], 0, first + len(found)
        if block:
            yield rows(pack_block(block, capacity), first)

    return pack


def pack_sequences(
    docs: DataFrame, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text", source: str = "source", cluster: str | None = None
) -> DataFrame:
    """Training sequences of at most ``capacity`` words that hold every word of every document once.

    One row per sequence: ``sequence_id``, ``n_words``, and for each piece of a
    document in it ``doc_ids``, ``parts`` (0 for its first piece), ``lengths``
    (words) and ``texts``.  Longer documents are cut before a word; the pieces
    joined give the text.  Items of one ``cluster`` (a column; without it, equal
    texts) never share a sequence.  Documents are dealt out by a hash of their
    key and packed in blocks, so memory is bounded and a hot source is spread.
    Each task gets few of them, as Spark hands it thousands of texts at once.

    Documents without words (null, too) are in no sequence.  Null sources are
    one source.  A key that occurs twice is packed twice.  Keys are whole
    numbers or null.
    """
    ship_package(docs.sparkSession)
    order = F.xxhash64(F.lit("pack"), F.col(f"`{key}`"))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, total // TASK_BYTES)
    named = docs.select(
        F.col(f"`{key}`").cast("long").alias("key"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.xxhash64(cluster or text).alias("cluster"),
        order.alias("order"),
        F.col(text).alias("text"),
    )
    dealt = named.repartition(parts, "order").sortWithinPartitions("order", "key")
    dealt = dealt.withColumn("part", F.spark_partition_id().cast("long"))
    return dealt.mapInArrow(_packed(capacity), SEQUENCES)
