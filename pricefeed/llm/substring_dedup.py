"""Remove passages that repeat anywhere in the corpus, found by recompression.

Each document is recompressed (see :mod:`pricefeed.llm.recompression`), and
symbols found once in the corpus are told from the others by a bitmap.  A
window of words that repeats elsewhere repeats every symbol inside it, so a
window with a symbol that occurs once is unique.  The few windows left are
compared exactly by their hash, in ranges over the cluster, and all but the
earliest of each are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.recompression import Symbols, parse
from pricefeed.llm.repeats import RepeatFilter, cuts, repeat_filter
from pricefeed.llm.storage import join_small, set_aside, stored, without
from pricefeed.llm.words import Texts, mixed, slices, window_sums

# Rounds of pairing: with four, symbols stand for three words on average, and
# a window of 20 words nearly always holds some.
ROUNDS = 4

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
RESULT = ("n_words", "n_removed", "kept_text")


def _parsed(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, Symbols]:
    """Word hashes, each text's first word, and the symbols whose context fits a window."""
    words, _, _, first = Texts(column).words()
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    symbols = parse(words, document, ROUNDS)
    return words, first, symbols.of(symbols.end - symbols.start <= window)


def repeated_windows(part: pa.RecordBatch, text: str, window: int, known: RepeatFilter):
    """Hash, row and place of the windows that hold no unique symbol."""
    words, first, symbols = _parsed(part.column(text), window)
    hashes = window_sums(words, window)
    starts = np.zeros(len(words) + 1, np.int64)  # +1 and -1 around the windows that hold a unique symbol
    unique = symbols.of(~known.at_least(0, symbols.name))
    starts += np.bincount(np.maximum(unique.end - window, 0), minlength=len(starts))
    starts -= np.bincount(unique.start + 1, minlength=len(starts))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = len(hashes)
    whole = row[:n] == row[window - 1 : window - 1 + n]
    at = np.flatnonzero(whole & (np.cumsum(starts)[:n] == 0))
    return hashes[at], row[at], at - first[row[at]]


def _unpacked(group: pa.Table, **kinds: type) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in group[name]]) for name, kind in kinds.items()]


def _dealt(keys: np.ndarray, buckets: int, starts: np.ndarray, ends: np.ndarray | None = None) -> dict[str, pa.Array]:
    """Keys, starts and ends packed, one row per bucket of documents."""
    bucket = mixed(keys.astype(np.uint64)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    at = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    filled = np.flatnonzero(np.diff(at))

    def packed(values: np.ndarray) -> pa.Array:
        return pa.array([values[order[at[i] : at[i + 1]]].tobytes() for i in filled], pa.binary())

    return {
        "bucket": pa.array(filled, pa.int32()),
        "keys": packed(keys),
        "starts": packed(starts.astype(np.int32)),
        "ends": pa.nulls(len(filled), pa.binary()) if ends is None else packed(ends.astype(np.int32)),
    }


def _earliest(hashes: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the earliest of equal windows, in order of their hash, and which windows start later than that."""
    order = np.lexsort((starts, keys, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
    first = order[new]
    own = np.empty(len(order), np.int64)  # for each window the earliest one that equals it
    own[order] = first[np.cumsum(new) - 1]
    return first, (keys != keys[own]) | (starts != starts[own])


def _later_occurrences(group: pa.Table, buckets: int) -> pa.Table:
    """Of the windows in one range of hashes, those that start earlier elsewhere, by bucket of documents.

    Groups after the last range hold spans that are known to repeat; they pass unchanged.
    """
    number = group["range"][0].as_py()
    if number >= buckets:
        return pa.table({"bucket": pa.array([number - buckets] * len(group), pa.int32()), **{c: group[c] for c in ("keys", "starts", "ends")}})
    hashes, keys, starts = _unpacked(group, hashes=np.uint64, keys=np.int64, starts=np.int32)
    _, later = _earliest(hashes, keys, starts)
    return pa.table(_dealt(keys[later], buckets, starts[later]))


def merged_spans(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans sorted by key and start, with those of one key that touch or overlap made one."""
    order = np.lexsort((starts, keys))
    keys, starts, ends = keys[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    if not len(keys):
        return keys, starts, ends
    own = np.cumsum(np.append(True, keys[1:] != keys[:-1])) << 32  # sets the keys' places apart
    reach = np.maximum.accumulate(ends + own)
    at = np.flatnonzero(np.append(True, (starts + own)[1:] > reach[:-1]))
    return keys[at], starts[at], (reach - own)[np.append(at[1:], len(keys)) - 1]


def _spans(group: pa.Table, window: int) -> pa.Table:
    """Per document of a bucket the stretches of words to remove; without ends, each start is a window's."""
    keys, starts = _unpacked(group, keys=np.int64, starts=np.int32)
    ends = [
        np.frombuffer(end.as_buffer(), np.int32) if end.is_valid else np.frombuffer(start.as_buffer(), np.int32) + window
        for start, end in zip(group["starts"], group["ends"])
    ]
    keys, starts, stops = merged_spans(keys, starts, np.concatenate(ends))
    new_key = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    spans = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], ["start", "end"])
    offsets = pa.array(np.append(new_key, len(keys)), pa.int32())
    return pa.table({"key": keys[new_key], "removed": pa.ListArray.from_arrays(offsets, spans)})


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """``key`` and ``removed`` (word spans from ``start`` up to before ``end``) of documents with repeats.

    A word is in a span if a window of ``window`` words covers it whose words
    also start earlier: in a document with a smaller key, or earlier in its own.
    Windows are equal by a 64-bit hash of their words.
    """
    docs = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    known = repeat_filter(docs, "text", lambda column: _parsed(column, window)[2].name)
    ranges = known.value.ranges

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, row, starts = repeated_windows(part, "text", window, known.value)
                keys = part.column("key").to_numpy(zero_copy_only=False)[row]
                # Only the earliest of equal windows is compared with other slices', so that
                # a passage in very many documents doesn't fill one range; the others repeat anyhow.
                first, later = _earliest(hashes, keys, starts)
                at = cuts(hashes[first], ranges)
                filled = np.flatnonzero(np.diff(at))
                columns = {"hashes": hashes, "keys": keys, "starts": starts.astype(np.int32)}
                packed = {c: pa.array([v[first[at[i] : at[i + 1]]].tobytes() for i in filled], pa.binary()) for c, v in columns.items()}
                yield pa.record_batch({"range": pa.array(filled, pa.int32()), **packed, "ends": pa.nulls(len(filled), pa.binary())})
                keys, starts, ends = merged_spans(keys[later], starts[later], starts[later] + window)
                spans = _dealt(keys, ranges, starts, ends)
                number = pa.array(spans.pop("bucket").to_numpy() + ranges, pa.int32())
                yield pa.record_batch({"range": number, "hashes": pa.nulls(len(number), pa.binary()), **spans})

    return (
        docs.mapInArrow(pack, "range int, hashes binary, keys binary, starts binary, ends binary")
        .groupBy("range")
        .applyInArrow(lambda group: _later_occurrences(group, ranges), "bucket int, keys binary, starts binary, ends binary")
        .groupBy("bucket")
        .applyInArrow(lambda group: _spans(group, window), "key long, removed array<struct<start int, end int>>")
    )


def _kept_texts(text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                counts, removed, kept = [], [], []
                for value, spans in zip(part.column(text).cast(pa.binary()), part.column("removed")):
                    words = (value.as_py() or b"").split()
                    counts.append(len(words))
                    for span in reversed(spans.as_py() or []):
                        del words[span["start"] : span["end"]]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words))
                columns = [part.column(c) for c in part.schema.names if c != "removed"]
                names = [c for c in part.schema.names if c != "removed"]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    [*names, *RESULT],
                )

    return keep


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one space.

    Removed is what :func:`repeated_spans` finds; all windows are judged on the
    texts as they came.  Keys are whole numbers.  Rows that repeat a key and a
    text count as one document, and all lose the same words.  A null key is not
    compared, so its text stays whole; a null text has no words.
    """
    docs, as_given = set_aside(without(docs, *RESULT), key, text)
    spans = stored(repeated_spans(docs, key, text, window), "repeated-spans").withColumnRenamed("key", "span_key")
    joined = join_small(docs.withColumn("span_key", F.col(f"`{key}`").cast("long")), spans, "span_key", "left").drop("span_key")
    schema = docs.schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(_kept_texts(text), schema).select(*as_given, *RESULT)
