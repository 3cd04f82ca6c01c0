"""Which tokens of two tokenizers cover the same bytes of a text, and how often pairs of them do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefeed.llm.sentence_pieces import read_model
from pricefeed.llm.storage import set_aside, stored, without
from pricefeed.llm.token_tables import TABLE_BYTES, ByteVocabulary, PieceVocabulary, encode, led_by_space, strings
from pricefeed.llm.words import slices
from pricefeed.session import ship_package

FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
LINKS = T.ArrayType(T.StructType([T.StructField(c, T.IntegerType()) for c in ("a", "b", "times")]))
# A pair that makes more than one in so many links is frequent; there are at most so many of them.
FREQUENT = 100_000
# Bytes of text aligned at once.
ALIGNED_BYTES = 1 << 19


def placed(tokens: pa.LargeListArray, lengths: np.ndarray, name: str) -> pd.DataFrame:
    """One row per token: document, start, end, id and number; the documents lie one after the other."""
    ids = pc.list_flatten(tokens).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths[ids])
    return pd.DataFrame(
        {
            "doc": pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False),
            "start": ends - lengths[ids],
            f"end_{name}": ends,
            f"id_{name}": ids,
            name: np.arange(len(ids)),
        }
    )


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Document and ids of each pair of tokens that share a byte.

    Of such a pair, one starts within the other, so it is found by looking up
    the token that covers each start, once in either direction.  Both sides
    cover the same bytes of every document, so starts compare across them.
    """
    start_a, start_b = a["start"].to_numpy(), b["start"].to_numpy()
    in_b = np.searchsorted(start_b, start_a, "right") - 1
    in_a = np.searchsorted(start_a, start_b, "right") - 1
    new = start_a[in_a] != start_b  # the others were found before
    ids_a, ids_b = a["id_a"].to_numpy(), b["id_b"].to_numpy()
    return pd.DataFrame(
        {
            "doc": np.append(a["doc"], b["doc"][new]),
            "id_a": np.append(ids_a, ids_a[in_a[new]]),
            "id_b": np.append(ids_b[in_b], ids_b[new]),
        }
    )


def pairs_per_document(links: pd.DataFrame, n_docs: int, width: int) -> pa.ListArray:
    """The distinct pairs of ids linked in each document, and how often."""
    packed = (links["doc"].to_numpy(np.int64) * width + links["id_a"].to_numpy()) * width + links["id_b"].to_numpy()
    packed.sort()
    first = np.flatnonzero(np.append(True, packed[1:] != packed[:-1])[: len(packed)])
    doc, pair = np.divmod(packed[first], width * width)
    columns = [pair // width, pair % width, np.diff(np.append(first, len(packed)))]
    values = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], ["a", "b", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n_docs + 1)), pa.int32()), values)


def written_groups(a: pd.DataFrame, b: pd.DataFrame, n_docs: int, numbers: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each document's groups as text, such as ``1,2|7;3|8,9``, and how many there are.

    A group ends where a token of either side does.  ``numbers`` has every id
    as text, without a separator and then after each of ``;,|``.
    """
    closes_a, closes_b = np.isin(a["end_a"], b["end_b"]), np.isin(b["end_b"], a["end_a"])
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    count = np.bincount(a["doc"][closes_a], minlength=n_docs)
    new_a, new_b = (np.append(True, g[1:] != g[:-1])[: len(g)] for g in (group_a, group_b))
    new_doc = np.append(True, np.diff(a["doc"]) > 0)[: len(a)]
    width = len(numbers) // 4
    coded = np.empty(len(a) + len(b), np.int64)
    # A token stands after all tokens of earlier groups, and b's after a's of their own group.
    coded[a["a"] + np.searchsorted(group_b, group_a)] = a["id_a"] + width * np.where(new_doc, 0, np.where(new_a, 1, 2))
    coded[b["b"] + np.searchsorted(group_a, group_b, "right")] = b["id_b"] + width * np.where(new_b, 3, 2)
    text = numbers.take(pa.array(coded))
    tokens = np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs)
    ends = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1]
    return strings(ends[np.append(0, np.cumsum(tokens))], text.buffers()[2]), count


def align(docs: DataFrame, byte_model: str, piece_model: str, text: str = "text") -> DataFrame:
    """The documents with their tokens under a byte-level BPE (a) and a sentencepiece model (b), aligned.

    Both encode the text led by a space.  ``n_a`` and ``n_b`` count tokens;
    ``groups`` has the ids between places where tokens of both sides end,
    such as ``1,2|7;3|8,9``, and ``n_groups`` counts them; ``n_links`` counts
    pairs of tokens that share bytes, and ``links`` has their ids, each pair
    once with the ``times`` it occurs.

    Null and empty texts have no tokens, nor have texts that one of the
    vocabularies can't give back exactly: those with the character U+2581.
    """
    ship_package(docs.sparkSession)
    docs, as_given = set_aside(without(docs, *FIGURES, "groups", "links"), text)
    models = read_model(byte_model), read_model(piece_model)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteVocabulary(models[0]), PieceVocabulary(models[1])
        width = max(len(s.token_lengths) for s in sides)
        numbers = pa.array([f"{mark}{i}" for mark in ("", ";", ",", "|") for i in range(width)], pa.large_string())
        for batch in batches:
            for part in slices(batch, text, TABLE_BYTES):
                texts = led_by_space(part.column(text))
                texts = pc.if_else(pc.equal(texts, sides[1].marked(texts)), texts, "")
                encoded = [encode(s, texts) for s in sides]
                for start, stop in few_bytes(texts):
                    a, b = (placed(t.slice(start, stop - start), s.token_lengths, n) for t, s, n in zip(encoded, sides, "ab"))
                    links = overlaps(a, b)
                    groups, n_groups = written_groups(a, b, stop - start, numbers)
                    counts = [np.bincount(x["doc"], minlength=stop - start) for x in (a, b)]
                    counts += [n_groups, np.bincount(links["doc"], minlength=stop - start)]
                    pairs = pairs_per_document(links, stop - start, width)
                    some = part.slice(start, stop - start)
                    yield pa.RecordBatch.from_arrays(
                        [*some.columns, *[pa.array(c, pa.int64()) for c in counts], groups.cast(pa.string()), pairs],
                        [*some.schema.names, *FIGURES, "groups", "links"],
                    )
                # The worker goes on to other tasks, and would keep this memory for them.
                del texts, encoded, a, b, links, groups, pairs
                pa.default_memory_pool().release_unused()

    schema = T.StructType([*docs.schema])
    for name in FIGURES:
        schema = schema.add(name, "long")
    schema = schema.add("groups", "string").add("links", LINKS)
    return docs.mapInArrow(link, schema).select(*as_given, *FIGURES, "groups", "links")


def few_bytes(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and end of parts with few bytes of text, but one row at least."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // ALIGNED_BYTES
    starts = np.flatnonzero(np.append(True, sizes[1:] != sizes[:-1])[: len(sizes)])
    yield from zip(starts.tolist(), np.append(starts[1:], len(sizes)).tolist())


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`align` with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is the number of links between its two ids in all rows.
    ``count_sum`` adds it up over a document's links; ``n_best`` counts those
    whose pair is the most frequent of its b id, ties included.

    The few pairs that make up most links are looked up where the links are;
    the links of the others are shuffled, and no pair has many of them.
    """
    aligned = stored(without(aligned, "n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("_row", F.inline("links"))
    counted = stored(links.groupBy("a", "b").agg(F.sum("times").alias("count")), "linked-pairs")
    highest = counted.groupBy("b").agg(F.max("count").alias("highest"))
    total = counted.agg(F.sum("count")).first()[0] or 0
    pairs = counted.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    is_frequent = F.col("count") * FREQUENT > total
    frequent = F.broadcast(stored(pairs.where(is_frequent), "frequent-pairs"))
    rare = links.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(pairs.where(~is_frequent), ["a", "b"])
    scored = links.join(frequent, ["a", "b"]).unionByName(rare).groupBy("_row")
    scores = scored.agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    return aligned.drop("links").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
