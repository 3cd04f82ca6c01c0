"""N-gram Jaccard join by vertical partitioning.

Word shingles have one global order: those of a single document first, then
those of a few, then frequent ones, each by hash.  Two similar documents share
a shingle near the start of both, so most documents, whose first shingles are
all their own, have no partner and go no further.

Documents left are put in tiles of near neighbours.  The order is cut into
fragments: the first holds the shingles of single documents, which can't
overlap, and the others are compared separately.  For each pair of tiles that
shares a leading shingle, every fragment yields the partial overlaps of all its
pairs as one small matrix; their sum decides which documents are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.components import connected_components
from pricefeed.llm.repeats import RepeatFilter, repeat_filter
from pricefeed.llm.storage import join_small, set_aside, stored
from pricefeed.llm.words import Texts, mixed, slices, window_sums

FRAGMENTS = 4
# Shingles that a tile holds on average, over all its documents.
TILE_SHINGLES = 1 << 16
# From this many documents on, a shingle comes last in the order.
FREQUENT = 8
# Columns of the matrices that are multiplied at once.
COLUMNS = 4096

DOCS = "array<struct<id: long, size: long, copies: long, part: binary>>"


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one after another, and where each text's start.

    A text of fewer words than ``width`` has one shingle, all its words.
    """
    words, _, _, first = Texts(column).words(lower=True)
    windows = window_sums(words, width)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(windows[a : b - width + 1]))
        elif b > a:
            sets.append(window_sums(words[a:b], b - a) + np.uint64(b - a))
        else:
            sets.append(words[:0])
    return np.concatenate([*sets, words[:0]]), np.cumsum([0, *map(len, sets)])


def _leading(size: int, percent: int) -> int:
    """Of two similar sets, at least one common element is among so many first ones of each."""
    return size + (-percent * size // 100) + 1


def _described(width: int, percent: int, known: RepeatFilter):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                shingles, at = shingle_sets(part.column("text"), width)
                shared, frequent = known.value.at_least(0, shingles), known.value.at_least(1, shingles)
                digests, leads, parts = [], [], []
                for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                    lead = _leading(b - a, percent) - int((~shared[a:b]).sum())
                    if a == b or lead <= 0:
                        digests.append(None), leads.append(None), parts.append(None)
                        continue
                    common = shared[a:b]
                    own, late = shingles[a:b][common], frequent[a:b][common]
                    digests.append(hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest())
                    leads.append(np.concatenate([own[~late], own[late]])[:lead].view(np.int64))
                    parts.append(own.tobytes())
                yield pa.record_batch({
                    "key": part.column("key"),
                    "size": np.diff(at),
                    "digest": pa.array(digests, pa.binary()),
                    "leading": pa.array(leads, pa.list_(pa.int64())),
                    "shared": pa.array(parts, pa.binary()),
                })

    return describe


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and fragment, with the shingles that fall into it."""
    bounds = np.array([(i << 64) // FRAGMENTS for i in range(1, FRAGMENTS)], np.uint64)
    for batch in batches:
        parts = []
        for value in batch.column("shared"):
            shingles = np.frombuffer(value.as_buffer(), np.uint64)
            at = [0, *np.searchsorted(shingles, bounds), len(shingles)]
            parts += [shingles[a:b].tobytes() for a, b in zip(at, at[1:])]
        again = pa.array(np.repeat(np.arange(len(batch)), FRAGMENTS))
        columns = {c: batch.column(c).take(again) for c in ("tile", "id", "size", "copies")}
        fragment = np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(batch))
        yield pa.record_batch({**columns, "fragment": fragment, "part": pa.array(parts, pa.binary())})


def _members(docs: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a tile's fragment, and whose each is."""
    parts = [np.frombuffer(d["part"], np.uint64) for d in docs]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def partial_overlaps(left: list[dict], right: list[dict]) -> np.ndarray:
    """How many of the fragment's shingles each left document shares with each right one."""
    (a, of_a), (b, of_b) = _members(left), _members(right)
    common = np.intersect1d(a, b)
    overlaps = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), COLUMNS):
        some = common[start : start + COLUMNS]
        marks = []
        for shingles, of, n in ((a, of_a, len(left)), (b, of_b, len(right))):
            column = np.minimum(np.searchsorted(some, shingles), len(some) - 1)
            hit = some[column] == shingles
            mark = np.zeros((n, len(some)), np.float32)
            mark[of[hit], column[hit]] = 1
            marks.append(mark)
        overlaps += marks[0] @ marks[1].T
    return overlaps.astype(np.uint32)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = {c: batch.column(c)[i].as_py() for c in ("left", "right", "left_docs", "right_docs")}
            sides = [sorted(row[c], key=lambda d: d["id"]) for c in ("left_docs", "right_docs")]
            heads = [[{"id": d["id"], "size": d["size"], "copies": d["copies"]} for d in side] for side in sides]
            yield pa.record_batch({
                "left": pa.array([row["left"]], pa.int64()),
                "right": pa.array([row["right"]], pa.int64()),
                "left_docs": pa.array([heads[0]], HEADS),
                "right_docs": pa.array([heads[1]], HEADS),
                "overlaps": pa.array([partial_overlaps(*sides).tobytes()], pa.binary()),
            })


HEADS = pa.list_(pa.struct([("id", pa.int64()), ("size", pa.int64()), ("copies", pa.int64())]))
COMPARED = (
    "left long, right long, left_docs array<struct<id: long, size: long, copies: long>>, "
    "right_docs array<struct<id: long, size: long, copies: long>>, overlaps binary"
)


def _linked(percent: int):
    def link(group: pa.Table) -> pa.Table:
        """Sum the partial overlaps; per linked document the least one it reaches in this pair of tiles."""
        left, right = group["left_docs"][0].as_py(), group["right_docs"][0].as_py()
        shape = len(left), len(right)
        overlap = sum(np.frombuffer(x.as_buffer(), np.uint32).astype(np.int64) for x in group["overlaps"]).reshape(shape)
        sizes = [np.array([d["size"] for d in side]) for side in (left, right)]
        union = sizes[0][:, None] + sizes[1][None, :] - overlap
        similar = 100 * overlap >= percent * union
        ids = [np.array([d["id"] for d in side]) for side in (left, right)]
        similar &= ids[0][:, None] != ids[1][None, :]
        copies = [np.array([d["copies"] for d in side]) for side in (left, right)]
        reached = [x.copy() for x in ids]
        while True:
            to_left = np.minimum(reached[0], np.where(similar, reached[1][None, :], reached[0].max()).min(1))
            to_right = np.minimum(reached[1], np.where(similar, to_left[:, None], reached[1].max()).min(0))
            if (to_left == reached[0]).all() and (to_right == reached[1]).all():
                break
            reached = [to_left, to_right]
        links = [similar @ copies[1], copies[0] @ similar]
        if group["left"][0].as_py() == group["right"][0].as_py():  # both sides are the same documents
            ids, reached, links = ids[:1], reached[:1], links[:1]
        ids, reached, links = map(np.concatenate, (ids, reached, links))
        return pa.table({"a": ids[links > 0], "b": reached[links > 0], "links": links[links > 0].astype(np.int64)})

    return link


def _tiles(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A tile for each document with possible partners, and the pairs of tiles that share a leading shingle.

    A document's home is the leading shingle that most documents have; a home
    with many documents is dealt over several tiles.
    """
    leads = distinct.select("id", "size", F.explode("leading").alias("shingle"))
    counts = leads.groupBy("shingle").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    leads = stored(leads.join(counts, "shingle"), "leading-shingles")
    tiles = F.ceil(F.col("home.total") / TILE_SHINGLES)
    homes = (
        leads.groupBy("id")
        .agg(F.max(F.struct("n", "shingle", "total")).alias("home"))
        .select("id", F.xxhash64("home.shingle", F.pmod(F.xxhash64("id"), tiles)).alias("tile"))
    )
    homes = stored(homes, "tiles")
    met = leads.select("id", "shingle").join(homes, "id").select("shingle", "tile").distinct()
    other = met.withColumnRenamed("tile", "right")
    pairs = met.withColumnRenamed("tile", "left").join(other, "shingle").where("left <= right")
    return homes, pairs.select("left", "right").distinct()


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its key, ``n_shingles``, ``component_id`` and ``n_links``.

    Texts are cut into words at ASCII white space, with A to Z as a to z.  Two
    documents are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more.  ``component_id`` is the least key that
    links reach, the document's own included; ``n_links`` counts the documents
    linked directly.  Every link is found and checked by exact set sizes, where
    shingles are 64-bit hashes of their words.

    Texts without words (null, too) have no shingles and no links.  Keys are
    unique whole numbers; a null key is linked with nothing.
    """
    named = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(text).alias("text"))
    known = repeat_filter(named, "text", lambda column: shingle_sets(column, width)[0], (2, FREQUENT))
    kind = "key long, size long, digest binary, leading array<long>, shared binary"
    sets = stored(named.mapInArrow(_described(width, percent, known), kind), "shingle-sets")
    known.unpersist()  # executors need its memory for other work

    possible = sets.where("digest is not null and key is not null")
    equal = stored(possible.groupBy("digest").agg(F.min("key").alias("id"), F.count("*").alias("copies")), "equal-sets")
    distinct = join_small(possible.withColumnRenamed("key", "id"), equal, ["digest", "id"], "inner").drop("digest")
    homes, pairs = _tiles(distinct.select("id", "size", "leading"))
    placed = join_small(distinct.drop("leading"), homes, "id", "inner").select("tile", "id", "size", "copies", "shared")
    filled = stored(
        placed.mapInArrow(_fragments, "tile long, id long, size long, copies long, fragment int, part binary")
        .groupBy("tile", "fragment")
        .agg(F.collect_list(F.struct("id", "size", "copies", "part")).alias("docs")),
        "tile-fragments",
    )
    left = filled.select(F.col("tile").alias("left"), "fragment", F.col("docs").alias("left_docs"))
    right = filled.select(F.col("tile").alias("right"), "fragment", F.col("docs").alias("right_docs"))
    links = stored(
        pairs.join(left, "left")
        .join(right, ["right", "fragment"])
        .mapInArrow(_compare, COMPARED)
        .groupBy("left", "right")
        .applyInArrow(_linked(percent), "a long, b long, links long"),
        "links",
    )
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    grouped = (
        equal.join(components, "id", "left")
        .join(links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
        .where("copies > 1 or links > 0")
        .select("digest", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    members = join_small(possible.select("key", "digest"), stored(grouped, "similar-sets"), "digest", "inner").drop("digest")
    return join_small(sets.select("key", "size"), stored(members, "members"), "key", "left").select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "key").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group that links connect (the one with the least key), with the columns of ``docs``."""
    grouped = similar_sets(docs, key, text, **options)
    gone = stored(grouped.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("gone")), "similar-dropped")
    docs, as_given = set_aside(docs, key)
    return join_small(docs.withColumn("gone", F.col(f"`{key}`").cast("long")), gone, "gone", "left_anti").select(*as_given)
