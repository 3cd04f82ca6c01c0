"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so copies lie side by side, and
within copies by a hash of their key, so even a very large group of copies can
be cut.  Keys drawn with a chance proportional to the record's size give
quantile splitters that cut the key space into ranges of similar bytes; ranges
that turn out overfull are subdivided.  Running sums inside each range and over
the few range totals then place each record at its byte offset in the whole
corpus, which decides its shard.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.llm.storage import stored, without

# Keys drawn per range; a range's bytes err by about 1 / sqrt(DRAWS).
DRAWS = 64
# Rows that one range should hold at most.
RANGE_ROWS = 1_000_000
RANGES_PER_SHARD = 4
# Records above a 16th of a shard's mean bytes are dealt first, then those
# above a 128th, then the rest.
SIZE_LEVELS = (16, 128)

RESULT = ("size", "text_crc32", "shard", "slot")


def _order_key(key: str, text: str) -> Column:
    """40 bits of the text's hash, then 23 bits of the key's hash: never negative."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 24), 23).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(key), 41)
    )


def _range(order: Column, splitters: list[int]) -> Column:
    """Number of splitters that are not above ``order``, by binary search."""
    if not splitters:
        return F.lit(0)
    points = F.array(*map(F.lit, splitters))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])

    def advance(passed: Column, step: Column) -> Column:
        return F.when(F.get(points, passed + step - 1) <= order, passed + step).otherwise(passed)

    return F.aggregate(steps, F.lit(0), advance)


def _sampled_splitters(records: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantile boundaries of the size-weighted key sample; at most ``ranges - 1``."""
    if ranges < 2 or not total:
        return []
    # Expected draws of a record; one large record may be drawn several times.
    expected = F.col("size") * (ranges * DRAWS / total)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), "order"), 11) / float(1 << 53)
    drawn = F.floor(expected) + (chance < expected - F.floor(expected)).cast("long")
    points = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    sample = records.select("order", drawn.alias("times")).where("times > 0")
    found = sample.agg(F.percentile("order", points, F.col("times"))).first()[0]
    return sorted({min(int(x), (1 << 63) - 1) for x in found or []})


def _subdivided(records: DataFrame, splitters: list[int], total: int) -> list[int]:
    """The splitters, and more inside ranges with over twice the bytes or rows they should hold.

    Goes on until no range is overfull, or only those are that one record or
    repeats of one key fill.
    """
    fair = total / (len(splitters) + 1)
    eighths = [i / 8 for i in range(1, 8)]
    while True:
        ranges = records.groupBy(_range(F.col("order"), splitters).alias("range"))
        fill = ranges.agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.percentile_approx("order", eighths).alias("cuts"))
        overfull = fill.where((F.col("bytes") > 2 * fair) | (F.col("n") > 2 * RANGE_ROWS)).select("cuts").collect()
        finer = sorted({*splitters, *(cut for row in overfull for cut in row["cuts"])})
        if finer == splitters:
            return splitters
        splitters = finer


def _running(records: DataFrame, splitters: list[int]) -> DataFrame:
    """Records with ``upto``, the bytes up to and with them, and ``place``, both within the record's size level."""
    inside = Window.partitionBy("level", "range").orderBy("order", "id")
    before = Window.partitionBy("level").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    records = records.withColumn("range", _range(F.col("order"), splitters))
    starts = (  # one row per range and size level
        records.groupBy("level", "range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select(
            "level",
            "range",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("byte_start"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("row_start"),
        )
    )
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (
        records.withColumns({"inside": upto, "nth": F.row_number().over(inside)})
        .join(F.broadcast(starts), ["level", "range"])
        .withColumn("upto", F.col("byte_start") + F.col("inside"))
        .withColumn("place", F.col("row_start") + F.col("nth"))
        .drop("order", "range", "inside", "nth", "byte_start", "row_start")
    )


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key, ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    ``slot`` is the place in the shard, from 0 without gaps.  A record's
    ``size`` is its text's UTF-8 bytes plus 8 (null text: 8 alone).  The
    largest records are placed first, the others even out the shards' bytes.
    Equal texts share a shard, unless a boundary falls into their group.  ``text_crc32`` is the unsigned checksum of the text, 0 for null.

    The result depends only on keys and texts.  Rows that repeat both may swap
    slots.  A null key is a key like any other.  With fewer records than shards
    some shards stay empty; an empty table gives an empty result.
    """
    bare = docs.select(
        F.col(f"`{key}`").alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        _order_key(key, text).alias("order"),
    )
    records = stored(bare, "shard-records")
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(rows / RANGE_ROWS))
    splitters = _subdivided(records, _sampled_splitters(records, ranges, total), total)
    mean = total / shards
    level = sum(((F.col("size") <= mean / part).cast("int") for part in SIZE_LEVELS), F.lit(0))
    records = stored(_running(records.withColumn("level", level), splitters), "shard-order")

    # Each level is dealt in proportion to the room that the larger records left in each shard.
    middle = F.floor(F.col("upto") - F.col("size") / 2)
    filled, shard = [0] * shards, F.lit(0)
    for level in range(len(SIZE_LEVELS) + 1):
        own = records.where(F.col("level") == level)
        room = [max(0.0, mean - x) for x in filled]
        scale = (own.agg(F.sum("size")).first()[0] or 0) / (sum(room) or 1)
        bounds = [round(x * scale) for x in accumulate(room)][:-1]
        own = own.withColumn("shard", _range(middle, bounds))
        shard = F.when(F.col("level") == level, _range(middle, bounds)).otherwise(shard)
        for row in own.groupBy("shard").agg(F.sum("size").alias("bytes")).collect():
            filled[row["shard"]] += row["bytes"]
    placed = stored(records.withColumn("shard", shard).drop("upto"), "shard-places")

    # Larger records come first in a shard.
    earlier = Window.partitionBy("shard").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "level").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    parts = parts.select("shard", "level", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("first"))
    return placed.join(F.broadcast(parts), ["shard", "level"]).select(
        F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, places: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard, in slot order.

    ``places`` is the result of :func:`assign_shards`; keys must be unique.
    """
    placed = without(docs, "shard", "slot").join(places.select(key, "shard", "slot"), key)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
