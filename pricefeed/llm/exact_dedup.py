"""Exact deduplication in two passes over the texts.

The first pass sets bits for every text in a blocked Bloom filter and keeps
the slots that were hit more than once.  In the second pass a text is a
possible repeat only if all its slots are among those; only such rows are
shuffled and compared by their SHA-256, all others pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.storage import BROADCAST_ROWS, join_small, set_aside, stored, without

# Slots of one filter block; both slots of a text lie in the same block.
BLOCK_SLOTS = 512
DOCUMENTS_PER_BLOCK = 32
# Blocks of the largest filter: it covers about 130 million documents at the
# usual density.  Beyond, the filter gets denser and lets more rows shuffle.
MAX_BLOCKS = 1 << 22

RESULT = ("keep_id", "group_size", "kept", "text_sha256")


def normalised_text(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def _slots(fingerprint: Column, blocks: int) -> tuple[Column, Column, Column]:
    """Block, first slot and second slot; the two slots differ."""
    block = F.pmod(fingerprint, F.lit(blocks)).cast("int")
    rest = F.xxhash64(fingerprint)
    first = F.pmod(rest, F.lit(BLOCK_SLOTS)).cast("int")
    step = F.pmod(F.shiftrightunsigned(rest, 20), F.lit(BLOCK_SLOTS - 1)).cast("int") + 1
    return block, first, (first + step) % BLOCK_SLOTS


def repeated_slots(fingerprints: DataFrame, column: str, blocks: int) -> DataFrame:
    """One row per filter block: ``block`` and ``slots``, those that two or more rows hit."""
    block, first, second = _slots(F.col(column), blocks)
    return (
        fingerprints.select(block.alias("block"), F.explode(F.array(first, second)).alias("slot"))
        .groupBy("block", "slot")
        .count()
        .where("count > 1")
        .groupBy("block")
        .agg(F.collect_list("slot").alias("slots"))
    )


def _with_possible_repeat(docs: DataFrame, text: str, blocks: int, repeats: DataFrame) -> DataFrame:
    block, first, second = _slots(F.xxhash64(normalised_text(F.col(text))), blocks)
    return (
        join_small(docs.withColumn("block", block), repeats, "block", "left")
        .withColumn("possible", F.coalesce(F.array_contains("slots", first) & F.array_contains("slots", second), F.lit(False)))
        .drop("block", "slots")
    )


def mark_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", broadcast_groups: int = BROADCAST_ROWS
) -> DataFrame:
    """Documents with the group of equal texts that each belongs to.

    Texts are equal if they are identical after white-space runs are reduced to
    one space.  Adds ``keep_id`` (smallest key of the group), ``group_size``,
    ``kept`` (true on the row with that key) and ``text_sha256`` (hex digest of
    the normalised text).

    A null text counts as empty.  Rows that repeat a key and a text are all
    marked alike; :func:`drop_copies` keeps one of them.  A null key is kept
    only if the group has no other.  An empty table gives an empty result.
    """
    docs, as_given = set_aside(without(docs, *RESULT), key, text)
    blocks = min(MAX_BLOCKS, max(1, docs.count() // DOCUMENTS_PER_BLOCK))
    fingerprints = docs.select(F.xxhash64(normalised_text(F.col(text))).alias("fingerprint"))
    repeats = stored(repeated_slots(fingerprints, "fingerprint", blocks), "repeated-slots")
    checked = _with_possible_repeat(docs, text, blocks, repeats)
    digest = F.sha2(normalised_text(F.col(text)), 256)
    groups = stored(
        checked.where("possible")
        .groupBy(digest.alias("text_sha256"))
        .agg(F.min(key).alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "copy-groups",
    )
    if groups.limit(broadcast_groups + 1).count() <= broadcast_groups:
        marked = docs.withColumn("text_sha256", digest).join(F.broadcast(groups), "text_sha256", "left")
    else:
        checked = checked.withColumn("text_sha256", digest)
        alone = checked.where("not possible").withColumns({"keep_id": F.col(key), "group_size": F.lit(1).cast("long")})
        marked = checked.where("possible").join(groups, "text_sha256", "left").unionByName(alone)
    grouped = F.col("group_size").isNotNull()
    return marked.select(
        *as_given,
        F.when(grouped, F.col("keep_id")).otherwise(F.col(key)).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (~grouped | F.col(key).eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs``."""
    docs, as_given = set_aside(docs, key, text)
    marked = mark_copies(docs, key, text).where("kept")
    single = marked.where("group_size = 1")
    first = marked.where("group_size > 1").dropDuplicates(["text_sha256"])
    return single.unionByName(first).select(*as_given)
