"""A modified Kneser-Ney model of words, as a table over the cluster that grows with the text it learns from.

Each n-gram of up to three words has one value, so that a text's information
(the negative logarithm of its probability) is the sum of its n-grams' values.
The value of an n-gram is what its last word's information differs from that
after fewer words, and the cost of going back to fewer words after it.  An
n-gram that was never seen adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.storage import Scratch, join_small
from pricefeed.llm.words import Texts, mixed, slices

WORDS = ("u", "v", "w")  # of an n-gram, the last one is w
START, END = np.uint64(1), np.uint64(2)  # stand before and after each text's words
# Of the most frequent n-grams, so many may be held in memory wherever texts are scored.
FREQUENT = 500_000


class Trigrams(NamedTuple):
    """Every word of some texts, and each text's end, with the two words before it."""

    words: list[np.ndarray]
    text: np.ndarray  # the place of its text
    is_word: np.ndarray  # not a text's end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray


def trigrams(texts: Texts) -> Trigrams:
    hashes, starts, ends, first = texts.words()
    n = np.diff(first)
    filled = n > 0
    begin = np.append(0, np.cumsum(np.where(filled, n + 3, 0)))
    row = np.full(begin[-1], START)
    row[np.arange(len(hashes)) + np.repeat(begin[:-1] + 2 - first[:-1], n)] = hashes
    is_end, is_start = np.zeros(len(row), bool), np.zeros(len(row), bool)
    is_end[begin[1:][filled] - 1] = True
    is_start[begin[:-1][filled]] = is_start[begin[:-1][filled] + 1] = True
    row[is_end] = END
    at = np.flatnonzero(~is_start)
    return Trigrams([row[at - 2], row[at - 1], row[at]], np.repeat(np.arange(len(n)), n + filled), ~is_end[at], starts, ends)


def named(words: list[np.ndarray]) -> np.ndarray:
    """A hash of each n-gram's words in order."""
    name = np.zeros(len(words[0]), np.uint64)
    for word in words:
        name = mixed(name + word)
    return name


def all_names(column: pa.Array) -> np.ndarray:
    """The names of a column's n-grams of every order."""
    words = trigrams(Texts(column)).words
    return np.concatenate([named(words[i:]) for i in range(3)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 16 << 20):
            words = trigrams(Texts(part.column("text"))).words
            _, at, n = np.unique(named(words), return_index=True, return_counts=True)
            yield pa.record_batch({**{c: x[at].view(np.int64) for c, x in zip(WORDS, words)}, "n": n})


def discounts(counts: DataFrame) -> list[float]:
    """What is taken off n-grams seen once, twice, and more often."""
    n = counts.agg(*[F.sum((F.col("n") == i).cast("long")) for i in (1, 2, 3, 4)]).first()
    n = [x or 0 for x in n]
    if not all(n):
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.1), i + 0.95) for i in range(3)]


def _with_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [batch.column(c).to_numpy().view(np.uint64) for c in WORDS if c in batch.schema.names]
        yield pa.record_batch({"gram": named(words).view(np.int64), "seen": batch.column("seen"), "value": batch.column("value")})


class WordModel(NamedTuple):
    values: DataFrame  # gram, seen (how often) and value
    unseen: float  # what a word that was never seen costs besides its spelling
    start: float  # what going back to fewer words costs at a text's start


def learn(texts: DataFrame, scratch: Scratch) -> WordModel:
    """The model of all words in the column ``text``, in tables of ``scratch``.

    The highest order counts how often an n-gram occurs, lower ones in how many
    ways it is continued to the left.  Each join is stored on its own, so that
    the disk holds the shuffled rows of one at a time.
    """
    third = texts.select("text").mapInArrow(_counted, "u long, v long, w long, n long").groupBy(*WORDS).agg(F.sum("n").alias("n"))
    third = scratch.stored(third, "word-trigrams").withColumn("seen", F.col("n"))
    second = scratch.stored(third.groupBy("v", "w").agg(F.count("*").alias("n"), F.sum("seen").alias("seen")), "word-pairs")
    first = scratch.stored(second.groupBy("w").agg(F.count("*").alias("n"), F.sum("seen").alias("seen")), "single-words")

    def discounted(table: DataFrame) -> DataFrame:
        once, twice, more = discounts(table)
        return table.withColumn("off", F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more))

    def finished(table: DataFrame, order: int) -> DataFrame:
        return scratch.stored(table.mapInArrow(_with_names, "gram long, seen long, value double"), f"word-model-{order}")

    first = discounted(first)
    total, off = first.agg(F.sum("n"), F.sum("off")).first()
    if not total:
        return WordModel(first.select(F.col("w").alias("gram"), "seen", F.lit(0.0).alias("value")), 0.0, 0.0)
    p = (F.col("n") - F.col("off")) / total
    below = first.select("w", "seen", p.alias("p"), (-F.log(p)).alias("value"))
    start, values = 0.0, []
    for order, table, read, read_below in ((2, second, "word-pairs", "single-words"), (3, third, "word-trigrams", "word-probabilities")):
        gram = list(WORDS[-order:])
        context, shorter = gram[:-1], gram[1:]
        table = discounted(table)
        contexts = table.groupBy(*context).agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("spare"))
        contexts = scratch.stored(contexts, "word-contexts")
        at_start = contexts.where(" and ".join(f"{c} = {START}" for c in context)).first()
        start -= float(np.log(at_start["spare"]))
        back = contexts.select(*[F.col(c).alias(s) for c, s in zip(context, shorter)], F.log("spare").alias("back"))
        lower = join_small(below, back, shorter, "left")
        values.append(finished(lower.select(*shorter, "seen", (F.col("value") - F.coalesce("back", F.lit(0.0))).alias("value")), order - 1))
        own = ((F.col("n") - F.col("off")) / F.col("total")).alias("own")
        shares = scratch.stored(join_small(table, contexts, context, "inner").select(*gram, "seen", own, "spare"), "word-shares")
        scratch.remove(read, "word-contexts")
        joined = join_small(shares, below.select(*shorter, F.col("p").alias("p_below")), shorter, "inner")
        joined = joined.withColumn("p", F.col("own") + F.col("spare") * F.col("p_below"))
        below = joined.select(*gram, "seen", "p", (F.log("spare") + F.log("p_below") - F.log("p")).alias("value"))
        if order == 2:
            below = scratch.stored(below, "word-probabilities")
        else:
            values.append(finished(below.select(*gram, "seen", "value"), order))
        scratch.remove(read_below, "word-shares")
    return WordModel(values[0].unionAll(values[1]).unionAll(values[2]), -float(np.log(off / total)), start)


def frequent_from(values: DataFrame) -> int:
    """The least power of two that at most :data:`FREQUENT` n-grams are seen as often as."""
    sizes = {r["power"]: r["count"] for r in values.groupBy(F.floor(F.log2("seen")).cast("int").alias("power")).count().collect()}
    power, held = max(sizes, default=0) + 1, 0
    while power > 0 and held + sizes.get(power - 1, 0) <= FREQUENT:
        power -= 1
        held += sizes.get(power, 0)
    return 1 << power
