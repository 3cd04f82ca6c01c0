"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash.  A source's share of the mix is the set of
its documents whose hash lies below a threshold.  Thresholds come from
histograms: words are summed by source and hash bucket, the bucket in which
the running sum crosses the budget is found, and only that bucket is split
further, until it holds one hash.  Documents are filtered, never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.llm.storage import join_small, set_aside, stored, without

# Each refinement splits a bucket in 2 ** STEP_BITS; the hash has HASH_BITS.
STEP_BITS, HASH_BITS = 12, 60

RESULT = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Number of words, that is runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Sources in code-point order, null last, have the given weights in turn and
    share ``share`` times all words.  No target exceeds ``max_repeats`` times its
    source; what is over goes to the others by weight until none is above.

    Sources filled to their limit are those with the least words per weight,
    so one running sum in that order finds the level at which the rest meet.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    met = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    first_met = F.first(met, ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        sizes.withColumns({"weight": weight, "limit": F.col("source_size") * float(max_repeats)})
        .withColumn("level", level)
        .withColumn("met", first_met)
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("met") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def _bucket(step: int) -> Column:
    """The hash cut to its first ``step`` refinements."""
    return F.shiftrightunsigned("hash", HASH_BITS - STEP_BITS * step)


def thresholds(records: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source_key`` and ``threshold``: hashes below it sum to the ``budget`` as nearly as whole documents allow.

    ``records`` has source_key, hash and size; ``budgets`` source_key and budget.
    """
    # below: words of all hashes before the open bucket; prefix: that bucket.
    open_buckets = budgets.select("source_key", "budget", F.lit(0).cast("long").alias("below"), F.lit(0).cast("long").alias("prefix"))
    for step in range(1, HASH_BITS // STEP_BITS + 1):
        inside = join_small(records.withColumn("prefix", _bucket(step - 1)), open_buckets, ["source_key", "prefix"], "inner")
        sums = inside.groupBy("source_key", "budget", "below", _bucket(step).alias("bucket")).agg(
            F.sum("size").alias("words"), (F.min("hash") < F.max("hash")).alias("several")
        )
        order = Window.partitionBy("source_key").orderBy("bucket")
        running = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0))
        found = (
            sums.withColumn("upto", F.col("below") + running)
            .where((F.col("upto") >= F.col("budget")) & (F.col("words") > 0))
            .groupBy("source_key")
            .agg(F.min_by(F.struct("budget", "upto", "words", "bucket", "several"), "bucket").alias("b"))
            .select(
                "source_key",
                "b.budget",
                (F.col("b.upto") - F.col("b.words")).alias("below"),
                F.col("b.bucket").alias("prefix"),
                "b.words",
                "b.several",
            )
        )
        open_buckets = stored(found, "mix-buckets")
        if not open_buckets.where("several").limit(1).count():
            break
    # The last open bucket holds one hash: it is taken if that comes nearer to the budget.
    nearer = F.col("budget") - F.col("below") > F.col("words") / 2
    width = HASH_BITS - STEP_BITS * step
    return open_buckets.select(
        "source_key", F.shiftleft(F.col("prefix") + nearer.cast("long"), width).alias("threshold")
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """Documents with the number of their words that the mix takes.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of the
    source, see :func:`source_targets`) and ``taken``: a multiple of ``size``.
    A source wanted more than once gives all its documents that often, and the
    rest by threshold.  Taken words differ from the target by at most half of
    one document (more only where rows repeat a key).  Re-runs agree.
    Null sources form one source; null and empty texts have size 0.
    """
    docs, as_given = set_aside(without(docs, *RESULT), key, text, source)
    named = _source_key(F.col(source))
    fixed = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - HASH_BITS)
    records = stored(
        docs.select(named.alias("source_key"), F.col(source).alias("source"), fixed.alias("hash"), word_count(F.col(text)).alias("size")),
        "mix-records",
    )
    sizes = records.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes.drop("source_key"), weights, share, max_repeats)
    targets = targets.withColumn("source_key", _source_key(F.col("source")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    targets = stored(
        targets.withColumn("whole", whole)
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source_key", "source_size", "target", "whole", "budget"),
        "mix-targets",
    )
    cuts = thresholds(records, targets.where("budget > 0").select("source_key", "budget"))
    plan = stored(targets.join(cuts, "source_key", "left").drop("budget"), "mix-plan")
    sized = docs.withColumns({"source_key": named, "hash": fixed, "size": word_count(F.col(text))})
    extra = (F.col("hash") < F.coalesce("threshold", F.lit(0))).cast("long")
    return (
        join_small(sized, plan, "source_key", "left")
        .withColumn("taken", F.col("size") * (F.col("whole") + extra))
        .select(*as_given, *RESULT)
    )


def take_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    docs, as_given = set_aside(docs, key, text, source)
    mixed = mix_sources(docs, key, text, source, **options).where("taken > 0")
    times = F.expr("sequence(1, cast(taken / size as int))")
    return mixed.withColumn("taken", F.explode(times)).select(*as_given)
