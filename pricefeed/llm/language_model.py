"""Quality by the perplexity of interpolated, modified Kneser-Ney models.

A model of words, trained on all trusted documents, grows with their text; its
n-grams are joined with those of each document.  Words that it does not know
are spelled by a model of characters, trained on the same documents.  Characters
fall into 64 classes, so that one has a fixed number of entries and is read
where the documents lie.  A document is kept unless its perplexity is above a
quantile of the trusted ones in its own language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.repeats import repeat_filter
from pricefeed.llm.storage import Scratch, join_small, stored
from pricefeed.llm.word_model import all_names, discounts, frequent_from, learn, named, trigrams
from pricefeed.llm.words import Texts, slices
from pricefeed.session import ship_package

ORDER = 4
BITS = 6  # of a character's class
# Documents are kept up to this quantile of trusted perplexities, and a margin beyond.
QUANTILE, MARGIN = 0.99, 1.1
# Characters of the trusted average that each document's own are mixed with, so that short ones vary less.
PRIOR_CHARACTERS = 100

# Letters a-z, A-Z by eights, digits, white space, common marks, and the bytes of other scripts.
CLASS = np.zeros(256, np.int64)
CLASS[97:123] = np.arange(1, 27)
CLASS[65:91] = 27 + np.arange(26) // 8
CLASS[48:58] = 31
CLASS[[32, 9, 10, 11, 12, 13]] = [32, 32, 33, 32, 32, 33]
CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = [34, 35, 36, 36, 37, 37, 38, 38, 39, 39, 40]
CLASS[128:256] = 41 + np.arange(128) % 23


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each character with those before it as one number, and each text's first one (with the total at the end).

    Before a text's first character stands class 0.
    """
    classes = CLASS[texts.bytes]
    grams = classes.copy()
    place = np.arange(len(classes)) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets))
    for back in range(1, ORDER):
        before = np.zeros_like(classes)
        before[back:] = classes[:-back]
        before[place < back] = 0
        grams |= before << (BITS * back)
    return grams, texts.offsets


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 16 << 20):
            grams, n = np.unique(_grams(Texts(part.column("text")))[0], return_counts=True)
            yield pa.record_batch({"gram": grams, "n": n})


def _suffix(gram: str, order: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << BITS * order) - 1))


def probabilities(counts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """For each order from 1: ``gram`` and ``p`` of the n-grams seen, ``context`` and ``spare`` for all others.

    ``counts`` has ``gram`` and ``n`` of the highest order.  Lower orders count
    in how many ways an n-gram is continued to the left.  An unseen n-gram has
    its context's spare weight times the probability one order below.
    """
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):
        lower = orders[0].groupBy(_suffix("gram", order).alias("gram")).agg(F.count("*").alias("n"))
        orders.insert(0, stored(lower, "continuations"))
    found: list[tuple[DataFrame, DataFrame]] = []
    for order, table in enumerate(orders, 1):
        once, twice, more = discounts(table)
        off = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        table = table.withColumns({"context": F.shiftright("gram", BITS), "off": off})
        contexts = stored(
            table.groupBy("context").agg(F.sum("n").alias("total"), F.sum("off").alias("off")).select("context", "total", (F.col("off") / F.col("total")).alias("spare")),
            "contexts",
        )
        below = found[-1][0].withColumnRenamed("gram", "shorter").withColumnRenamed("p", "p_below") if found else None
        joined = table.join(contexts, "context").withColumn("shorter", _suffix("gram", order - 1))
        joined = joined.join(below, "shorter") if found else joined.withColumn("p_below", F.lit(1 / (1 << BITS)))
        p = (F.col("n") - F.col("off")) / F.col("total") + F.col("spare") * F.col("p_below")
        found.append((stored(joined.select("gram", p.alias("p")), "probabilities"), contexts.select("context", "spare")))
    return found


def information_table(counts: DataFrame) -> np.ndarray:
    """The negative logarithm of every n-gram's probability, by its number: 2 ** 24 entries."""
    table = np.full(1, 1 / (1 << BITS))
    for order, (seen, contexts) in enumerate(probabilities(counts), 1):
        spare = np.ones(1 << BITS * (order - 1))
        for batch in contexts.toArrow().to_batches():
            spare[batch.column("context").to_numpy()] = batch.column("spare").to_numpy()
        shorter = table if order > 1 else np.full(1 << BITS, table[0])
        table = np.repeat(spare, 1 << BITS) * np.tile(shorter, len(spare) * (1 << BITS) // len(shorter))
        for batch in seen.toArrow().to_batches():
            table[batch.column("gram").to_numpy()] = batch.column("p").to_numpy()
    return -np.log(table).astype(np.float32)


def _informed(letters, known, frequent, unseen: float, start: float):
    """Each text's information from spelling and frequent n-grams, and its other n-grams that the word model may know.

    A trusted text learns nothing from n-grams that only itself has, so it is judged as if the model had not read it.
    """

    def inform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_known, seen, values = frequent.value
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = Texts(part.column("text"))
                grams, at = _grams(texts)
                sums = np.append(0.0, np.cumsum(letters.value[grams], dtype=np.float64))
                found = trigrams(texts)
                spelled = np.zeros(len(found.text))
                spelled[found.is_word] = sums[found.ends] - sums[found.starts] + unseen
                n_words = np.bincount(found.text[found.is_word], minlength=len(texts))
                information = np.diff(sums[at]) + n_words * unseen + (n_words > 0) * start

                trusted = part.column("trusted").to_numpy(zero_copy_only=False)
                asked = []
                for i in range(3):
                    name = named(found.words[i:])
                    maybe = np.where(trusted[found.text], known.value.at_least(1, name), known.value.at_least(0, name))
                    asked.append((found.text[maybe], name[maybe], spelled[maybe] if i == 2 else np.zeros(maybe.sum())))
                text, name, spelled = map(np.concatenate, zip(*asked))
                order = np.lexsort((name, text))
                text, name, spelled = text[order], name[order], spelled[order]
                firsts = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))) if len(name) else np.zeros(0, np.int64)
                times = np.diff(np.append(firsts, len(name)))
                spelled = np.add.reduceat(spelled, firsts) if len(firsts) else spelled
                text, name = text[firsts], name[firsts]

                place = np.minimum(np.searchsorted(grams_known, name), max(len(grams_known) - 1, 0))
                held = grams_known[place] == name if len(grams_known) else np.zeros(len(name), bool)
                counts = np.flatnonzero(held)
                counts = counts[~trusted[text[counts]] | (seen[place[counts]] > times[counts])]
                change = times[counts] * values[place[counts]] - spelled[counts]
                information += np.bincount(text[counts], change, minlength=len(texts))
                rest = ~held
                offsets = np.searchsorted(text[rest], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch({
                    **{c: part.column(c) for c in ("key", "language", "trusted")}, "characters": np.diff(at), "information": information,
                    "gram": pa.ListArray.from_arrays(offsets, name[rest].view(np.int64)),
                    "times": pa.ListArray.from_arrays(offsets, times[rest].astype(np.int32)),
                    "spelled": pa.ListArray.from_arrays(offsets, spelled[rest].astype(np.float32)),
                })

    return inform


def _measured(docs: DataFrame) -> DataFrame:
    """``key``, ``language``, ``trusted``, ``characters`` and ``information`` of every row."""
    context = docs.sparkSession.sparkContext
    texts = docs.where("trusted").select("text")
    counts = stored(texts.mapInArrow(_counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    letters = context.broadcast(information_table(counts))
    scratch = Scratch(docs.sparkSession)
    model = learn(texts, scratch)
    least = frequent_from(model.values)
    table = model.values.where(F.col("seen") >= least).toArrow()  # FREQUENT rows at most
    grams, seen, values = (table[c].to_numpy() for c in ("gram", "seen", "value"))
    order = np.argsort(grams.view(np.uint64))
    frequent = context.broadcast((grams.view(np.uint64)[order], seen[order], values[order]))
    known = repeat_filter(texts, "text", all_names, (1, 2))
    columns = (
        f"key {dict(docs.dtypes)['key']}, language string, trusted boolean, characters long, information double, "
        "gram array<long>, times array<int>, spelled array<float>"
    )
    informed = docs.mapInArrow(_informed(letters, known, frequent, model.unseen, model.start), columns)
    informed = scratch.stored(informed.withColumn("row", F.monotonically_increasing_id()), "information")
    asked = informed.select("row", "trusted", F.inline(F.arrays_zip("gram", "times", "spelled")))
    answered = asked.join(model.values.where(F.col("seen") < least), "gram").where("not trusted or seen > times")
    change = scratch.stored(answered.groupBy("row").agg(F.sum(F.col("times") * F.col("value") - F.col("spelled")).alias("change")), "rare-words")
    measured = stored(
        join_small(informed.drop("gram", "times", "spelled"), change, "row", "left").select(
            "key", "language", "trusted", "characters", (F.col("information") + F.coalesce("change", F.lit(0.0))).alias("information")
        ),
        "document-information",
    )
    scratch.remove()
    return measured


def classify(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", quantile: float = QUANTILE
) -> DataFrame:
    """One row per document: its key, ``perplexity`` per character, its language's ``threshold`` and ``kept``.

    ``trusted`` has the keys of the documents that the model learns from.  A
    language without trusted documents has no threshold, and its documents are
    kept.  Null and empty texts have the
    trusted ones' average perplexity.  Null languages are
    one language.  Without trusted text all documents are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    named = docs.select(F.col(f"`{key}`").alias("key"), F.col(text).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit("")).alias("language"))
    trusted = stored(trusted.select(F.col(key).alias("key")).where("key is not null").distinct().withColumn("trusted", F.lit(True)), "trusted")
    flagged = join_small(named, trusted, "key", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    measured = _measured(flagged)
    known = measured.where("trusted")
    mean = known.agg(F.sum("information") / F.greatest(F.sum("characters"), F.lit(1))).first()[0] or 0.0
    smooth = (F.col("information") + mean * PRIOR_CHARACTERS) / (F.col("characters") + PRIOR_CHARACTERS)
    measured, known = (df.withColumn("perplexity", F.exp(smooth)) for df in (measured, known))
    thresholds = known.groupBy("language").agg(
        (F.percentile_approx("perplexity", quantile, 10_000) * MARGIN).alias("threshold")
    )
    return join_small(measured, stored(thresholds, "thresholds"), "language", "left").select(
        F.col("key").alias(key), "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept")
    )
