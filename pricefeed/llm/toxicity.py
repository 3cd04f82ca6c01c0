"""Toxicity by gradient-boosted trees over dense features of a text.

A lexicon of words and word stems that mark toxic texts is learned from
labelled documents.  Features are the lexicon's densities, how near its words
are to the second person, and rates of capitals, punctuation and obfuscated
words.  The trees' output is calibrated by isotonic regression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.storage import join_small, stored
from pricefeed.llm.words import IS_SPACE, Texts, slices
from pricefeed.session import ship_package

# Labelled rows that the lexicon and the trees are fitted on by default, at most: those with the least hashes.
LEXICON_ROWS, TREE_ROWS = 8_000, 40_000
# A lexicon entry's count among toxic texts must be this unlikely by chance (natural logarithm).
LEXICON_EVIDENCE = 12.0
STEMS = (4, 6)
NEAR = 5
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "ti tú tus usted ustedes vosotros"
).split()

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
IS_CAPITAL = np.zeros(256, bool)
IS_CAPITAL[65:91] = True
IS_MARK = ~IS_LETTER & ~IS_SPACE

FEATURES = (
    "word_density", "stem_density", "any_stem", "hits", "near_second_person", "second_person", "capitals", "exclamations", "marks",
    "obfuscated", "log_words",
)


def _entries(texts: Texts) -> list[np.ndarray]:
    """Hashes of all words whole, then cut to each length of stem."""
    return [texts.words(True, ~IS_LETTER, stem)[0] for stem in (None, *STEMS)]


def _distinct_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = Texts(part.column("text"))
            first = texts.words(True, ~IS_LETTER)[3]
            entries, toxic = _entries(texts), part.column("toxic").to_pylist()
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                own = np.unique(np.concatenate([e[a:b] for e in entries]))
                yield pa.record_batch({"entry": own.view(np.int64), "toxic": pa.array([toxic[i]] * len(own), pa.int32())})


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of words and stems that mark toxic texts, from ``text`` and ``toxic`` (0 or 1).

    Every entry with enough evidence counts; their number is bounded by the words of the labelled rows given.
    """
    rows, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == rows:
        return np.zeros(0, np.uint64)
    both = F.col("toxic") + F.col("clean")
    counts = (
        labelled.select("text", "toxic")
        .mapInArrow(_distinct_entries, "entry long, toxic int")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where(F.col("toxic") >= 0.8 * both)
        .withColumn("evidence", F.col("toxic") * (F.log(F.col("toxic") / both) + math.log(rows / toxic)))
        .where(F.col("evidence") >= LEXICON_EVIDENCE)
    )
    return np.sort(counts.select("entry").toArrow()["entry"].to_numpy().view(np.uint64))


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at])


def _measured(lexicon: np.ndarray):
    second = np.sort(Texts(pa.array([" ".join(SECOND_PERSON)])).words(True)[0])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                _, start, end, first = texts.words(True, ~IS_LETTER)
                whole, *stems = _entries(texts)
                hit, stem = np.isin(whole, lexicon), np.any([np.isin(s, lexicon) for s in stems], axis=0)
                address = np.isin(whole, second)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                near = np.zeros(len(whole), bool)
                for i in range(1, NEAR + 1):
                    near[i:] |= address[:-i] & (row[i:] == row[:-i])
                    near[:-i] |= address[i:] & (row[i:] == row[:-i])
                # Two words with one mark and no space between them, such as a word with a letter struck out.
                joined = np.append((start[1:] == end[:-1] + 1) & IS_MARK[texts.bytes[end[:-1]]], False) if len(whole) else hit
                words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(texts.offsets), 1)
                any_hit = _sums(hit | stem, first)
                values = (
                    _sums(hit, first) / words, _sums(stem, first) / words, np.minimum(_sums(stem, first), 3), np.minimum(any_hit, 10),
                    _sums((hit | stem) & near, first) / np.maximum(any_hit, 1), _sums(address, first) / words,
                    _sums(IS_CAPITAL[texts.bytes], texts.offsets) / size, _sums(texts.bytes == 33, texts.offsets) / size,
                    _sums(IS_MARK[texts.bytes], texts.offsets) / size, _sums(joined, first) / words, np.log1p(np.diff(first)),
                )
                yield pa.record_batch({"key": part.column("key")} | {f: np.asarray(v, np.float64) for f, v in zip(FEATURES, values)})

    return measure


def held_out(key: Column) -> Column:
    """A fifth of all keys, whose labels are never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    lexicon_rows: int = LEXICON_ROWS,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """One row per document: its key, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    ``labels`` has the key and a label of 0 or 1; null labels are left out, as
    are those of :func:`held_out` keys.  The score depends on the text alone.
    Null and empty texts are scored as texts without words.  Without labels of
    both kinds every score is the share of label 1 (0 without any).

    The trees are fitted on ``tree_rows`` labelled documents at most, the
    lexicon on ``lexicon_rows`` of these; all documents are scored.
    """
    ship_package(docs.sparkSession)
    named = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = F.xxhash64("key")
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
    known = known.where("key is not null and toxic in (0, 1)").where(~held_out(F.col("key"))).dropDuplicates(["key"])
    known = stored(known.orderBy(order, "key").limit(tree_rows), "toxicity-labels")
    first = known.orderBy(order, "key").limit(lexicon_rows)
    lexicon = learn_lexicon(stored(named.join(F.broadcast(first), "key"), "lexicon-texts"))

    kind = dict(named.dtypes)["key"]
    columns = ", ".join(f"{f} double" for f in FEATURES)
    features = stored(named.mapInArrow(_measured(lexicon), f"key {kind}, {columns}"), "toxicity-features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learned = stored(join_small(features, known, "key", "inner"), "toxicity-rows")
    rows, toxic = learned.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    result = [F.col("key").alias(key), F.coalesce(held_out(F.col("key")), F.lit(False)).alias("held_out")]
    if not 0 < toxic < rows:
        return features.select(*result, F.lit(toxic / rows if rows else 0.0).alias("score"), F.lit(int(bool(toxic))).alias("predicted"))
    # One row in four calibrates; the others grow the trees.
    calibrates = F.pmod(F.xxhash64("key", F.lit("calibrate")), F.lit(4)) == 0
    trees = GBTClassifier(labelCol="toxic", maxIter=10, maxDepth=3, seed=7, stepSize=0.3)
    spare = learned.where(calibrates)
    fitted = trees.fit(vectors.transform(learned.where(~calibrates) if spare.agg(F.countDistinct("toxic")).first()[0] == 2 else learned))
    raw = vector_to_array("probability")[1]
    judged = fitted.transform(vectors.transform(spare if spare.limit(1).count() else learned)).select(raw.alias("raw"), F.col("toxic").cast("double").alias("label"))
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="level").fit(judged)
    scored = calibrated.transform(fitted.transform(vectors.transform(features)).withColumn("raw", raw))
    # Isotonic levels are steps; a small part of the raw output keeps the order within one.
    score = F.least(F.greatest(0.95 * F.col("level") + 0.05 * F.col("raw"), F.lit(0.0)), F.lit(1.0))
    return scored.select(*result, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
