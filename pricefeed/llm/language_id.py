"""Language identification by Bayesian fusion of evidence.

The text gives a likelihood for each language from its byte trigrams.  The
declared language (a column, or a page's markup) gives another, as far as
declarations agree with texts in this corpus.  The prior comes from the
address: what the languages of a host's other documents are, smoothed towards
those of its address suffix, and these towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.storage import join_small, set_aside, stored
from pricefeed.llm.words import IS_SPACE, Texts, slices
from pricefeed.session import ship_package

# About so many rows of each declared language are learned from, or all if it has fewer.
TRAINING_ROWS = 20_000
TABLE = 1 << 15  # trigrams share this many places
# Bytes of text handled at once, if no single text is longer; each takes about 50 bytes of working memory.
PART_BYTES = 1 << 20
# Trigrams overlap and depend on each other, so their evidence counts in part, and no more than MOST natural units.
WEIGHT, MOST = 0.2, 30.0
# Documents that a level's estimate counts as, against the level below.
SMOOTHING = 20.0
LEAST_CONFIDENCE = 0.5
# A language tag with further parts, such as en-US or zh_Hant_TW; the first one names the language.
LONG_TAG = r"^([a-z]{2,3})[-_][a-z0-9_-]*\z"

RESULT = ("language", "confidence", "accepted")

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[IS_SPACE] = 32
_LOWER[48:58] = 32  # digits and marks say little about a language
_LOWER[[i for i in range(33, 128) if not chr(i).isalnum()]] = 32


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The place of each trigram with a letter, and each text's first one (with the total at the end)."""
    b = _LOWER[texts.bytes]
    if len(b) < 3:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    code = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(17)
    inside = np.ones(len(code), bool)
    edges = texts.offsets[1:-1]
    for back in (1, 2):
        at = edges - back
        inside[at[(at >= 0) & (at < len(code))]] = False
    inside &= b[1:-1] != 32
    chosen = np.flatnonzero(inside)
    return code[chosen].astype(np.int64), np.searchsorted(chosen, texts.offsets)


def _counted(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                codes, first = _trigrams(Texts(part.column("text")))
                declared = np.array([number[name] for name in part.column("declared").to_pylist()], np.int64)
                places, n = np.unique(np.repeat(declared, np.diff(first)) * TABLE + codes, return_counts=True)
                yield pa.record_batch({"language": (places // TABLE).astype(np.int32), "place": (places % TABLE).astype(np.int32), "n": n})

    return count


def learn_trigrams(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    """Logarithm of each trigram's share by language, from ``text`` and ``declared``."""
    table = np.ones((len(languages), TABLE))
    counted = labelled.mapInArrow(_counted(languages), "language int, place int, n long")
    summed = counted.groupBy("language", "place").agg(F.sum("n").alias("n"))
    for batch in summed.toArrow().to_batches():  # TABLE rows a language at most
        table[batch.column("language"), batch.column("place")] += batch.column("n").to_numpy()
    return np.log(table / table.sum(1, keepdims=True))


def _shares(values: np.ndarray) -> np.ndarray:
    """Each row scaled to the sum 1."""
    return values / values.sum(1, keepdims=True)


def _scored(logs: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                codes, first = _trigrams(Texts(part.column("text")))
                codes = np.minimum(codes, TABLE - 1)
                sums = np.stack([np.diff(np.append(0.0, np.cumsum(table[codes]))[first]) for table in logs], 1)
                below = (sums - sums.max(1, keepdims=True)) * WEIGHT
                likelihood = _shares(np.exp(np.maximum(below, -MOST)))
                yield pa.record_batch({
                    **{c: part.column(c) for c in ("key", "declared", "host", "suffix")},
                    "trigrams": np.diff(first),
                    "likelihood": pa.array(list(likelihood), pa.list_(pa.float64())),
                })

    return score


def _sums(column: str, n: int) -> Column:
    return F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(n)])


def _decided(languages: list[str], corpus: np.ndarray):
    """The likeliest language of each row, by its text, its declaration and its address."""

    def filled(column: pa.Array) -> np.ndarray:
        table = np.zeros((len(column), len(languages)))
        table[column.is_valid().to_numpy(zero_copy_only=False)] = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(languages))
        return table

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                prior = _shares(filled(part.column("at_suffix")) + SMOOTHING * corpus)
                prior = _shares(filled(part.column("at_host")) + SMOOTHING * prior)
                # P(declaration | language) is in proportion to P(language | declaration) / P(language); no declaration says nothing.
                declaration = _shares(filled(part.column("as_declared")) + SMOOTHING * corpus) / corpus
                declaration[[name == "" for name in part.column("declared").to_pylist()]] = 1.0
                posterior = _shares(filled(part.column("likelihood")) * declaration * prior)
                confidence = posterior.max(1)
                yield pa.record_batch({
                    "key": part.column("key"),
                    "language": pa.array(languages, pa.string()).take(pa.array(posterior.argmax(1))),
                    "confidence": confidence,
                    "accepted": (part.column("trigrams").to_numpy() > 0) & (confidence >= LEAST_CONFIDENCE),
                })

    return decide


def identify(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    declared: str | None = "lang",
    host: str | None = "source",
    suffix: str | None = None,
) -> DataFrame:
    """One row per document: its key, ``language``, ``confidence`` and ``accepted``.

    ``declared``, ``host`` and ``suffix`` name columns, each of which may be
    missing or null.  Languages are all those declared in the corpus, however
    rare; of a longer tag the first part counts, so en-US is en.  Accepted are
    texts with letters whose language has a confidence of 0.5 or more; others
    keep their likeliest language.  Null and empty texts have no letters.
    If nothing is declared anywhere, all languages are null and none accepted.
    """
    ship_package(docs.sparkSession)

    def named(column: str | None) -> Column:
        return F.coalesce(F.lower(F.trim(F.col(column).cast("string"))), F.lit("")) if column else F.lit("")

    bare = docs.select(
        F.col(f"`{key}`").alias("key"),
        F.col(text).alias("text"),
        F.regexp_replace(named(declared), LONG_TAG, "$1").alias("declared"),
        named(host).alias("host"),
        named(suffix).alias("suffix"),
    )
    known = bare.where("declared != '' and text != ''")
    found = stored(known.groupBy("declared").agg(F.count("*").alias("rows")), "declared-languages")
    languages = sorted(r["declared"] for r in found.select("declared").collect())
    if not languages:
        return bare.select(F.col("key").alias(key), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    drawn = F.pmod(F.xxhash64("key", "text"), F.col("rows")) < TRAINING_ROWS
    logs = learn_trigrams(join_small(known, found, "declared", "inner").where(drawn).select("text", "declared"), languages)
    kind = dict(bare.dtypes)["key"]
    scored = stored(
        bare.mapInArrow(_scored(logs), f"key {kind}, declared string, host string, suffix string, trigrams long, likelihood array<double>"),
        "language-likelihoods",
    )

    # What the texts alone say, summed over the corpus, suffixes, hosts and declarations.
    n = len(languages)
    lettered = scored.where("trigrams > 0")
    whole = lettered.agg(_sums("likelihood", n)).first()[0]
    whole = np.array([x or 0.0 for x in whole]) + 1 / n
    by_host = stored(lettered.groupBy("suffix", "host").agg(_sums("likelihood", n).alias("at_host")), "language-hosts")
    by_suffix = stored(by_host.groupBy("suffix").agg(_sums("at_host", n).alias("at_suffix")), "language-suffixes")
    by_declared = stored(lettered.groupBy("declared").agg(_sums("likelihood", n).alias("as_declared")), "language-declarations")

    joined = join_small(scored, by_host, ["suffix", "host"], "left")
    joined = join_small(join_small(joined, by_suffix, "suffix", "left"), by_declared, "declared", "left")
    decided = joined.mapInArrow(_decided(languages, whole / whole.sum()), f"key {kind}, language string, confidence double, accepted boolean")
    return decided.select(F.col("key").alias(key), *RESULT)


def drop_unidentified(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents whose language :func:`identify` accepts, with the columns of ``docs``; those with a null key stay."""
    refused = stored(identify(docs, key, **options).where("not accepted").select(F.col(key).alias("refused")), "unidentified")
    docs, as_given = set_aside(docs, key)
    return join_small(docs.withColumn("refused", F.col(f"`{key}`")), refused, "refused", "left_anti").select(*as_given)
