"""Quality rules: figures of each text, and lines that many documents of a host share.

Lines are compared in lower case with single spaces.  A line found in many
different texts of one host is boilerplate and doesn't count towards its
documents; a document of which little is left is rejected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.storage import join_small, stored, without
from pricefeed.llm.words import IS_SPACE, Texts, mixed, slices, window_sums
from pricefeed.session import ship_package

# A line is boilerplate in more than this many different texts of a host.
LINE_TEXTS = 20
# A document is depleted if less than this part of its words is left.
LEAST_LEFT = 0.3
LEAST_WORDS = 50
REPEAT_WINDOW = 3

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = (*FIGURES, "base_failed", "kept", "boilerplate_words", "boilerplate_lines")

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


def line_hash(line: bytes) -> int:
    """Equal for lines that differ only in ASCII case and white space."""
    return int.from_bytes(hashlib.blake2b(b" ".join(line.lower().split()), digest_size=8).digest(), "little", signed=True)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text the words in windows that occur twice or more in it."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = window_sums(words, REPEAT_WINDOW)
    n = len(windows)
    inside = np.flatnonzero(row[:n] == row[REPEAT_WINDOW - 1 : REPEAT_WINDOW - 1 + n])
    own = mixed(windows[inside] ^ mixed(row[inside].astype(np.uint64)))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order] = np.append(False, same) | np.append(same, False)
    covered = np.zeros(len(words), bool)
    for i in range(REPEAT_WINDOW):
        covered[inside[twice] + i] = True
    return _per_text(covered, first)


def _figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = Texts(part.column("text"))
            words, _, _, first = texts.words()
            letters = ~IS_SPACE[texts.bytes] & ((texts.bytes & 0xC0) != 0x80)  # one byte of each code point
            duplicates, lines, fingerprints = [], [], []
            for value in part.column("text").cast(pa.binary()):
                value = value.as_py() or b""
                full = [x for x in value.split(b"\n") if x.strip()]
                duplicates.append(len(full) - len(set(full)))
                counted: dict[int, int] = {}
                for line in full:
                    h = line_hash(line)
                    counted[h] = counted.get(h, 0) + len(line.split())
                lines.append([{"line": h, "words": n} for h, n in counted.items()])
                fingerprints.append(line_hash(value))
            yield pa.record_batch({
                "key": part.column("key"),
                "host": part.column("host"),
                "n_words": np.diff(first),
                "word_chars": _per_text(letters, texts.offsets),
                "n_symbols": _per_text(IS_SYMBOL[texts.bytes], texts.offsets),
                "n_dup_lines": pa.array(duplicates, pa.int64()),
                "n_repeat_words": _repeated_words(words, first),
                "fingerprint": pa.array(fingerprints, pa.int64()),
                "lines": pa.array(lines, pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))),
            })


def text_figures(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Per document its figures, a fingerprint of its text, and its distinct lines with their words."""
    ship_package(docs.sparkSession)
    named = docs.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).alias("text")
    )
    kind = dict(named.dtypes)["key"]
    longs = ", ".join(f"{c} long" for c in FIGURES)
    return named.mapInArrow(_figures, f"key {kind}, host string, {longs}, fingerprint long, lines array<struct<line long, words long>>")


def judge(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    line_texts: int = LINE_TEXTS,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """One row per document: its key, figures and whether it is ``kept``.

    ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier one;
    ``n_repeat_words``: words in three-word windows found twice or more.
    ``base_failed``: under 50 words, or over half of them in such windows.
    ``boilerplate_words`` and ``boilerplate_lines`` (hashes) are of lines found in more than
    ``line_texts`` different texts of the host; copies of one text count once.
    A document is kept unless it failed or has under ``least_left`` of its words left.

    Null texts have no words; null hosts form one host.  Keys are unique:
    rows that repeat a key share their boilerplate.  A null key has none.
    """
    figures = stored(text_figures(docs, key, text, host), "text-figures")
    lines = figures.select("key", "host", "fingerprint", F.inline("lines"))
    common = stored(
        lines.groupBy("host", "line").agg(F.countDistinct("fingerprint").alias("texts")).where(F.col("texts") > line_texts).drop("texts"),
        "common-lines",
    )
    boilerplate = stored(
        join_small(lines, common, ["host", "line"], "inner")
        .groupBy("key")
        .agg(F.sum("words").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate_lines")),
        "boilerplate",
    )
    left = F.col("n_words") - F.col("boilerplate_words")
    return (
        join_small(figures.drop("lines", "fingerprint", "host"), boilerplate, "key", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words")))
        .select(F.col("key").alias(key), *RESULT)
    )


def _cleaned(text: str):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, gone in zip(batch.column(text).cast(pa.binary()), batch.column("boilerplate_lines")):
                gone, value = set(gone.as_py() or []), value.as_py()
                texts.append(b"\n".join(x for x in value.split(b"\n") if line_hash(x) not in gone) if gone and value else value)
            columns = {c: batch.column(c) for c in batch.schema.names if c != "boilerplate_lines"}
            yield pa.record_batch(columns | {text: pa.array(texts, pa.binary()).cast(pa.string())})

    return clean


def clean(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that :func:`judge` keeps, without their boilerplate lines.

    Keys are unique; rows with a null key can't be told apart and are left out.
    """
    docs = without(docs, "boilerplate_lines")
    judged = judge(docs, key, text, **options).where("kept").select(key, "boilerplate_lines")
    return docs.join(judged, key).select(*[f"`{c}`" for c in docs.columns], "boilerplate_lines").mapInArrow(_cleaned(text), docs.schema)
