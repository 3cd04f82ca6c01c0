"""Texts encoded to the ids of a sentencepiece model, and back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricefeed.llm.storage import set_aside, without
from pricefeed.llm.token_tables import TABLE_BYTES, PieceVocabulary, led_by_space
from pricefeed.llm.token_tables import encode as encode_texts
from pricefeed.llm.words import slices
from pricefeed.session import ship_package


def read_model(path: str) -> bytes:
    """A vocabulary file's bytes, which Spark then sends to the executors; such files have a few MB at most."""
    with open(path, "rb") as f:
        return f.read()


def with_column(part: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, name])


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """The documents with ``token_ids``, just as the library encodes each whole text, without begin and end ids.

    Pieces of the model (a file) must not cross from one word into the next
    word's white space mark.  Then the distinct marked words of some 3 MB of
    texts form a table, the library segments each of them once, and the ids
    are joined back by position.  No text leaves its task.

    A null or empty text has no ids.  Rows that repeat are encoded alike.
    """
    ship_package(docs.sparkSession)
    docs, as_given = set_aside(without(docs, "token_ids"), text)
    model_bytes = read_model(model)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model_bytes)
        for batch in batches:
            for part in slices(batch, text, TABLE_BYTES):
                ids = encode_texts(vocabulary, vocabulary.marked(led_by_space(part.column(text))))
                yield with_column(part, "token_ids", ids.cast(pa.list_(pa.int32())))

    schema = T.StructType([*docs.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(segment, schema).select(*as_given, "token_ids")


def decode(encoded: DataFrame, model: str, ids: str = "token_ids") -> DataFrame:
    """The rows with ``decoded_text``, what the library makes of each list of ids; null makes an empty text.

    The space that encoding puts in front is taken away again.
    """
    ship_package(encoded.sparkSession)
    encoded, as_given = set_aside(without(encoded, "decoded_text"), ids)
    model_bytes = read_model(model)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = PieceVocabulary(model_bytes).processor
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [processor.decode(x or []) for x in part.column(ids).to_pylist()]
                yield with_column(part, "decoded_text", pa.array(texts, pa.string()))

    schema = T.StructType([*encoded.schema, T.StructField("decoded_text", T.StringType())])
    return encoded.mapInArrow(join, schema).select(*as_given, "decoded_text")
