"""Documents rearranged so that a model learns to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefeed.llm.storage import set_aside, without
from pricefeed.llm.token_tables import lists
from pricefeed.llm.words import slices
from pricefeed.session import ship_package

# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
RESULT = ["n", "form", "prefix_chars", "middle_chars", "output"]


def draws(key: Column, seed: int) -> Column:
    """Four numbers below 2^32 that depend on seed and key alone: the first 8-digit groups of a hex sha256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def joined(*parts: pa.Array | str) -> pa.Array:
    """The strings put together row by row."""
    wide = [pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts]
    return pc.binary_join_element_wise(*wide, pa.scalar("", pa.large_string()))


def lines_by_role(texts: pa.Array, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """How many lines each text has, and its prefix, middle and suffix.

    ``low`` and ``high`` are two draws; each taken modulo the lines plus one
    is the number of lines before a cut.
    """
    pieces = pc.split_pattern(texts, "\n")
    parents, values = pc.list_parent_indices(pieces).to_numpy(), pc.list_flatten(pieces)
    offsets = np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy())).astype(np.int64)
    ordinal = np.arange(len(values)) - offsets[parents]
    last = ordinal == np.diff(offsets)[parents] - 1
    # The piece after the last line break is a line only if it holds something.
    is_line = ~(last & pc.equal(values, "").to_numpy(zero_copy_only=False))
    units = pc.if_else(pa.array(last), values, joined(values, "\n"))
    n = np.bincount(parents[is_line], minlength=len(texts))
    cuts = np.sort([low % (n + 1), high % (n + 1)], axis=0)
    role = (ordinal >= cuts[0][parents]).astype(int) + (ordinal >= cuts[1][parents])
    parts = []
    for r in range(3):
        chosen = is_line & (role == r)
        counts = np.bincount(parents[chosen], minlength=len(texts))
        units_of_role = lists(np.append(0, np.cumsum(counts)), units.filter(pa.array(chosen)))
        parts.append(pc.binary_join(units_of_role, pa.scalar("", pa.large_string())))
    return n, parts


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """The documents with their number of lines ``n``, a ``form`` and the ``output`` text.

    A text is cut at two places between its lines, drawn from ``seed`` and key,
    into prefix, middle and suffix; any of them may be empty.  Form ``psm`` is
    mark and prefix, mark and suffix, mark and middle; ``spm`` begins with the
    suffix.  ``suffix_first_percent`` of the rearranged texts are ``spm``.
    ``plain`` texts stay as they are: those beyond ``percent``, empty and null
    ones (output is empty), and those that hold a mark.  ``prefix_chars`` and
    ``middle_chars`` count code points, null if plain.

    Each batch is a pipeline of Arrow functions over all its lines.  Rows with
    equal keys are drawn alike; a null key counts as empty text.
    """
    if any(not m or m.count(m[0]) > 1 or any(m[0] in other[1:] for other in marks) for m in marks) or len(set(marks)) < 3:
        raise ValueError("marks must differ, and their first characters must occur nowhere else in them")
    ship_package(docs.sparkSession)
    docs, as_given = set_aside(without(docs, *RESULT), key, text)
    drawn = docs.withColumn("_draws", draws(F.col(f"`{key}`"), seed))
    for_prefix, for_suffix, for_middle = marks

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text).cast(pa.large_string()).fill_null("")
                draw = pc.list_flatten(part.column("_draws")).to_numpy().reshape(-1, 4).T
                n, (prefix, middle, suffix) = lines_by_role(texts, draw[0], draw[1])
                marked = np.any([pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in marks], axis=0)
                plain = pa.array((n == 0) | marked | (draw[2] % 100 >= percent))
                suffix_first = pa.array(draw[3] % 100 < suffix_first_percent)
                psm = joined(for_prefix, prefix, for_suffix, suffix, for_middle, middle)
                spm = joined(for_suffix, suffix, for_prefix, prefix, for_middle, middle)
                no_count = pa.scalar(None, pa.int64())
                made = [
                    pa.array(n, pa.int64()),
                    pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
                    pc.if_else(plain, no_count, pc.utf8_length(prefix).cast(pa.int64())),
                    pc.if_else(plain, no_count, pc.utf8_length(middle).cast(pa.int64())),
                    pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)).cast(pa.string()),
                ]
                carried = part.drop_columns(["_draws"])
                yield pa.RecordBatch.from_arrays([*carried.columns, *made], [*carried.schema.names, *RESULT])

    schema = T.StructType([*docs.schema]).add("n", "long").add("form", "string")
    schema = schema.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    return drawn.mapInArrow(rearrange, schema).select(*as_given, *RESULT)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    for_prefix, for_suffix, for_middle = map(F.lit, marks)

    def between(left: Column, right: Column | None) -> Column:
        after = F.split_part(output, left, F.lit(2))
        return after if right is None else F.split_part(after, right, F.lit(1))

    middle = between(for_middle, None)
    psm = F.concat(between(for_prefix, for_suffix), middle, between(for_suffix, for_middle))
    spm = F.concat(between(for_prefix, for_middle), middle, between(for_suffix, for_prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
