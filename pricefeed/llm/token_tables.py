"""Token ids of many texts at once, from a table of their distinct chunks.

A chunk is a run of spaces with all that follows up to the next space.  For
the tokenizers here no token spans two chunks, so a text's ids are those of
its chunks in turn, and each distinct chunk of a slice of texts is segmented
only once.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that share a table of chunks; takes about 20 times as much working memory.
TABLE_BYTES = 3 << 20
# Bytes of distinct chunks that a library gets as one text.
BLOCK_BYTES = 4096
# White space outside ASCII; a split pattern may join it with the spaces after it.
WIDE_SPACES = "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
ENDS_WIDE_SPACE = np.zeros(1 << 16, bool)
ENDS_WIDE_SPACE[[int.from_bytes(c.encode()[-2:]) for c in WIDE_SPACES]] = True


def lists(offsets: np.ndarray, values: pa.Array) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)


def strings(offsets: np.ndarray, data: pa.Buffer | None, kind: pa.DataType = pa.large_string()) -> pa.Array:
    """Strings that lie in ``data`` from each offset up to the next."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), data or pa.py_buffer(b"")])


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large string column without nulls, and where each text starts, the end included."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8)[: offsets[-1]] if data else np.zeros(0, np.uint8), offsets


class PieceVocabulary:
    """A sentencepiece model whose pieces hold white space marks only in front, as most models' do."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces) or self.processor.normalize("  ﬁ ") != "▁▁▁ﬁ▁":
            raise ValueError("this model joins words or changes texts, so its texts can't be cut into words")
        byte = self.processor.is_byte
        if sum(map(byte, range(len(pieces)))) < 256:
            raise ValueError("this model can't write every text")
        self.token_bytes = [bytes([int(p[3:5], 16)]) if byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.token_lengths = np.array([*map(len, self.token_bytes)], np.int64)

    def marked(self, texts: pa.Array) -> pa.Array:
        """The texts as the model sees them, with a space for each mark of white space."""
        return pc.replace_substring(texts, "▁", " ")

    def segment(self, text: str) -> np.ndarray:
        """The ids of a marked text that begins with a space, which the model adds itself."""
        return self.processor.encode_as_numpy(text[1:])


class ByteVocabulary:
    """A byte-level BPE of the tokenizers library."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.encode_special_tokens = True
        # Each byte is written as one character: printable ones as themselves, the rest from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        if set(value) != set(pre_tokenizers.ByteLevel.alphabet()):
            raise ValueError("unknown byte alphabet")
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.token_bytes = [bytes(value[c] for c in t) if all(c in value for c in t) else t.encode() for t in tokens]
        self.token_lengths = np.array([*map(len, self.token_bytes)], np.int64)

    def marked(self, texts: pa.Array) -> pa.Array:
        return texts

    def segment(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)


def ends_in_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether white space, or a control character, stands before each place in the bytes."""
    last, before = data[np.maximum(ends, 1) - 1], data[np.maximum(ends, 2) - 2]
    return (last <= 32) | ENDS_WIDE_SPACE[before.astype(int) << 8 | last]


def cut_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All chunks in order, and the number of each text's first chunk, with their total at the end."""
    data, offsets = bytes_and_offsets(texts)
    at = np.flatnonzero(data == 32)
    starts = np.zeros(len(data) + 1, bool)
    starts[at[~ends_in_space(data, at)]] = True  # after other white space, a space may belong to it
    starts[offsets] = True
    at = np.flatnonzero(starts[:-1])
    return strings(np.append(at, len(data)), texts.buffers()[2]), np.searchsorted(at, offsets)


def segmented(vocabulary: PieceVocabulary | ByteVocabulary, chunks: pa.Array) -> pa.LargeListArray:
    """The ids of each chunk.

    The library gets many chunks as one text; one that ends in white space,
    which could join the next chunk's, ends such a text.
    """
    data, offsets = bytes_and_offsets(chunks)
    cut = np.append(True, np.diff(offsets // BLOCK_BYTES) > 0)
    cut[1:] |= ends_in_space(data, offsets[1:]) if len(data) else False
    cut[-1] = True
    blocks = strings(offsets[cut], chunks.buffers()[2]).to_pylist()
    ids = np.concatenate([np.zeros(0, np.int32), *[vocabulary.segment(b) for b in blocks if b]])
    ends = np.append(0, np.cumsum(vocabulary.token_lengths[ids]))
    first = np.searchsorted(ends, offsets)
    if not np.array_equal(ends[np.minimum(first, len(ids))], offsets):
        raise ValueError("a token spans two words")
    return lists(first, pa.array(ids, pa.int32()))


def encode(vocabulary: PieceVocabulary | ByteVocabulary, texts: pa.Array) -> pa.LargeListArray:
    """The ids of each text, as :func:`led_by_space` and the vocabulary's ``marked`` leave it."""
    chunks, first = cut_into_chunks(texts)
    coded = chunks.dictionary_encode()
    found = segmented(vocabulary, coded.dictionary).take(coded.indices)
    ends = np.append(0, np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False))).astype(np.int64)
    return lists(ends[first], pc.list_flatten(found))


def led_by_space(texts: pa.Array) -> pa.Array:
    """The texts with a space in front, as large strings; null and empty ones are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
