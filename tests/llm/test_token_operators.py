"""Token operators against plain per-text versions, on texts made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricefeed.llm import sentence_pieces, token_alignment, token_tables
from pricefeed.llm.fill_in_middle import fill_in_middle, restored
from pricefeed.llm.words import slices

BYTE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, n string, token_ids int"
PARTS = [" ", "  ", "\n", "\t", "word", "Ünï", "中文", "😀", "it's", "1234", "!?", "<s>", "<|endoftext|>", " ", "　", "\x00", "�", "a"]


def texts():
    rng = random.Random(5)
    made = [None, "", " ", "\n", "\n\n", "a", "a\n", "\nb", "no <P> here", "a<S>", "<M>\n\n", "under▁line", "<P", "x<\ny<S"]
    made += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(300)]
    made += ["the price of fuel\nrose again\n" * 40] * 30 + ["long" * 50_000, "several words " * 20_000, " " * 5000]
    return made


@pytest.fixture(scope="module")
def rows():
    made = [(i - 3, t, "kept", i) for i, t in enumerate(texts())]
    return [*made, made[20], made[20], (None, "a\nb\nc", "kept", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


def drawn(key, seed):
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(key, text, seed, percent, spm):
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    h = drawn(key, seed)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text or ""
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < spm:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed, percent, spm", [(7, 100, 50), (1, 60, 10)])
def test_fill_in_middle(docs, rows, seed, percent, spm):
    made = fill_in_middle(docs, seed=seed, percent=percent, suffix_first_percent=spm)
    got = made.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = Counter((r[0], *rearranged(r[0], r[1], seed, percent, spm)) for r in rows)
    assert Counter((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in got) == want
    assert all(r["back"] == r["text"] for r in got)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_marks_that_could_be_mistaken_are_refused(docs):
    with pytest.raises(ValueError):
        fill_in_middle(docs, marks=("<P>", "<P>", "<M>"))
    with pytest.raises(ValueError):
        fill_in_middle(docs, marks=("aa", "b", "c"))


def test_sentence_pieces_are_those_of_the_library(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    encoded = sentence_pieces.encode(docs, PIECE_MODEL)
    assert encoded.columns == ["doc_id", "text", "n", "token_ids"]
    got = Counter((r["doc_id"], tuple(r["token_ids"]), r["decoded_text"]) for r in sentence_pieces.decode(encoded, PIECE_MODEL).collect())
    ids = {r[1]: tuple(library.encode(r[1] or "")) for r in rows}
    assert got == Counter((r[0], ids[r[1]], library.decode(list(ids[r[1]]))) for r in rows)


def token_ranges(text, byte_bpe, pieces):
    """Ids with first byte and end under both vocabularies, from the libraries' own offsets and pieces."""
    if not text or "▁" in text:
        return [], []
    whole, sides = " " + text, ([], [])
    at = 0
    for i in byte_bpe.encode(whole, add_special_tokens=False).ids:
        n = len(byte_bpe.id_to_token(i))
        sides[0].append((i, at, at + n))
        at += n
    assert at == len(whole.encode())
    at = 0
    for i in pieces.encode(text):
        n = 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())
        sides[1].append((i, at, at + n))
        at += n
    assert at == len(whole.encode())
    return sides


def test_alignment(docs, rows):
    byte_bpe, pieces = Tokenizer.from_file(BYTE_MODEL), sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    byte_bpe.encode_special_tokens = True
    rows = [r for r in rows if len(r[1] or "") < 10_000]
    short = docs.where("text is null or length(text) < 10000")
    links, groups, counts = {}, {}, Counter()
    for text in {r[1] for r in rows}:
        a, b = token_ranges(text, byte_bpe, pieces)
        links[text] = [(i, k) for i, s, e in a for k, t, f in b if s < f and t < e]
        ends = sorted({e for _, _, e in a} & {f for _, _, f in b})
        groups[text] = [
            ",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
            for low, high in zip([0, *ends], ends)
        ]
        links[text] = (len(a), len(b), links[text])
    for r in rows:
        counts.update(links[r[1]][2])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = Counter()
    for key, text, *_ in rows:
        n_a, n_b, pairs = links[text]
        n_best = sum(counts[p] == best[p[1]] for p in pairs)
        want[key, n_a, n_b, len(groups[text]), len(pairs), n_best, sum(counts[p] for p in pairs), ";".join(groups[text])] += 1
    aligned = token_alignment.align(short, BYTE_MODEL, PIECE_MODEL)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(map(tuple, token_alignment.with_link_counts(aligned).select(*columns).collect())) == want


def test_rare_pairs_are_shuffled_with_the_same_result(docs, monkeypatch):
    aligned = token_alignment.align(docs.where("length(text) < 1000"), BYTE_MODEL, PIECE_MODEL).drop("text", "groups")
    at_once = Counter(map(tuple, token_alignment.with_link_counts(aligned).collect()))
    monkeypatch.setattr(token_alignment, "FREQUENT", 50)
    assert Counter(map(tuple, token_alignment.with_link_counts(aligned).collect())) == at_once


def test_long_texts_are_aligned_whole(docs):
    long = docs.where("length(text) > 100000")
    got = token_alignment.align(long, BYTE_MODEL, PIECE_MODEL).select("text", "n_a", "n_groups", F.size(F.split("groups", ";")).alias("written")).collect()
    assert len(got) == 2 and all(r["n_groups"] == r["written"] > 0 and r["n_a"] > 20_000 for r in got)


def test_texts_encoded_at_once_take_little_memory():
    rng = random.Random(3)
    made = pa.array([" ".join(f"{rng.randrange(1 << 20):x}" for _ in range(150)) for _ in range(7000)])  # 6 MB of different words
    part = next(slices(pa.record_batch({"text": made}), "text", token_tables.TABLE_BYTES))
    vocabulary = token_tables.PieceVocabulary(sentence_pieces.read_model(PIECE_MODEL))
    default, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    tracemalloc.start()
    try:
        token_tables.encode(vocabulary, token_tables.led_by_space(part.column("text")))
        peak = tracemalloc.get_traced_memory()[1] + counted.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default)
    assert peak < 140e6


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fill_in_middle(empty).count() == 0
    assert sentence_pieces.decode(sentence_pieces.encode(empty, PIECE_MODEL), PIECE_MODEL).count() == 0
    assert token_alignment.with_link_counts(token_alignment.align(empty, BYTE_MODEL, PIECE_MODEL)).count() == 0
