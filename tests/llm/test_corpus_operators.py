"""Corpus operators against brute force on small texts made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricefeed.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    mixing,
    packing,
    quality_rules,
    sharding,
    substring_dedup,
    toxicity,
)
from pricefeed.llm.components import connected_components
from pricefeed.llm.words import Texts

SCHEMA = "doc_id long, text string, lang string, source string, kept string, block int"


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopq") + str(rng.randrange(40)) for _ in range(n))


def corpus():
    """Copies, near copies, shared passages, a hot source, odd texts, and columns with clashing names."""
    rng = random.Random(3)
    shared, original = sentence(rng, 30), sentence(rng, 200)
    texts = [None, "", " \n\t ", "One", "one", "One two", "Ünï çödé", "x " * 100, "x " * 60, sentence(rng, 5000)]
    texts += [original] * 5 + [original.upper(), original.replace(" ", "  \n")]
    for _ in range(25):
        words = original.split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(200)] = "changed" + str(rng.randrange(9))
        texts.append(" ".join(words))
    texts += [f"{sentence(rng, rng.randrange(5, 90))}\n{shared}\n{sentence(rng, 40)}" for _ in range(30)]
    texts += [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    rng.shuffle(texts)
    sources = ["hot", "hot", "b", None, "é", "Z"]
    return [(i * 3 + 1, t, rng.choice(["en", "de", None]), rng.choice(sources), "k", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("broadcast", [1000, 0])
def test_copies(docs, rows, broadcast):
    def normal(text):
        out = (text or "").translate(dict.fromkeys(range(9, 14), " "))
        while "  " in out:
            out = out.replace("  ", " ")
        return out

    groups = {}
    for r in rows:
        groups.setdefault(normal(r[1]), []).append(r[0])
    got = exact_dedup.mark_copies(docs, broadcast_groups=broadcast).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups[normal(r["text"])]
        digest = hashlib.sha256(normal(r["text"]).encode()).hexdigest()
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (min(group), len(group), r["doc_id"] == min(group), digest)


def test_dropping_copies_keeps_one_of_repeated_rows(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r["text"] for r in exact_dedup.drop_copies(twice).collect()) == ["a", "b"]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, rows, width, percent):
    sets = {}
    for r in rows:
        w = [x.lower() for x in words(r[1])]
        sets[r[0]] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    component, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    assert len(set(component.values())) < len(sets) - 10
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in jaccard_join.similar_sets(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(s), component[i], links[i]) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_repeated_passages(docs, rows):
    seen, expected = set(), {}
    for r in sorted(rows):
        w, gone = words(r[1]), set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[r[0]] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == expected


def test_shards_are_even_and_gapless(docs, rows):
    places = sharding.assign_shards(docs, 4).collect()
    assert sorted(r["doc_id"] for r in places) == sorted(r[0] for r in rows)
    slots, size = {}, Counter()
    for r in places:
        slots.setdefault(r["shard"], []).append(r["slot"])
        size[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((r[1] or "").encode()) + 8 for r in rows)
    assert max(size.values()) - min(size.values()) <= largest
    assert places == sharding.assign_shards(docs, 4).collect() or sorted(places) == sorted(sharding.assign_shards(docs, 4).collect())


def test_mix_meets_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    total = sum(len(words(r[1])) for r in rows)
    sources = sorted({r["source"] for r in got if r["source"] is not None}) + [None]
    size = {s: sum(r["size"] for r in got if r["source"] == s) for s in sources}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, free, budget = {}, set(sources), 1.5 * total
    while free:  # share, fix those over their limit, share the rest
        level = (budget - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in over} if over else {s: level * weight[s] for s in free}
        free = free - over if over else set()
    for s in sources:
        own = [r for r in got if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["taken"] for r in own) - target[s]) <= max(r["size"] for r in own) / 2
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
    taken = Counter(r["doc_id"] for r in mixing.take_mix(docs).collect())
    assert taken == Counter({r["doc_id"]: r["taken"] // r["size"] for r in got if r["taken"]})


def test_sequences_hold_every_text_once(docs, rows):
    texts = {r[0]: r[1] for r in rows}
    pieces = {}
    for s in packing.pack_sequences(docs, capacity=256).collect():
        assert s["n_words"] == sum(s["lengths"]) <= 256
        assert len({texts[i] for i in s["doc_ids"]}) == len(s["doc_ids"]), "equal texts share a sequence"
        for key, part, n, text in zip(s["doc_ids"], s["parts"], s["lengths"], s["texts"]):
            assert len(words(text)) == n
            assert pieces.setdefault((key, part), text) is text
    joined = {}
    for (key, _), text in sorted(pieces.items()):
        joined[key] = joined.get(key, "") + text
    assert joined == {i: t for i, t in texts.items() if words(t)}


def test_a_task_packs_few_bytes_however_many_there_are(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat("id", F.repeat(F.lit(" word"), 20_000)).alias("text"), F.lit("a").alias("source"))
    sequences = packing.pack_sequences(docs).select(F.shiftright("sequence_id", 40).alias("task"), "n_words", F.length(F.array_join("texts", "")).alias("size"))
    tasks = sequences.groupBy("task").agg(F.sum("n_words").alias("n_words"), F.sum("size").alias("size")).collect()
    assert sum(t["n_words"] for t in tasks) == 300 * 20_001
    assert max(t["size"] for t in tasks) < 12 << 20


def test_common_lines_are_boilerplate(spark):
    rng = random.Random(5)
    line = "Same  LINE for " + sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 60 if i % 2 else 10)}\n{line.lower() if i % 3 else line}", "en", "host") for i in range(12)]
    rows += [(50 + i, sentence(rng, 70), "en", "host") for i in range(3)] + [(60, "a b c a b c " * 20, "en", "host"), (61, None, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in quality_rules.judge(docs, line_texts=10).collect()}
    assert all(got[i]["boilerplate_words"] == 63 and got[i]["kept"] == bool(i % 2) for i in range(12))
    assert all(got[i]["kept"] for i in (50, 51, 52)) and got[60]["base_failed"] and got[61]["base_failed"]
    cleaned = {r["doc_id"]: r["text"] for r in quality_rules.clean(docs, line_texts=10).collect()}
    assert cleaned[1] == rows[1][1].split("\n")[0] and cleaned[50] == rows[12][1]


def test_languages_of_held_back_texts(spark):
    rng = random.Random(7)
    parts = {"aa": ["the", "ing", "tion", "wh"], "bb": ["sch", "der", "keit", "zu"]}
    rows = []
    for i in range(200):
        lang = ("aa", "bb")[i % 2]
        text = " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
        rows.append((i, text, None if i % 5 == 0 else lang, "host" + str(i % 7)))
    rows += [(900, "", "aa", None), (901, None, None, "host1"), (902, "123 %% 45", "bb", "host1")]
    got = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i]["language"] == ("aa", "bb")[i % 2] and got[i]["accepted"] for i in range(200))
    assert not any(got[i]["accepted"] for i in (900, 901, 902))


def test_every_declared_language_can_be_found(spark):
    rng = random.Random(29)
    rows = []
    for i in range(75):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)]
        rows += [(10 * i + j, " ".join(rng.choices(words, k=60)), f"language {i}") for j in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["language"] for r in language_id.identify(docs, host=None).collect()}
    assert got == {i: name for i, _, name in rows}


def test_regional_tags_name_one_language(spark):
    texts = {"en": "the thing is nothing", "de": "der Schein ist keiner"}
    rows = [(i, texts[tag[:2].lower()], tag) for i, tag in enumerate(["en-US", "de", "EN", "de_AT", "en-gb", "de-"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["language"] for r in language_id.identify(docs, host=None).collect()} == {"en", "de"}


def test_lexicon_has_every_entry_with_evidence(spark):
    words = [f"w{i}x" for i in range(6000)]
    rows = [(" ".join(words) if i % 2 else "plain words only", i % 2) for i in range(60)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert np.isin(Texts(pa.array([" ".join(words)])).words(True)[0], lexicon).all()


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        text = sentence(rng, 60)
        rows.append((i, f"{text} you zorgish blat {text[:50]}" if toxic else text, int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(1000, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == 601 and all(0 <= r["score"] <= 1 for r in got.values())
    tested = [i for i in range(600) if got[i]["held_out"]]
    assert 80 < len(tested) < 160
    assert sum(got[i]["predicted"] == rows[i][2] for i in tested) >= 0.95 * len(tested)


def test_kneser_ney_probabilities_sum_to_one(docs):
    trusted = docs.where("doc_id % 2 = 0").select("text").mapInArrow(language_model._counted, "gram long, n long")
    counts = trusted.groupBy("gram").agg(F.sum("n").alias("n")).persist()
    table = language_model.information_table(counts)
    seen = [r["gram"] >> language_model.BITS for r in counts.limit(50).collect()]
    sums = np.exp(-table.reshape(-1, 1 << language_model.BITS).astype(float)).sum(1)
    assert np.allclose(sums[seen], 1, atol=1e-3) and np.allclose(sums[:1000], 1, atol=1e-3)


def test_perplexity_rejects_noise(spark):
    rng = random.Random(13)
    rows = [(i, " ".join(rng.choices(["then", "other", "nation", "whole", "anthem"], k=60)), "en") for i in range(100)]
    rows += [(500 + i, "".join(rng.choices("%$#@~^XQZ7", k=300)), "en") for i in range(5)] + [(600, None, "en"), (601, "abc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["kept"] for r in language_model.classify(docs, docs.where("doc_id < 50")).collect()}
    assert sum(got[i] for i in range(100)) >= 98 and not any(got[500 + i] for i in range(5)) and got[600] and got[601]


def test_perplexity_sees_the_order_of_words(spark):
    rng = random.Random(23)
    # All words begin and end alike, so the letters around a space don't tell which words follow each other.
    phrases = [["kam" + "".join(rng.choices("bdfgelirstou", k=3)) + "nos" for _ in range(6)] for _ in range(40)]
    rows = []
    for i in range(260):
        words = [w for p in rng.choices(phrases, k=15) for w in p]
        if i >= 230:
            rng.shuffle(words)
        rows.append((i, " ".join(words), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_model.classify(docs, docs.where("doc_id < 200")).collect()}
    assert all(got[i]["kept"] for i in range(200, 230)) and not any(got[i]["kept"] for i in range(230, 260))


def test_perplexity_leaves_no_tables_of_ngrams(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricefeed.llm.storage.scratch_path", lambda _, name: f"{tmp_path}/{name}/{len(list(tmp_path.glob('*/*')))}")
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    rng = random.Random(29)
    docs = spark.createDataFrame([(i, sentence(rng, 50), "en") for i in range(20)], "doc_id long, text string, lang string")
    assert language_model.classify(docs, docs.where("doc_id < 10")).count() == 20
    left = {path.parent.name for path in tmp_path.glob("*/*")}
    assert "document-information" in left and not [name for name in left if "word" in name or name == "information"]
    assert spark.conf.get(setting, None) == before


def test_repeated_rows_do_not_repeat_themselves(spark):
    text = sentence(random.Random(17), 60)
    rows = [(1, text), (1, text), (2, text), (None, text)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 60)]


def test_merged_spans():
    keys, starts, ends = substring_dedup.merged_spans(*map(np.array, ([2, 1, 1, 1, 2], [5, 0, 30, 3, 0], [25, 40, 35, 20, 3])))
    assert (keys.tolist(), starts.tolist(), ends.tolist()) == ([1, 2, 2], [0, 0, 5], [40, 3, 25])


def test_ranges_are_subdivided_until_none_is_overfull(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 20)
    records = spark.range(5000).select(F.xxhash64("id").alias("order"), F.lit(8).alias("size"))
    splitters = sharding._subdivided(records, [], 40_000)
    fill = records.groupBy(sharding._range(F.col("order"), splitters)).count()
    assert fill.agg(F.max("count")).first()[0] <= 40


def test_null_keys_repeated_rows_and_clashing_columns(spark):
    """Every operator returns each row (or each word) of a table that breaks all promises."""
    rng = random.Random(19)
    added = ("keep_id", "group_size", "text_sha256", "size", "taken", "target", "shard", "slot", "part", "order", "n_words", "Score", "block", "key", "id")
    texts = [None, "", "a", "a", "a b c", "w" * 3_000_000, "x y " * 200_000, *(sentence(rng, 70) for _ in range(8))]
    rows = [(k, t, None, None, *[None] * len(added)) for t in texts for k in (None, None, 5, 5)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in added)
    docs = spark.createDataFrame(rows, schema).repartition(4)
    labels = docs.select("doc_id", (F.length("text") % 2).cast("int").alias("toxic"))
    for result in (
        exact_dedup.mark_copies(docs),
        jaccard_join.similar_sets(docs.where("doc_id is null")),
        substring_dedup.remove_repeats(docs),
        sharding.assign_shards(docs, 4),
        mixing.mix_sources(docs),
        quality_rules.judge(docs),
        language_id.identify(docs),
        language_model.classify(docs, labels),
        toxicity.score_toxicity(docs, labels),
    ):
        assert len(result.collect()) == (len(rows) if "n_shingles" not in result.columns else len(rows) // 2)
    packed = packing.pack_sequences(docs).agg(F.sum("n_words")).first()[0]
    assert packed == sum(len(words(r[1])) for r in rows)
    assert exact_dedup.drop_copies(docs).count() == len({t or "" for t in texts})
    for kept in (exact_dedup.drop_copies(docs), mixing.take_mix(docs), jaccard_join.drop_similar(docs), language_id.drop_unidentified(docs)):
        assert kept.schema == docs.schema


def test_empty_tables(empty):
    for result in (
        exact_dedup.mark_copies(empty),
        jaccard_join.similar_sets(empty),
        substring_dedup.remove_repeats(empty),
        sharding.assign_shards(empty, 4),
        mixing.mix_sources(empty),
        packing.pack_sequences(empty),
        quality_rules.judge(empty),
        language_id.identify(empty),
        language_model.classify(empty, empty),
        toxicity.score_toxicity(empty, empty.select("doc_id", F.lit(1).alias("toxic"))),
    ):
        assert result.count() == 0
