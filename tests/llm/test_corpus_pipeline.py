"""The stages from documents to training sequences, on small texts made up for the test."""

import random

import corpus_pipeline


def test_documents_become_sequences(spark, scratch):
    rng = random.Random(23)
    parts = {"aa": ["the", "ing", "tion", "wh"], "bb": ["sch", "der", "keit", "zu"]}

    def text(lang, n=80):
        return " ".join("".join(rng.choices(parts[lang], k=4)) for _ in range(n))

    rows = [(i, text(("aa", "bb")[i % 2]), ("aa", "bb")[i % 2], "one" if i % 4 else None) for i in range(60)]
    copied, similar = rows[10][1], rows[11][1].split()
    rows += [(100 + i, copied.replace(" ", "  ", i), "aa", "two") for i in range(20)]
    rows += [(200 + i, " ".join([*similar, f"end{i}"]), "bb", "two") for i in range(5)]
    rows += [(300, None, "aa", "one"), (301, " ", None, None), (302, "12 % 34", "bb", "one")]
    columns = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/corpus/documents.parquet")

    sequences = corpus_pipeline.run(spark, f"{scratch}/corpus").collect()
    texts = {r[0]: r[1] for r in rows}
    assert all(s["n_words"] <= 2048 for s in sequences)
    packed = [(key, piece) for s in sequences for key, piece in zip(s["doc_ids"], s["texts"])]
    assert all(texts[key] == piece for key, piece in packed)
    used = {key for key, _ in packed}
    # Of copies and similar texts only the first is left, and texts without a language are gone.
    assert used <= set(range(60)) and len(used) >= 50
    taken = sum(s["n_words"] for s in sequences)
    assert abs(taken - 1.5 * 60 * 80) <= 80
