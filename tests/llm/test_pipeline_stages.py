"""What each stage of the corpus pipeline keeps. All texts are made up for the tests."""

import os
import random
from collections import Counter

import corpus_pipeline


def corpus(spark, folder):
    """Documents with clashing columns, copies, a leak, odd rows and a repeated id."""
    rng = random.Random(10)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    leak = sentence()
    texts = [sentence() for _ in range(60)]
    texts += [texts[0], texts[0], f"{sentence()} {leak} {sentence()}", None, "", "12 34 !!"]
    rows = [(i, t, "en" if i % 2 else None, "ab"[i % 2], i, "kept", "x") for i, t in enumerate(texts)] + [(5, texts[5], "en", "b", 5, "kept", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, score string, _row string")
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    return docs, texts


def test_each_stage_drops_what_it_should_and_keeps_the_rest_as_it_is(spark, tmp_path):
    root = str(tmp_path)
    docs, texts = corpus(spark, root)
    ids = lambda df: Counter(r["doc_id"] for r in df.select("doc_id").collect())
    every = ids(docs)

    known = corpus_pipeline.keep_known_languages(spark, docs, root)
    assert known.columns == docs.columns
    assert every - ids(known) == Counter({63: 1, 64: 1, 65: 1})
    assert {r["lang"] for r in known.collect()} == {"en"} and {r["score"] for r in known.collect()} == {"kept"}

    single = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert every - ids(single) == Counter({60: 1, 61: 1, 64: 1, 5: 1})

    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, root)
    assert clean.columns == docs.columns and every - ids(clean) == Counter({62: 1})

    mixed = corpus_pipeline.mix_to_weights(spark, docs, root)
    assert mixed.columns == docs.columns and {r["score"] for r in mixed.collect()} == {"kept"}
    words = {s: sum(len((r["text"] or "").split()) for r in mixed.collect() if r["source"] == s) for s in "ab"}
    assert abs(words["b"] - 2 * words["a"]) <= 80  # weights 1 and 2

    shards = corpus_pipeline.deal_to_shards(spark, docs, root)
    assert ids(shards) == every and all(0 <= r["shard"] < corpus_pipeline.SHARDS for r in shards.collect())
    for stage in dict(corpus_pipeline.STAGES).values():
        assert stage(spark, docs.limit(0), root).count() == 0
