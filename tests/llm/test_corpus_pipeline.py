"""All stages of the corpus pipeline on made-up documents, from raw text to packed ids."""

from __future__ import annotations

import random

import corpus_pipeline
from rillflow.llm.packing import default_tokenizer


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["the", "of", "and"]) if i % 4 == 0 else rng.choice("tarn velo pim oster quay lund".split()) + "aeiou"[rng.randrange(5)] * rng.randrange(1, 4)
                    + rng.choice("bdfklmn") for i in range(words))


def test_only_clean_new_text_is_packed(spark, scratch):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    plain, near, passage, block = prose(rng, 120), prose(rng, 400), prose(rng, 20), "\n".join(prose(rng, 12) for _ in range(4))
    texts = {1: plain, 2: plain, 3: near, 4: near.replace(near.split()[200], "changed", 1), 5: prose(rng, 60) + " " + passage + " " + prose(rng, 60),
             6: prose(rng, 80) + "\n" + block, 7: prose(rng, 90) + "\n" + block, 8: "too short", 9: "", 10: None, 11: "same words here " * 100}
    rows = [(i, t, "s", "en", len(t or ""), "x", 1) for i, t in texts.items()]
    schema = "doc_id long, text string, source string, lang string, n_chars long, kept_id string, hit_id int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    ids: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids[p.doc_id] = ids.get(p.doc_id, b"") + bytes(p.ids)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found = {i: tokenizer.decode([int.from_bytes(x[k:k + 4], "little") for k in range(0, len(x) - 4, 4)]) for i, x in ids.items()}
    near_one = min(found.keys() & {3, 4})
    assert found == {1: plain, near_one: texts[near_one], 6: texts[6], 7: texts[7][:-len(block) - 1]}


def test_every_stage_takes_an_empty_table(spark, scratch):
    schema = "doc_id long, text string, source string, lang string, n_chars long"
    docs = spark.createDataFrame([], schema)
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, scratch)
        assert found.count() == 0
        assert name == "packing" or found.columns == docs.columns
