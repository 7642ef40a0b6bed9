"""The corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline
from userloom.llm.batches import written


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n=90: " ".join(rng.choice("the of and in a".split()) if rng.random() < .4 else
                                 "".join(rng.choice("abdeiorstn") for _ in range(7)) for _ in range(n)) + "."
    bad = lambda: " ".join(f"{w.upper()}!!" for w in text().split())
    good = [text() for _ in range(40)]
    item = text(30)
    texts = good + [bad() for _ in range(20)] + [good[0], good[1] + " " + item, good[2] + " me@mail.example.com"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 40)) for i in range(58)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert not left[0] & set(range(40, 60)) and len(left[0]) >= 42
    assert 60 in left[0] and 60 not in left[1]
    assert 61 not in left[2] and all("me@mail" not in r.text for r in docs.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left[-1]
