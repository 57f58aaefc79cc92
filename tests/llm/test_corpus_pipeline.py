"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline


def test_documents_with_a_passage_just_above_the_limit_go(spark, tmp_path):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(5000)}" for _ in range(38)] for _ in range(60)]
    docs = [(i, " ".join(["before", *item[:35], "after", "this", "come", "other", "words"])) for i, item in enumerate(items)] + [(99, "a document without any such passage")]
    spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.decontamination(spark, spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path))
    assert [r["doc_id"] for r in kept.collect()] == [99]
