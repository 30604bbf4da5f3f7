"""The stages of the corpus pipeline."""

import corpus_pipeline


def test_texts_just_above_the_limit_are_near_copies(spark):
    words = [f"word{i}" for i in range(104)]
    changed = lambda n: " ".join(words[: len(words) - n] + [f"other{n}x{i}" for i in range(n)])
    # Of 100 five-word sequences each, the second text shares 89 with the first (0.802), the third 88 (0.786).
    rows = [(1, changed(0)), (2, changed(11)), (3, changed(12))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = lambda ids: sorted(r["doc_id"] for r in corpus_pipeline.keep_one_near_copy(spark, docs.where(docs.doc_id.isin(ids)), "").collect())
    assert kept([1, 2]) == [1]
    assert kept([1, 3]) == [1, 3]
