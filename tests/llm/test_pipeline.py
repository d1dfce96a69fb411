"""Stages of the pipeline on documents whose ids are missing or repeated."""

import random

import corpus_pipeline


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def test_one_document_of_each_group_stays(corpus, spark):
    copied, single = prose(1, 300), prose(2, 300)
    docs = corpus([(None, copied, "s"), (7, copied, "s"), (7, copied, "s"), (9, copied, "s"), (7, single, "s"), (None, prose(3, 300), "s"), (None, prose(3, 300), "s")])
    got = corpus_pipeline.distinct_documents(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == sorted([(7, copied), (7, single), (0, prose(3, 300))])


def test_only_contaminated_rows_go(corpus, spark, monkeypatch):
    leak, clean = prose(4, 40), prose(5, 40)
    monkeypatch.setattr(corpus_pipeline, "load", lambda *_: spark.createDataFrame([(1, leak)], "item_id long, text string"))
    got = corpus_pipeline.unseen_documents(spark, corpus([(1, leak, "s"), (1, clean, "s"), (None, leak, "s"), (None, clean, "s")]), "")
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, clean), (1, clean)]
