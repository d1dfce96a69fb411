"""Held-out accuracy of the quality classifier on made-up documents."""

import random
import tracemalloc

import numpy as np
import pytest

from quarry.llm.quality import ContentView, Rows, fit_quality, name_slot, quality_scores

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(corpus, spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        kind = i % 3
        words = [f"{rng.choice('abcdefgh')}{rng.choice(['or', 'an', 'el'])}{rng.randint(0, 60)}" for _ in range(rng.randint(30, 200))]
        if kind == 1:
            words = [w.upper() + "!!" for w in words]
        if kind == 2:
            words[::15] = ["vexing" + rng.choice("xyz")] * len(words[::15])
        rows.append((i, " ".join(words), f"s{i % 5}"))
        if i < 600:
            labels.append((i, int(kind != 1), int(kind == 2)))
    labels += [(700, None, 0), (None, 1, 1)]
    docs = corpus(rows + [(2000, None, None), (2001, "", "s1")])
    model = fit_quality(docs, spark.createDataFrame(labels, LABELS))
    got = {r.doc_id: r.keep for r in quality_scores(docs, model).collect()}
    assert len(got) == 902
    assert sum(got[i] == (i % 3 == 0) for i in range(600, 900)) >= 290
    assert quality_scores(corpus([]), model).count() == 0


@pytest.mark.parametrize("labelled, kept", [([], 40), ([(i, 1, 0) for i in range(40)], 40), ([(i, 0, 0) for i in range(40)], 0), ([(3, None, 1)], 40)])
def test_too_few_labels_to_learn_from(corpus, spark, labelled, kept):
    docs = corpus([(i, f"word{i} and more", "s") for i in range(40)])
    labels = spark.createDataFrame(labelled, LABELS)
    assert quality_scores(docs, fit_quality(docs, labels)).where("keep").count() == kept
    assert quality_scores(corpus([]), fit_quality(corpus([]), labels)).count() == 0


def test_every_document_labelled(corpus, spark):
    docs = corpus([(i, "calm plain words here" if i % 2 else "LOUD!! NOISE!! HERE!!", "s") for i in range(80)])
    model = fit_quality(docs, spark.createDataFrame([(i, i % 2, 0) for i in range(80)], LABELS))
    assert {r.doc_id for r in quality_scores(docs, model).where("keep").collect()} == set(range(1, 80, 2))


def test_names_count_as_a_whole():
    assert len({name_slot(n) for n in ("en.wikipedia.org", "de.wikipedia.org", "None", None)}) == 4


def test_training_takes_little_more_memory_than_its_rows():
    rng = np.random.default_rng(3)
    good = np.arange(2000) % 2
    # Each class has slots of its own, so that all are of use.
    slots = np.sort(rng.integers(0, 5000, (2000, 1000)) * 2 + good[:, None], axis=1).astype(np.int32)
    rows = Rows(slots.reshape(-1), np.arange(2001) * 1000, np.zeros((2000, 10)))
    tracemalloc.start()
    try:
        view = ContentView().fit(rows, good.astype(float), steps=3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ((view.logits(rows) > 0) == good).all()
    assert peak < 6 * slots.nbytes
