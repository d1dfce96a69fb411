"""Vector searches and phrase counts on small made-up tables, against brute-force versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives, phrases, vector_dedup
from quarry.llm.multi_index import by_cost
from quarry.llm.phrases import collocations

VECTORS = "vec_id long, embedding array<float>, label int, row string, cell string"
ODD = [(9001, None, 1, "", ""), (9002, [0.0] * 16, 1, "", ""), (9003, [float("nan")] * 16, 1, "", ""), (9004, [None] + [0.1] * 15, 1, "", ""),
       (9005, [float("inf")] * 16, 2, "", ""), (9006, [], 2, "", ""), (9007, [0.1] * 16, None, "", ""), (9007, [0.1] * 16, None, "", "")]


def clustered(n, groups, seed=3, noise=0.02):
    """Made-up unit vectors: a third of them in one tight group, some in small groups, the others anywhere."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((groups, 16))
    pick = np.where(rng.random(n) < 0.33, 0, rng.integers(0, groups, n))
    alone = rng.random(n) < 0.3
    x = np.where(alone[:, None], rng.standard_normal((n, 16)), centres[pick] + noise * rng.standard_normal((n, 16)))
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def table(spark, x, labels, more=()):
    return spark.createDataFrame([(i, v.tolist(), int(l), "r", "c") for i, (v, l) in enumerate(zip(x, labels))] + list(more), VECTORS)


def test_cells_come_in_order_of_cost():
    first, second = np.sort(np.random.default_rng(1).random((2, 12)), axis=1).tolist()
    walked = [cost for cost, _, _ in by_cost(first, second)]
    assert walked == sorted(a + b for a in first for b in second)
    assert list(by_cost([], [1.0])) == []


@pytest.mark.parametrize("part", [64, 2048])
def test_vector_links_are_exact_and_nearly_complete(spark, monkeypatch, part):
    monkeypatch.setattr(vector_dedup, "PART", part)
    x = clustered(900, 60)
    x[500:520] = x[499]
    labels = np.arange(900) % 5 // 3
    got = {r.vec_id: r for r in vector_dedup.vector_groups(table(spark, x, labels)).collect()}
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (y @ y.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(links, False)
    found = np.array([got[i].n_links for i in range(900)])
    assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.97 * links.sum() > 1000
    root = np.arange(900)
    for _ in range(900):
        new = np.minimum(root, np.where(links, root[None], 900).min(axis=1))
        if (new == root).all():
            break
        root = new
    assert np.mean([got[i].component_id == root[i] for i in range(900)]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors_link_with_nothing(spark):
    got = vector_dedup.vector_groups(table(spark, np.eye(16, dtype=np.float32), np.ones(16), ODD)).collect()
    assert len(got) == 24 and all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in got)
    twice = vector_dedup.vector_groups(table(spark, np.eye(16, dtype=np.float32)[[0, 0, 1]], [1, 1, 1], [(None, [1.0], 1, "", "")])).collect()
    assert sorted((r.n_links, r.component_id) for r in twice) == [(0, 2), (2, 0), (2, 0), (2, 0)]
    assert vector_dedup.vector_groups(spark.createDataFrame([], VECTORS)).count() == 0
    assert vector_dedup.vector_groups(spark.createDataFrame(ODD, VECTORS)).count() == len(ODD)


@pytest.mark.parametrize("rows,block", [(100, 16), (16_384, 16_384)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, rows, block):
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    x, labels = clustered(700, 40, noise=0.2), np.arange(700) % 3
    x[30:40] = x[29]
    got = hard_negatives.mine_hard_negatives(table(spark, x, labels, ODD), F.col("vec_id") % 10 == 0).collect()
    whole, ids, want = np.floor(256 * x.astype(float)).astype(int), np.arange(700), []
    for a in range(0, 700, 10):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:5], 1)]
    assert len(want) > 300 and sorted(map(tuple, got)) == sorted(want)


def test_hard_negatives_of_odd_tables(spark):
    mine = hard_negatives.mine_hard_negatives
    assert mine(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    assert mine(spark.createDataFrame(ODD, VECTORS), F.lit(True)).count() == 0
    few = spark.createDataFrame([(1, [1.0], 1, "", ""), (2, [1.0, 0.0], 1, "", ""), (3, [0.9, 0.5], 2, "", "")], VECTORS)
    assert mine(few, F.lit(False)).count() == 0
    assert sorted(map(tuple, mine(few, F.col("vec_id") == 1).collect())) == [(1, 2, 1, 3, 65536, 58880)]


def counted(rows, least, top):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    f, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(fold)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, c in f.items():
        known = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i:i + k]]}
        best = []
        for p in known.keys() - inside:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return out


@pytest.mark.parametrize("step", [1, 32])
def test_collocations_match_brute_force(spark, monkeypatch, step):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", step)
    rng = np.random.default_rng(5)
    texts = []
    for i in range(300):
        words = [f"W{int(w)}é" for w in rng.zipf(1.6, 120) % 50]
        words[5:9] = ["In", "the", "long", "run"]
        texts.append(("en" if i % 3 else None if i % 2 else "fr", "".join(w + str(rng.choice([" ", " ", " ", " \t", ", ", "\n", ". "])) for w in words)))
    texts += [("en", None), ("en", ""), (None, " .\t"), ("de", "a " * 5000), ("de", "x\x00y x\x00y"), texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, lang, "s", 1, 2) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string, phrase string, own int, times int")
    got = collocations(docs, least=4, top=150).collect()
    want = counted(texts, 4, 150)
    assert len(want) > 200 and sorted(map(tuple, got)) == sorted(want)
    assert collocations(docs.limit(0)).count() == 0
