"""Hard negatives, the language model and spelling variants against brute force, on made-up rows."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilens.llm import hard_negatives, language_model, spelling

VECTORS = "vec_id bigint, embedding array<float>, label int, shard int, rank string"
TEXTS = "doc_id bigint, text string, learnt string, block int"


def expected_negatives(rows, anchors):
    usable = {
        r[0]: r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    }
    width = max(len(r[1]) for r in usable.values())
    whole = {i: np.array([math.floor(256 * x) for x in r[1]] + [0] * (width - len(r[1]))) for i, r in usable.items()}
    found = set()
    for a in filter(anchors, usable):
        score = {i: int(v @ whole[a]) for i, v in whole.items()}
        order = sorted((i for i in usable if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][2] == usable[a][2]][:5]:
            band = [i for i in order if usable[i][2] != usable[a][2] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(band[:10], 1)}
    return found


@pytest.mark.parametrize("block", [3, 1024])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6))
    rows = []
    for i in range(600):
        vector = (centres[i % 4] + 0.6 * draw.normal(size=6)) * draw.choice([0.2, 1, 3])
        rows.append((i, [float(np.float32(x)) for x in vector], int(draw.integers(3)), 0, "x"))
    copies = [(600 + i, rows[7][1], i % 2, 0, None) for i in range(60)]  # equal scores
    odd = [
        (700, None, 1, 0, None),
        (710, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, 0, None),
        (720, [math.nan] * 6, 1, 0, None),
        (730, [math.inf] * 6, 1, 0, None),
        (740, [1.0] * 6, None, 0, None),
        (750, [0.0] * 6, 1, 0, None),
        (760, [0.5, 0.5], 2, 0, None),  # shorter
        (770, [30000.0] * 6, 2, 0, None),  # sums beyond single precision
        (780, [1.0] * 6, 9, 0, None),  # a label of its own
    ]
    rows += copies + odd
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in found.collect()]
    wanted = expected_negatives(rows, lambda i: i % 10 == 0)
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 1000


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).collect() == []


def model_texts():
    rng = random.Random(2)
    phrases = [" ".join(rng.choices(["Ein", "kleiner", "Hund", "rennt", "heim", "é", "dog"], k=4)) for _ in range(12)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 30))) for _ in range(150)]
    return [*texts, None, "", " \n", "unseen words only", "word " * 3000, texts[0], texts[0]]


@pytest.mark.parametrize("size", [2000, 4 << 20])
def test_model_counts(spark, monkeypatch, size):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
    rows = [(i, text, "x", 0) for i, text in enumerate(model_texts())]
    scores = language_model.score_texts(spark.createDataFrame(rows, TEXTS), F.col("doc_id") % 5 != 1)
    found = {r.doc_id: r for r in scores.collect()}
    words = {i: [*(text or "").lower().split(), None] for i, text, *_ in rows}
    counts = collections.Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert found[i].base_score == pytest.approx(base)
        assert math.isfinite(found[i].score) and found[i].score < 0
    # Texts that were not learnt from are made of learnt phrases, so pairs help.
    held_out = [found[i] for i in range(150) if i % 5 == 1]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_model_is_a_distribution(spark):
    """The probabilities of different texts add up to less than one."""
    known = ["a", "b", "c"]
    learnt = [(i, text, "x", 0) for i, text in enumerate(["a b", "a c", "b a", "c", "a"] * 9)]
    probes = [(100 + i, text, "x", 0) for i, text in enumerate([*known, "new", ""])]
    scores = language_model.score_texts(spark.createDataFrame(learnt + probes, TEXTS), F.col("doc_id") < 100)
    score = {r.doc_id: r.score for r in scores.collect()}
    assert sum(10 ** score[100 + i] for i in range(5)) < 1
    assert score[100] > score[103]


def test_model_of_nothing(spark):
    assert language_model.score_texts(spark.createDataFrame([], TEXTS), F.lit(True)).collect() == []
    unlearnt = language_model.score_texts(spark.createDataFrame([(1, "a b", "x", 0)], TEXTS), F.lit(False)).collect()
    assert unlearnt[0].n_known == 0 and math.isfinite(unlearnt[0].score)


def test_weights_follow_held_out_words():
    frequent = [(5, 40, 8, 900), (5, None, 8, 100)]  # pairs mostly explain what follows a frequent word
    rare = [(1, None, 8, 900), (1, 40, 8, 10)]
    weights = language_model.learn_weights(frequent + rare)
    assert weights[5, 0] > 0.8 and weights[1, 0] < 0.1
    assert weights.sum(axis=1) == pytest.approx(1) and weights[0, 0] == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_groups(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(700)} | {"aaaaaaa", "aaaaaaaa", "no"}
    n = {w: rng.choice([3, 4, 9, 20, 50]) for w in sorted(words)}
    found = {r.word: r for r in spelling.spelling_groups(spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()}
    assert found.keys() == n.keys()
    near = {w: [x for x in n if one_edit(w, x) and min(len(w), len(x)) >= 4] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        assert tuple(found[w]) == (w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)


def test_vocabulary(spark):
    texts = ["Straße Straße", "STRAße x1Straße2", None, "", "kurz kurz kurz", "\U0001f600Größe größe GRÖßE"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], TEXTS)
    # Only A to Z have lower case here, so the last word's capital keeps it apart.
    assert {tuple(r) for r in spelling.vocabulary(docs, min_count=2).collect()} == {("straße", 4), ("größe", 2)}
    empty = spelling.vocabulary(docs.where("false"))
    assert spelling.spelling_groups(empty).collect() == []
