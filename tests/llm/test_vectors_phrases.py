"""Whitening and hard negatives against brute force, and phrase fingerprints against a plain parse."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import hard_negatives as H
from pulsegrid.llm import phrases, queries
from pulsegrid.llm.contour import largest_eigenpairs
from pulsegrid.llm.phrases import compare_after_edit, fingerprint, fingerprint_documents, likeness, parse
from pulsegrid.llm.vectors import with_integers
from pulsegrid.llm.whitening import whiten
from tests.conftest import data_dir
from tests.llm.odd_rows import no_docs, odd_docs


@pytest.mark.parametrize("values, wanted", [
    (np.geomspace(1, 1e-9, 40), 16), ([5.0] * 20 + [1.0] * 10, 16), ([3.0], 4), ([2.0, 0.0, 0.0], 3), ([0.0] * 3, 2),
    (np.linspace(80, 40, 64), 16), ([1e6, 1e6, 5, 5, 5, 1e-3], 6)])
def test_largest_eigenpairs(values, wanted):
    values = np.sort(np.asarray(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found, vectors = largest_eigenpairs(a, wanted)
    expected = values[:wanted][values[:wanted] > 0]
    assert found == pytest.approx(expected, rel=1e-6, abs=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(a @ vectors - vectors * found).max(initial=0) <= 1e-12 * max(values[0], 1)


def _embeddings(spark, vectors, labels=None):
    rows = [(i, v, labels[i] if labels else i % 3, "clash", i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, component string, n bigint").repartition(3)


def test_whitening(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [3e38] * 6]
    vectors = good + good[:40] + [good[0]] * 50 + odd  # copies weigh once
    got = whiten(with_integers(_embeddings(spark, vectors), "embedding", 64, 1_000_000), "vec_id", components=4)
    rows = got.orderBy("vec_id", "component").collect()
    x = np.floor(64 * np.array(vectors[:390], float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(390) for c in range(1, 5)]
    assert np.allclose(np.abs(np.array([r.whitened for r in rows]).reshape(-1, 4)), np.abs(expected), atol=1e-9)
    assert [r.deviation for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    assert [r.explained for r in rows[:4]] == pytest.approx((values[::-1] / values.sum())[:4])
    for few in ([], odd, good[:1] * 3):
        assert whiten(with_integers(_embeddings(spark, few), "embedding", 64), "vec_id").count() == 0
    assert whiten(with_integers(_embeddings(spark, good[:2]), "embedding", 64), "vec_id").count() == 2


def _negatives(ids, labels, x):
    out = []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and ids[j] != ids[a]][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(ids[a], ids[p], r, ids[j], scores[p], scores[j]) for r, j in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("size, copies", [(64, 0), (70, 0), (5, 400)])
def test_hard_negatives(spark, size, copies, monkeypatch):
    monkeypatch.setattr(H, "_ENTRIES", 7 * size)  # several blocks of anchors
    rng = np.random.default_rng(size)
    vectors = (rng.normal(size=(900, size)) + rng.normal(size=size)).astype(np.float32).tolist()
    vectors += [vectors[0]] * copies  # ties go by id
    labels = [int(x) for x in rng.integers(0, 4, len(vectors))]
    odd = [None, [], [1.0] * (size + 1), [None] * size, [float("nan")] * size, [1e12] * size]
    table = with_integers(_embeddings(spark, vectors + odd + [vectors[1]], labels + [1] * len(odd) + [None]), "embedding", 256)
    rows = table.select(F.col("vec_id").alias("id"), "label", "vector", F.lit("x").alias("score"))
    found = H.mine_hard_negatives(rows)
    x = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    assert sorted(map(tuple, found.collect())) == _negatives(np.arange(len(x)), np.array(labels), x)
    assert H.mine_hard_negatives(rows.limit(0)).count() == 0
    assert H.mine_hard_negatives(rows.where("label = 1")).count() == 0


def test_repeated_rows_are_no_other_rows_of_their_anchor(spark):
    rows = spark.createDataFrame([(0, 1, [10, 0]), (0, 1, [10, 0]), (1, 1, [9, 0]), (2, 2, [7, 0])], "id bigint, label int, vector array<bigint>")
    assert sorted(map(tuple, H.mine_hard_negatives(rows).collect())) == [(0, 1, 1, 2, 90, 70)] * 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hard_negatives_of_the_tables(spark, scale):
    base = data_dir(scale)
    rows = [r for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()
            if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    ids = np.array([r.vec_id for r in rows])
    labels = np.array([(r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label for r in rows])
    x = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(np.int64)
    assert sorted(map(tuple, queries.hard_negatives(spark, base).collect())) == _negatives(ids, labels, x)


def test_phrases():
    assert list(parse("abababa")) == ["a", "b", "ab", "aba"]
    assert list(parse("")) == [] and fingerprint("") == ""
    rng = random.Random(4)
    text = "".join(rng.choices("abcde fgh", k=4000))
    other = "".join(rng.choices("ijklm nop", k=4000))
    assert likeness(fingerprint(text), fingerprint(text)) == likeness("", "") == 1
    assert likeness(fingerprint(text), fingerprint(other)) < 0.1 < 0.5 < likeness(fingerprint(text), fingerprint(text[:3400] + other[:600]))
    assert likeness(fingerprint(text), "") == 0
    a, b = set(parse(text)), set(parse(text[:2000] + other))
    assert abs(likeness(fingerprint(text), fingerprint(text[:2000] + other)) - len(a & b) / len(a | b)) < 0.12


def _check_edits(spark, docs, rows):
    """``rows`` are ids and texts in order."""
    got = sorted(compare_after_edit(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    for r, (number, text), (_, following) in zip(got, rows, rows[1:] + rows[:1]):
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        prints = fingerprint(text), fingerprint(edited), fingerprint(following)
        assert tuple(r) == (number, len(text), hashlib.sha256(edited.encode()).hexdigest(), *prints[:2],
                            likeness(*prints[:2]), likeness(prints[0], prints[2]))


def test_edited_documents(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_ROWS", 7)  # many ranges
    rng = random.Random(9)
    texts = [None, "", "a", "été 😀 " * 50, "x" * 300_000, "ab" * 40, "ab" * 40]
    texts += ["".join(rng.choices("abc défg\n", k=rng.randint(1, 900))) for _ in range(150)]
    docs = odd_docs(spark, texts)
    _check_edits(spark, docs.repartition(5), [(i, t or "") for i, t in enumerate(texts, 1)])
    _check_edits(spark, docs.limit(1), [(1, "")])
    ids = F.when(F.col("doc_id") > 3, F.when(F.col("doc_id") < 6, 4))  # 4 twice, then nulls
    few = docs.where("doc_id IN (2, 3, 4, 6, 7)").withColumn("doc_id", F.when(F.col("doc_id") > 3, ids).otherwise(F.col("doc_id")))
    assert [r.n_chars for r in sorted(compare_after_edit(few).collect(), key=lambda r: (r.doc_id is None, r.doc_id))] == [0, 1, 300, 80, 80]
    assert compare_after_edit(no_docs(spark)).count() == 0
    prints = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    assert prints == {i: fingerprint(t or "") for i, t in enumerate(texts, 1)}


def test_edits_of_the_tables(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    _check_edits(spark, docs, sorted((r.doc_id, r.text or "") for r in docs.collect()))
