"""Archives by round trip, mixing by its shares, the quality model by held-out accuracy, and the pipeline."""

import io
import os
import random

import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from pulsegrid.llm import queries
from pulsegrid.llm.mixing import MARGINS, mix_documents, rake, topic_of
from pulsegrid.llm.passage_model import Training, encode_passages, fit_quality_model, score_quality
from pulsegrid.llm.warc import BundleSize, fetch_records, payload_digest, read_archive, write_archive
from tests.conftest import data_dir
from tests.llm.odd_rows import no_docs, odd_docs


def test_archive_round_trip(spark, scratch_dir):
    pages = ["<p>é</p>", "", None, "<p>é</p>", "WARC/1.1\r\n\r\nbody\r\n\r\n", "x" * 400_000, "<p>é</p>"] + [f"page {i}" * 99 for i in range(60)]
    rows = [(i, "https://a.example/b c\r\n" if i % 2 else None, h, "x") for i, h in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(3)
    path = os.path.join(scratch_dir, "archive")
    write_archive(table, path, size=BundleSize(frame=3_000, bundle=2_000))
    records = read_archive(spark, path)
    got = {r.page_id: r for r in records.collect()}
    last = {h or "": i for i, h in enumerate(pages)}
    assert len(got) == records.count() == len(pages)
    for i, html in enumerate(pages):
        body = (html or "").encode()
        original = last[html or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), payload_digest(body))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if original == i else ("revisit", original))
        assert got[i].payload == (body if original == i else None)
    some = records.where("page_id % 7 = 0").select("file", "frame", "offset")
    assert {r.page_id: r.payload for r in fetch_records(spark, path, some).collect()} == {i: got[i].payload for i in got if i % 7 == 0}
    for name in os.listdir(path):
        if name.startswith("part-") and os.path.getsize(os.path.join(path, name)):
            with open(os.path.join(path, name), "rb") as f:  # any Zstandard reader can read a bundle
                assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read().startswith(b"WARC/1.1\r\n")
    empty = os.path.join(scratch_dir, "empty")
    write_archive(table.limit(0), empty)
    assert read_archive(spark, empty).count() == 0


def test_raking_reaches_its_targets(spark):
    rng = random.Random(2)
    cells = [(s, l, t, rng.randint(1, 900)) for s in "abc" for l in ("de", "en") for t in ("x", "y")] + [("d", "en", "x", 0)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, n_tokens bigint")
    aims = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"de": 0.4, "en": 0.6}, "topic": {"x": 0.1, "y": 0.9}}
    targets = {m: spark.createDataFrame(list(a.items()), f"{m} string, share double") for m, a in aims.items()}
    fitted = rake(table, targets)
    for m, aim in aims.items():
        sums = dict(map(tuple, fitted.groupBy(m).agg(F.sum("weight")).collect()))
        assert sums == pytest.approx(aim, rel=2e-3)


def test_mixing_samples_by_probability(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("some words of a text").alias("text"),
        F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"), F.lit(None).cast("string").alias("lang"))
    even = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, share double")
    rows = mix_documents(docs, targets={"source": even})
    n = {r[0]: r[1] for r in rows.groupBy("source").count().collect()}
    assert n["small"] == 2000 and abs(n["big"] - 2000) < 150
    assert rows.select(*MARGINS).distinct().count() == 2
    assert mix_documents(odd_docs(spark, [None, "", "a b"])).select("doc_id").collect() == [(3,)]
    assert mix_documents(no_docs(spark)).count() == 0


def test_a_tiny_combination_leaves_the_others_whole(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("some words of a text").alias("text"),
        F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"), F.lit("en").alias("lang"))
    stray = spark.createDataFrame([(9001, "one stray text", "new", "xx"), (9002, "another", None, None)], "doc_id bigint, text string, source string, lang string")
    before, after = mix_documents(docs).count(), mix_documents(docs.union(stray))
    assert after.where("doc_id > 9000").count() == 2
    assert after.count() >= 0.98 * before
    some = mix_documents(docs.union(stray), total_tokens=5000)
    assert abs(some.agg(F.sum("n_tokens")).first()[0] - 5000) < 500 and some.where("probability > 1").isEmpty()
    assert mix_documents(docs.union(stray), total_tokens=10**6).count() == 3002


def test_topics(spark):
    texts = ["The Software and the law", "lawful", "", "A court, a shop"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(topic_of(F.col("text"))).collect()
    assert [r[0] for r in rows] == ["software", "other", "other", "law"]


def test_one_bad_passage_marks_a_document(spark):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(250)) + "."
    texts, labels = [], []
    for i in range(240):  # documents of one to four passages, of which one is a menu if the label is 0
        parts = [prose() for _ in range(rng.randint(1, 4))]
        if i % 3 == 0:
            parts[rng.randrange(len(parts))] = " | ".join(prose()[:6] for _ in range(180))
        texts.append("\n".join(parts))
        labels.append(int(i % 3 > 0))
    table = spark.createDataFrame([(i, label) for i, label in enumerate(labels, 1)] + [(999, None)], "doc_id bigint, quality int")
    docs = odd_docs(spark, texts + [None, ""])
    model = fit_quality_model(docs, table.where("doc_id <= 160"), how=Training(epochs=20))
    scores = [r.score for r in score_quality(docs, model).orderBy("row.doc_id").collect()]
    right = [(s >= 0.5) == bool(label) for s, label in zip(scores[160:], labels[160:])]
    assert sum(right) >= 0.95 * len(right) and all(0 <= s <= 1 for s in scores) and scores[-1] == scores[-2]
    few = fit_quality_model(docs, table.where("doc_id <= 160"), how=Training(epochs=1, max_bytes=20_000))  # as many as fit
    assert few.scores([encode_passages("x")]).shape == (1,)
    assert score_quality(no_docs(spark), model).count() == 0
    assert {r.score for r in score_quality(docs, fit_quality_model(docs, table.limit(0))).collect()} != set()


def test_held_out_quality(spark):
    base = data_dir("sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality IS NOT NULL")
    rows = queries.document_quality(spark, base).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    for label in (0, 1):
        own = [p == label for p, q in rows if q == label]
        assert sum(own) >= 0.95 * len(own)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline(spark, scale):
    base = data_dir(scale)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert corpus_pipeline.run(spark, base).count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), base).dtypes == docs.dtypes
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), base).count() == 0
