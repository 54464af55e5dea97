"""Fingerprints of documents from the phrases that a Lempel-Ziv parse finds in them.

The parse cuts a text into phrases, each the shortest run of characters that is not a phrase yet.
Texts that would compress well together have many phrases in common. A fingerprint holds the
smallest hashes of a text's phrases, from which the common part of two phrase sets is estimated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.rows import arrow_fields, each_text, id_and_text

SIZE = 128  # hashes in a fingerprint
_ROWS = 5_000  # in a range of ids, about; a task takes a few ranges


def parse(text: str, known: Iterable[str] = ()) -> dict[str, None]:
    """The phrases of a text in order, after those that are ``known``; what is left at its end is none."""
    phrases, phrase = dict.fromkeys(known), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return phrases


def _hashes(phrases: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(phrases)) >> np.uint64(32)


def _smallest(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes)[:SIZE]


def _as_text(smallest: np.ndarray) -> str:
    return smallest.astype(">u4").tobytes().hex()


def fingerprint(text: str) -> str:
    """The smallest hashes of a text's phrases, rising, as hexadecimal text of 8 digits each; all if there are few."""
    return _as_text(_smallest(_hashes(list(parse(text)))))


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    both = np.sort(np.concatenate([a, b]))
    if not len(both):
        return 1.0
    repeated = both[1:] == both[:-1]
    either = both[np.append(True, ~repeated)][:SIZE]
    return float((both[1:][repeated] <= either[-1]).sum() / len(either))


def likeness(a: str, b: str) -> float:
    """The estimated share of common phrases among all of two fingerprints' texts, 0 to 1. Two without phrases are equal."""
    return _likeness(*(np.frombuffer(bytes.fromhex(x), ">u4") for x in (a, b)))


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``fingerprint`` of every row, in one pass. Null and empty texts have an empty one."""
    rows = each_text(id_and_text(docs, id_column, text_column), "fingerprint string", lambda text: (fingerprint(text),))
    return rows.withColumnRenamed("id", id_column)


def _beside_next(docs: DataFrame) -> DataFrame:
    """Rows dealt out by ranges of ``id``, each range sorted and closed by a copy of the row that follows it.

    Ranges are cut at estimated quantiles. A copy has ``closing`` set; that of the last range is the first row of all.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("at", F.coalesce(F.col("id").cast("bigint"), F.lit(2**63 - 1)))
    count = docs.count() // _ROWS + 1
    cuts = docs.approxQuantile("at", [i / count for i in range(1, count)], 0.25 / count) if count > 1 else []
    ranges = Bucketizer(splits=[-np.inf, *sorted({*cuts, 0.0}), np.inf], inputCol="at", outputCol="range")
    docs = ranges.transform(docs)
    firsts = sorted(map(tuple, docs.groupBy("range").agg(F.min("at")).collect()))  # a row for each range
    before = [(at, firsts[i - 1][0]) for i, (_, at) in enumerate(firsts)]
    docs = docs.join(F.broadcast(spark.createDataFrame(before, "at bigint, before double")), "at", "left")
    places = F.array(F.struct("range", F.lit(False).alias("closing")), F.struct(F.col("before").alias("range"), F.lit(True).alias("closing")))
    placed = docs.select("id", "text", "at", F.inline(F.filter(places, lambda p: p["range"].isNotNull())))
    return placed.repartition(count // 4 + 1, "range").sortWithinPartitions("range", "closing", "at", "text")


def compare_after_edit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part: int = 4) -> DataFrame:
    """How well fingerprints tell an edited document from another one: each row's likeness to both.

    In the edited text, the last 1/``part`` of the characters, rounded down, give way to the first as many (or all) of
    the next document by id; the first follows the last. Columns: the id, ``n_chars``, ``edited_sha256`` of the edited
    text, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the next document.

    Ids are whole numbers. Null ids come last; rows with equal ids are in the order of their texts. Null texts are empty.
    A single row is its own next. Texts are shuffled once; a task holds two of them beside its current batch.
    """
    schema = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = ["id", *(n for n, _ in arrow_fields(schema))]
    types = [t for _, t in arrow_fields(f"id bigint, {schema}")]

    def compare(doc: tuple, following: tuple) -> tuple:
        number, text, phrases, hashes, smallest = doc
        cut = len(text) - len(text) // part
        ends = np.cumsum(np.fromiter(map(len, phrases), np.int64, len(phrases)))
        same = int(np.searchsorted(ends, cut, "right"))  # phrases before the edit
        edited = text[:cut] + following[1][:len(text) // part]
        new = list(parse(edited[ends[same - 1] if same else 0:], phrases[:same]))[same:]
        changed = _smallest(np.concatenate([hashes[:same], _hashes(new)]))
        return (number, len(text), hashlib.sha256(edited.encode()).hexdigest(), _as_text(smallest), _as_text(changed),
                _likeness(smallest, changed), _likeness(smallest, following[4]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            found = []
            for number, text, closing in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "closing"))):
                phrases = list(parse(text))
                hashes = _hashes(phrases)
                doc = (number, text, phrases, hashes, _smallest(hashes))
                if held:
                    found.append(compare(held, doc))
                held = None if closing else doc
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=names)

    rows = _beside_next(id_and_text(docs, id_column, text_column)).select("id", "text", "closing")
    return rows.withColumn("id", F.col("id").cast("bigint")).mapInArrow(apply, f"id bigint, {schema}").withColumnRenamed("id", id_column)
