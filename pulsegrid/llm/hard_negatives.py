"""Finds hard negatives: rows of another label that are nearly as close to an anchor as its nearest rows of the same label.

Closeness is the inner product of vectors of whole numbers. Vectors are turned by one random
rotation and coded by signs: a code of one bit per dimension, the length of the vector along its
code, then a code of what is left, and so on. Counts of common bits estimate an inner product, and
by the Cauchy-Schwarz inequality what no code holds bounds the error. Only pairs whose interval
reaches the wanted scores are multiplied out, so that the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pulsegrid.llm.vectors import matrix
from pulsegrid.session import run_dir

_LEVELS = 4         # codes of a row
_QUERY_BITS = 6     # bits of an anchor's turned entries
_ENTRIES = 2**21    # entries of the anchors searched at once, which are sent to every task
_TILE = (256, 1024)  # anchors and rows compared at once


def _rotation(size: int) -> np.ndarray:
    """The same random rotation everywhere, with zeros added to reach whole 64-bit words."""
    width = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0][:size]


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=-1))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of every vector (levels x words), and its length along each, that of all codes and that of what is left."""
    left = turned = vectors @ _rotation(vectors.shape[1])
    codes, along = [], []
    for _ in range(_LEVELS):
        codes.append(_words(left > 0))
        along.append(np.abs(left).mean(axis=1))
        left = left - along[-1][:, None] * np.where(left > 0, 1.0, -1.0)
    return np.stack(codes, axis=1), np.stack([*along, _lengths(turned - left), _lengths(left)], axis=1)


@dataclass
class Search:
    """Anchors and the scores that each wanted list of rows may have; lists of one anchor stand together."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray  # of each list, by position
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    size: int  # rows in a list

    def nearest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of each list among all the batches: list, row id and score."""
        turned = self.vectors @ _rotation(self.vectors.shape[1])
        lowest, steps = turned.min(axis=1), 2**_QUERY_BITS - 1
        step = np.maximum(turned.max(axis=1) - lowest, 1e-9) / steps
        cells = np.rint((turned - lowest[:, None]) / step[:, None]).astype(np.uint8)
        planes = np.stack([_words(cells >> b & 1) for b in range(_QUERY_BITS)], axis=1)
        near = lowest[:, None] + cells * step[:, None]
        query = (planes, lowest, step, near.sum(axis=1), _lengths(turned), _lengths(turned - near))

        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        floor = self.low.copy()  # scores that a list still takes
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            vectors = matrix(batch.column("vector"))
            codes = matrix(batch.column("codes")).view(np.uint64).reshape(len(ids), _LEVELS, -1)
            lengths = matrix(batch.column("lengths"))
            for start in range(0, len(ids), _TILE[1]):
                rows = slice(start, start + _TILE[1])
                found = [best]
                for first in range(0, len(self.ids), _TILE[0]):
                    found.append(self._tile(query, slice(first, first + _TILE[0]), floor, ids[rows], labels[rows],
                                            vectors[rows], codes[rows], lengths[rows]))
                best = self._top(*(np.concatenate(c) for c in zip(*found)))
                ends = np.flatnonzero(np.diff(best[0], append=-1))
                full = ends[np.bincount(best[0], minlength=len(self.low))[best[0][ends]] == self.size]
                floor[best[0][full]] = best[2][full]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["list", "id", "score"])

    def _top(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, -scores, lists))
        lists = lists[order]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        return lists[rank < self.size], ids[order][rank < self.size], scores[order][rank < self.size]

    def _tile(self, query: tuple, anchors: slice, floor: np.ndarray, ids: np.ndarray, labels: np.ndarray,
              vectors: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        planes, lowest, step, total, length, missed = (q[anchors] for q in query)
        lists = slice(*np.searchsorted(self.anchor, [anchors.start, anchors.stop]))
        at = self.anchor[lists] - anchors.start
        low, high = np.full(len(length), np.inf), np.full(len(length), -np.inf)
        np.minimum.at(low, at, floor[lists])
        np.maximum.at(high, at, self.high[lists])

        estimate = np.zeros((len(length), len(ids)))
        for level in range(_LEVELS):
            common = np.zeros(estimate.shape, np.int32)
            for bit in range(_QUERY_BITS):
                for word in range(codes.shape[2]):
                    common += np.bitwise_count(planes[:, None, bit, word] & codes[None, :, level, word]).astype(np.int32) << bit
            ones = np.bitwise_count(codes[:, level]).sum(axis=1)
            estimate += lengths[:, level] * (2 * (lowest[:, None] * ones + step[:, None] * common) - total[:, None])
        # What the row's codes lack times the anchor, and what the anchor's bits lack times the row's codes; then rounding.
        error = length[:, None] * lengths[:, -1] + missed[:, None] * lengths[:, -2]
        error += 1e-9 * length[:, None] * (lengths[:, -1] + lengths[:, -2]) + 1e-6
        wanted = (estimate + error >= low[:, None]) & (estimate - error <= high[:, None])
        wanted &= (self.labels[anchors, None] == labels) == self.same_label
        wanted &= self.ids[anchors, None] != ids
        a, r = np.nonzero(wanted)
        scores = np.einsum("ij,ij->i", self.vectors[anchors][a], vectors[r])

        # Every pair once for each of the anchor's lists.
        first, count = np.searchsorted(at, np.arange(len(length))), np.bincount(at, minlength=len(length))
        pair = np.repeat(np.arange(len(a)), count[a])
        which = lists.start + first[a[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(count[a]) - count[a], count[a])
        kept = (scores[pair] >= floor[which]) & (scores[pair] <= self.high[which])
        return which[kept], ids[r[pair[kept]]], scores[pair[kept]]


def _search(rows: DataFrame, search: Search) -> DataFrame:
    """The best rows of each list over the whole table, ranked from 1; no task sends more than a list's size for each."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    found = rows.mapInArrow(lambda batches: shared.value.nearest(batches), "list bigint, id bigint, score bigint")
    order = Window.partitionBy("list").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.size)


def _encoded(rows: DataFrame) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, lengths = encode(matrix(batch.column("vector")).astype(float))
                flat = [pa.array(list(x.reshape(len(x), -1))) for x in (codes.view(np.int64), lengths)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *flat], names=[*batch.schema.names, "codes", "lengths"])

    return rows.mapInArrow(apply, "id bigint, label bigint, vector array<bigint>, codes array<bigint>, lengths array<double>")


def mine_hard_negatives(
    rows: DataFrame,
    anchors: str = "id % 50 = 0",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels scoring a little less.

    ``rows`` has ``id``, ``label`` and ``vector``, an array of longs; further columns are ignored. The condition
    ``anchors`` chooses rows by these columns. A row's score is its inner product with the anchor; equal ones go by
    the smaller id. An anchor's positives are its first ``positives`` other rows of the same label; for each, the
    first ``negatives`` rows of other labels whose score is between the two percentages of the positive's are returned.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part if a column or an entry is null, if their length isn't the most common one (the longest of
    these), or if their squared length exceeds a long. Repeated rows count one by one, but never as other rows of
    an anchor with their id. An empty table, or a single label, gives no rows.

    Each block of anchors is compared with all rows, twice; codes, vectors and results are written to the shared folder.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "hard-negatives")
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usable = rows.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector").where(
        (squared < 2.0**62) & F.col("id").isNotNull() & F.col("label").isNotNull())
    sizes = usable.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    size = (sizes.orderBy(F.desc("count"), F.desc("size")).first() or [0])[0]
    _encoded(usable.where(F.size("vector") == size)).write.parquet(f"{folder}/rows")
    coded = spark.read.parquet(f"{folder}/rows")

    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found/block=-1")
    chosen = coded.where(anchors).select("id", "label", "vector").toLocalIterator()
    number = 0
    while block := list(islice(chosen, max(1, _ENTRIES // (size or 1)))):
        _mine_block(coded, block, positives, negatives, window).write.parquet(f"{folder}/found/block={number}")
        number += 1
    return spark.read.schema(schema).parquet(f"{folder}/found").drop("block")


def _mine_block(coded: DataFrame, block: list[Row], positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    ids, labels, vectors = (np.array([r[i] for r in block], np.int64) for i in range(3))
    count = len(block)
    every = Search(ids, labels, vectors, np.arange(count), np.full(count, -2**62), np.full(count, 2**62), True, positives)
    near = _search(coded, every).toArrow().sort_by([("list", "ascending"), ("rank", "ascending")])  # a few for each anchor
    anchor, positive, score = (near[c].to_numpy() for c in ("list", "id", "score"))
    low, high = -(-window[0] * score // 100), window[1] * score // 100
    possible = np.flatnonzero(low <= high)
    anchor, positive, score, low, high = (x[possible] for x in (anchor, positive, score, low, high))
    found = _search(coded, Search(ids, labels, vectors, anchor, low, high, False, negatives))
    lists = coded.sparkSession.createDataFrame(
        pa.table({"list": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
    return found.join(F.broadcast(lists), "list").select(  # a few rows for each anchor of the block
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
