"""Joins texts whose sets of five-word shingles are alike (Jaccard similarity), by MinHash banding.

Documents that agree on all rows of a band become candidates; the numbers of
bands and rows follow from the recall wanted at the threshold. Candidates are
compared on their full sets. Equal sets are one text here, and large groups
are compared in blocks, so copies and near copies never become a list of pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components
from pulsegrid.llm.rows import each_group, each_text, id_and_text
from pulsegrid.llm.shingles import shingle_hashes, word_hashes
from pulsegrid.session import shared_dir

_COLUMNS = 4096


@dataclass(frozen=True)
class JoinRule:
    """Similarity of a link, words in a shingle, and the share of links at the threshold that banding must find.

    ``block`` is the number of texts of a bucket that are compared with as many others at once.
    """

    similarity: float = 0.8
    shingle: int = 5
    recall: float = 0.999
    max_hashes: int = 128
    block: int = 400


def choose_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the most rows for which few enough bands reach the recall.

    A band of r rows agrees with probability s ** r, so b bands miss a link with (1 - s ** r) ** b.
    More rows make fewer false candidates.
    """
    choice = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows))
        if bands * rows <= max_hashes:
            choice = bands, rows
    if choice is None:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall}")
    return choice


def minhash(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions x -> x * factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _COLUMNS):
        np.minimum(least, (factors[:, None] * shingles[None, start:start + _COLUMNS]).min(axis=1), out=least)
    return least


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common. Elements of a single set are left out of the product."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renumbered = np.cumsum(times > 1) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times[column] > 1
    row, column = row[common], renumbered[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[row[part], column[part] - start] = 1
        total += has @ has.T
    return total


def compare_block(group: dict[str, list], rule: JoinRule) -> list[tuple]:
    """Links within one part of a bucket: rows of a text, the documents it gains as links, and one linked text.

    The linked text is the smallest id that links reach within the part. Pairs that an
    earlier bucket has too are counted there.
    """
    ids, first = np.unique(np.array(group["rep"]), return_index=True)
    if len(ids) < 2:
        return []
    get = lambda name: [group[name][i] for i in first]
    sets = [np.unique(shingle_hashes(word_hashes(t), rule.shingle)) for t in get("text")]
    n = np.array([len(s) for s in sets])
    both = shared_counts(sets)
    linked = both >= rule.similarity * (n[:, None] + n[None, :] - both) - 1e-3
    side = np.array(get("side"))
    left, right = group["left"][0], group["right"][0]
    if left != right:
        linked &= side[:, None] != side[None, :]
    buckets = np.array(get("buckets"))
    own = group["bucket"][0]
    for earlier in buckets.T:
        if (earlier == own).all():
            break
        linked &= (earlier[:, None] != earlier[None, :]) | (earlier[:, None] == 0)
    np.fill_diagonal(linked, False)
    gained = linked @ np.array(get("copies"))
    root = np.arange(len(ids))
    while True:
        near = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
        if (near == root).all():
            break
        root = near
    return [(int(ids[i]), int(gained[i]), int(ids[root[i]])) for i in np.flatnonzero(linked.any(axis=1))]


def link_similar(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rule: JoinRule | None = None
) -> DataFrame:
    """Link each document with all others that are similar enough: one row per input row.

    Columns: the id; ``class_id``, the smallest id of all documents that links connect;
    ``n_links``, the number of documents linked to this one, copies included. Texts under five
    words are one shingle. Null texts and texts without a word link to nothing. Ids are
    integers and not null. Other columns are ignored; a repeated row counts as a copy, and different
    texts under one id are texts of their own.
    """
    rule = rule or JoinRule()
    shared_dir(docs.sparkSession)  # checkpoint() needs the cluster's shared folder
    bands, rows = choose_bands(rule.similarity, rule.recall, rule.max_hashes)
    factors = np.random.default_rng(1).integers(0, 2**64, bands * rows, np.uint64, endpoint=False) | np.uint64(1)

    def signature(text: str) -> tuple:
        shingles = np.unique(shingle_hashes(word_hashes(text), rule.shingle))
        if not len(shingles):
            return None, None
        least = minhash(shingles, factors).reshape(bands, rows)
        keys = [xxhash.xxh3_64_intdigest(band.tobytes()) - 2**63 for band in least]
        return xxhash.xxh3_128_digest(shingles.tobytes()), keys

    texts = id_and_text(docs, id_column, text_column).withColumns({"id": F.col("id").cast("bigint"), "hash": F.xxhash64("text")})
    signed = each_text(texts, "content binary, bands array<bigint>", signature, kept=("id", "hash")).checkpoint()

    # One text stands for all documents with the same shingles. It gets a number, as an id can have several texts.
    distinct = (
        signed.where("content IS NOT NULL").groupBy("content")
        .agg(F.min(F.struct("id", "hash")).alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"))
        .select(F.monotonically_increasing_id().alias("rep"), "content", "first.id", "first.hash", "copies", "bands").checkpoint()
    )
    entries = distinct.select("rep", "id", "hash", "copies", F.posexplode("bands").alias("band", "key"))
    # Buckets with the same members are compared once, as the first of their bands.
    buckets = (
        entries.groupBy("band", "key")
        .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("rep")).alias("a"), F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("b"))
        .where("size > 1")
        .groupBy("size", "a", "b").agg(F.min(F.struct("band", "key")).alias("first"))
        .select("first.band", "first.key", "size")
    )
    bucket_of = F.xxhash64("band", "key")
    members = (
        entries.join(buckets, ["band", "key"])
        .groupBy("rep", "id", "hash", "copies").agg(F.collect_list(F.struct("band", bucket_of.alias("bucket"), "size")).alias("found"))
    )
    by_band = F.map_from_entries(F.transform("found", lambda x: F.struct(x["band"], x["bucket"])))
    found_in = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.coalesce(F.try_element_at(by_band, i), F.lit(0).cast("bigint")))
    # A bucket of several blocks is compared in parts of two blocks each, in which every pair of texts meets.
    blocks = F.ceil(F.col("f.size") / rule.block).cast("int")
    parts = (
        members.join(texts, ["id", "hash"])
        .select("rep", "copies", "text", found_in.alias("buckets"), F.explode("found").alias("f"))
        .withColumn("side", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("rep", "copies", "text", "buckets", "side", F.col("f.bucket").alias("bucket"),
                F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"))
        .withColumn("part", F.concat_ws(":", "bucket", "left", "right"))
    )
    linked = each_group(parts, "part", "rep bigint, gained bigint, root bigint", lambda group: compare_block(group, rule)).checkpoint()
    links = linked.groupBy("rep").agg(F.sum("gained").alias("gained"))
    roots = connected_components(linked.select("rep", "root")).withColumnRenamed("node", "rep")
    rooted = distinct.join(roots, "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("class_id"))
    classes = rooted.join(links, "rep", "left").join(smallest, "root").select(
        "content", "copies", "class_id", F.coalesce("gained", F.lit(0)).alias("gained"))
    return signed.join(classes, "content", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.col("gained"), F.lit(0)).alias("n_links"),
    )
