"""Removes lines that many documents share, through a sharded minimal perfect hash of those lines.

Frequent lines are found by their 128-bit hashes. A minimal perfect hash gives
each of them its own place in plain arrays: one of fingerprints, one of the
number of documents with the line, one of the document that keeps it. Documents
look their lines up there and stay where they are; no line text is shuffled.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.rows import each_batch, each_text, id_and_text
from pulsegrid.session import shared_dir

_SHARD_KEYS = 200_000
_PROBES = 1_000_000  # lines looked up in one shard at once
_ENTRY_BYTES = 28


@dataclass(frozen=True)
class LineRule:
    """Which lines go: keys of at least ``min_chars`` characters in at least ``min_documents`` documents."""

    min_chars: int = 40
    min_documents: int = 5


def line_key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Two 64-bit hashes of a line's key, or None if the key is too short.

    The key is the line without ASCII white space at its ends and with A-Z in lower case.
    """
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    digest = hashlib.blake2b(key, digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def frequent_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Hashes (``place``, ``check``) of lines in enough documents, their number ``n`` and largest id ``keeper``.

    ``docs`` has ``id`` and ``text``. Counts combine before the shuffle, so that a line
    in a third of all documents is a few rows.
    """
    def keys(text: str) -> tuple:
        found = {line_key(line, rule.min_chars) for line in text.encode().split(b"\n")} - {None}
        return [k[0] for k in found], [k[1] for k in found]

    # A line that only rows without an id have is kept by none. Any value says so, and a null would turn other ids into floats.
    nobody = F.lit("0").try_cast(dict(docs.dtypes)["id"])
    return (
        each_text(docs, "place array<bigint>, check array<bigint>", keys)
        .select("id", F.explode(F.arrays_zip("place", "check")).alias("k"))
        .groupBy("k.place", "k.check").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("id"), nobody).alias("keeper"))
        .where(F.col("n") >= rule.min_documents)
    )


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A new 64-bit hash of each key for each seed (the finaliser of splitmix64)."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: each gets its own number below their count.

    Level by level, keys hash to bits of an array about as long as the keys left. A key
    alone on its bit stays there; the others go on to the next level. A key's number is the
    count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.unique(keys)
        self.levels: list[np.ndarray] = []
        self.sizes: list[int] = []
        while len(keys):
            bits = len(keys) + len(keys) // 2 + 64
            at = _mixed(keys, len(self.levels)) % np.uint64(bits)
            alone = np.bincount(at.astype(np.int64), minlength=bits) == 1
            self.sizes.append(bits)
            self.levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[at.astype(np.int64)]]
        ones = [np.bitwise_count(level).astype(np.int64) for level in self.levels]
        before = np.cumsum([0, *(n.sum() for n in ones)])
        self.ranks = [(np.cumsum(n) - n + b).astype(np.int64) for n, b in zip(ones, before)]
        self.n = int(before[-1])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for keys it wasn't built from."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for depth, (bits, level, rank) in enumerate(zip(self.sizes, self.levels, self.ranks)):
            at = (_mixed(keys[left], depth) % np.uint64(bits)).astype(np.int64)
            byte, bit = level[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            found[left[hit]] = (rank[at >> 3] + below)[hit]
            left = left[~hit]
        return found


@dataclass
class Shard:
    """The frequent lines of one shard: their perfect hash and the arrays it points into."""

    places: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray


def build_shard(place: np.ndarray, check: np.ndarray, n: np.ndarray, keeper: np.ndarray) -> Shard:
    keys = place.astype(np.int64).view(np.uint64)
    places = PerfectHash(keys)
    arrays = np.zeros(places.n, np.int64), np.zeros(places.n, np.int32), np.zeros(places.n, keeper.dtype)
    at = places(keys)
    for array, values in zip(arrays, (check, n, keeper)):
        array[at] = values
    return Shard(places, *arrays)


class LineIndex:
    """All shards; says which document keeps a line, or None for a line that isn't frequent."""

    def __init__(self, shards: dict[int, Shard], n_shards: int):
        self.shards = shards
        self.n_shards = n_shards

    def keepers(self, keys: list[tuple[int, int] | None]) -> list[int | None]:
        out: list[int | None] = [None] * len(keys)
        asked = [i for i, k in enumerate(keys) if k is not None]
        place = np.array([keys[i][0] for i in asked], np.int64)
        check = np.array([keys[i][1] for i in asked], np.int64)
        shard_of = place % self.n_shards
        for number in np.unique(shard_of):
            if (shard := self.shards.get(int(number))) is None:
                continue
            own = np.flatnonzero(shard_of == number)
            at = shard.places(place[own].view(np.uint64))
            known = (at >= 0) & (shard.fingerprints[at] == check[own])
            for i, a in zip(own[known], at[known]):
                out[asked[i]] = shard.keepers[a].item()
        return out


def build_index(lines: DataFrame, n_lines: int) -> LineIndex:
    """Build each shard in its own Spark task and gather them; the caller has checked their size."""
    n_shards = n_lines // _SHARD_KEYS + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        shard = build_shard(*(rows[c].to_numpy() for c in ("place", "check", "n", "keeper")))
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "data": [pickle.dumps(shard)]})

    built = lines.withColumn("shard", F.pmod("place", F.lit(n_shards))).groupBy("shard").applyInPandas(
        build, "shard bigint, data binary")
    return LineIndex({r.shard: pickle.loads(r.data) for r in built.toLocalIterator()}, n_shards)


def _looked_up(lines: DataFrame, probes: DataFrame, n_lines: int) -> DataFrame:
    """``number`` and ``line`` of the probes that another document keeps, found by sending each to the shard of its line.

    Shards that many lines ask for, as one line can stand in a third of all documents, are built several times
    and share the work.
    """
    n_shards = F.lit(n_lines // _SHARD_KEYS + 1)
    shard = F.pmod("place", n_shards).alias("shard")
    asked = probes.groupBy(shard).agg(F.ceil(F.count(F.lit(1)) / _PROBES).alias("copies"))  # a row for each shard

    def find(_key: tuple, own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asking):
            return pd.DataFrame({"number": [], "line": []})
        built = build_shard(*(own[c].to_numpy() for c in ("place", "check", "n", "keeper")))
        at = built.places(asking["place"].to_numpy().view(np.uint64))
        known = (at >= 0) & (built.fingerprints[at] == asking["check"].to_numpy())
        known &= ~(asking["named"].to_numpy() & (built.keepers[at] == asking["id"].to_numpy()))
        return asking.loc[known, ["number", "line"]]

    shards = lines.select(shard, "*").join(F.broadcast(asked), "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    sent = probes.select(shard, "*").join(F.broadcast(asked), "shard").withColumn("copy", F.pmod(F.xxhash64("number"), "copies")).drop("copies")
    return shards.groupBy("shard", "copy").cogroup(sent.groupBy("shard", "copy")).applyInPandas(find, "number bigint, line bigint")


def drop_shared_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: LineRule | None = None,
    max_index_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove lines that many documents share from all but the document with the largest id.

    One row per input row: the input's columns as ``row``, its ``n_lines`` before, ``n_dropped``,
    and the lines left, joined by line feeds, as ``kept_text``. A null or empty text is one
    empty line. Each row counts as a document; copies of the row with the largest id all keep
    the line. Rows with a null id keep nothing that others share.

    The index of frequent lines goes to every task if it takes at most ``max_index_bytes``.
    Of a larger one, each shard stays in a task of its own, to which the lines' hashes are sent; for
    that, the rows are numbered and written to the checkpoint folder. Both ways give the same result.
    """
    rule = rule or LineRule()
    shared_dir(docs.sparkSession)  # checkpoint() needs the cluster's shared folder
    texts = id_and_text(docs, id_column, text_column, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    frequent = frequent_lines(texts.select("id", "text"), rule).checkpoint()
    n_lines = frequent.count()
    columns = "n_lines bigint, n_dropped bigint, kept_text string"
    if n_lines * _ENTRY_BYTES <= max_index_bytes:
        index = docs.sparkSession.sparkContext.broadcast(build_index(frequent, n_lines))

        def probe(texts: list[str], ids: list) -> Iterator[tuple]:
            split = [text.encode().split(b"\n") for text in texts]
            keepers = iter(index.value.keepers([line_key(x, rule.min_chars) for lines in split for x in lines]))
            for lines, own in zip(split, ids):
                yield _without(lines, {i for i, k in enumerate(islice(keepers, len(lines))) if k is not None and k != own})

        return each_batch(texts, columns, probe, kept=("row",), inputs=("text", "id"))

    def keys(text: str) -> tuple:
        found = [(i, k) for i, line in enumerate(text.encode().split(b"\n")) if (k := line_key(line, rule.min_chars))]
        return [i for i, _ in found], [k[0] for _, k in found], [k[1] for _, k in found]

    # Ids can be null or repeated. Numbers tell rows apart, and stay the same only once they are written out.
    numbered = texts.select("row", F.monotonically_increasing_id().alias("number")).checkpoint()
    texts = id_and_text(numbered, f"row.`{id_column}`", f"row.`{text_column}`", F.col("row"), F.col("number"))
    nobody = F.lit("0").try_cast(dict(texts.dtypes)["id"])
    probes = (
        each_text(texts, "line array<bigint>, place array<bigint>, check array<bigint>", keys, kept=("number", "id"))
        .select("number", F.col("id").isNotNull().alias("named"), F.coalesce("id", nobody).alias("id"), F.inline(F.arrays_zip("line", "place", "check")))
        .checkpoint()
    )
    dropped = _looked_up(frequent, probes, n_lines).groupBy("number").agg(F.collect_set("line").alias("dropped"))
    marked = texts.join(dropped, "number", "left")
    return each_batch(
        marked, columns, lambda texts, dropped: (_without(t.encode().split(b"\n"), set(d or ())) for t, d in zip(texts, dropped)),
        kept=("row",), inputs=("text", "dropped"))


def _without(lines: list[bytes], dropped: set[int]) -> tuple[int, int, str]:
    return len(lines), len(dropped), b"\n".join(x for i, x in enumerate(lines) if i not in dropped).decode()
