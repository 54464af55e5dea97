"""Finds passages of benchmark items inside documents.

Windows slide over each document, as long as the items, and get a SimHash
fingerprint of their five-word shingles. Fingerprints that differ from an
item's in at most three bits are found through four blocks of 16 bits, one of
which must then be equal. What is found is verified on the shingles themselves.

A passage that is similar enough to an item holds part of it unchanged. How
long that part is at least follows from the threshold, and windows have that
length: of items below 49 words nearly all of it, of longer ones, where one
changed word leaves enough, a half. So no passage is missed for its changes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.rows import id_and_text
from pulsegrid.llm.shingles import shingle_hashes, word_hashes

_BITS, _BLOCK_BITS = 64, 16
_GRID = 2  # windows start at every second word; every word would take four times the work
_CHUNK = 3 << 14


@dataclass(frozen=True)
class MatchRule:
    """Similarity from which a window is a copy, words in a shingle, and items searched at once.

    Items under ``min_words`` words must be repeated unchanged, and those under ``shingle`` words aren't
    searched (see :func:`too_short`): chance repeats them. ``radius`` is the largest Hamming distance
    that the index guarantees to find; at most 3.
    """

    similarity: float = 0.8
    shingle: int = 5
    min_words: int = 8
    radius: int = 3
    items_at_once: int = 50_000


def unchanged_shingles(n: int, rule: MatchRule) -> int:
    """Neighbouring shingles that an equally long passage must share with an item of ``n`` shingles.

    At similarity s, of two sets of n shingles at most n (1 - s) / (1 + s) can differ. A change
    inside the passage costs ``shingle`` of them and splits the rest in two.
    """
    lost = int(n * (1 - rule.similarity) / (1 + rule.similarity) + 1e-9)
    return -(-(n - lost) // (lost // rule.shingle + 1))


def window_fingerprints(shingles: np.ndarray, sizes: list[int], step: int) -> dict[int, np.ndarray]:
    """SimHash fingerprints of the windows of each size that start at multiples of ``step``.

    A bit is set where more than half of the window's shingles have it. Sums over blocks of
    ``step`` shingles are added up once, so each window costs one difference of two sums.
    """
    blocks = len(shingles) // step
    bits = np.unpackbits(shingles[:blocks * step].view(np.uint8)).reshape(blocks, step, _BITS)
    sums = np.zeros((blocks + 1, _BITS), np.uint16)
    np.cumsum(bits.sum(axis=1, dtype=np.uint16), axis=0, out=sums[1:], dtype=np.uint16)  # differences survive overflow
    return {
        size: np.packbits(sums[size // step:] - sums[:len(sums) - size // step] > size // 2, axis=1).view(np.uint64)[:, 0]
        for size in sizes if size // step <= blocks
    }


@dataclass
class HammingIndex:
    """Fingerprints of one window size, by each of their blocks, with the item and offset they come from."""

    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    def __post_init__(self) -> None:
        parts = self.prints.view(np.uint16).reshape(len(self.prints), -1)
        self.order = [np.argsort(p, kind="stable") for p in parts.T]
        self.values = [p[o] for p, o in zip(parts.T, self.order)]
        self.present = [np.zeros(1 << _BLOCK_BITS, bool) for _ in self.values]
        for present, values in zip(self.present, self.values):
            present[values] = True

    def near(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a position in ``prints`` and one in the index that differ in at most ``radius`` bits."""
        pairs = []
        for part, order, values, present in zip(prints.view(np.uint16).reshape(len(prints), -1).T, self.order, self.values, self.present):
            asked = np.flatnonzero(present[part])
            first, last = (np.searchsorted(values, part[asked], side) for side in ("left", "right"))
            n = last - first
            own = order[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
            at = np.repeat(asked, n)
            close = np.bitwise_count(prints[at] ^ self.prints[own]) <= radius
            pairs.append(np.stack([at[close], own[close]]))
        at, own = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return at, own


class ItemIndex:
    """Shingles of the items, and a Hamming index for each window size."""

    def __init__(self, items: list[tuple[int, str]], rule: MatchRule):
        self.rule = rule
        self.items: list[tuple[int, np.ndarray]] = []
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        self.short: dict[int, list[int]] = {}  # short items by their first shingle
        for item_id, text in items:
            words = word_hashes(text or "")
            if len(words) < rule.shingle:
                continue
            shingles = shingle_hashes(words, rule.shingle)
            if len(words) < max(rule.min_words, rule.shingle + _GRID):
                self.short.setdefault(int(shingles[0]), []).append(len(self.items))
                self.items.append((item_id, shingles))
                continue
            # One shingle less lets a window on the grid begin inside the unchanged part.
            size = (unchanged_shingles(len(shingles), rule) - _GRID + 1) // _GRID * _GRID
            starts = [window_fingerprints(shingles[o:o + size], [size], 1)[size] for o in range(len(shingles) - size + 1)]
            found.setdefault(size, []).append((np.concatenate(starts), len(self.items)))
            self.items.append((item_id, shingles))
        self.sizes = {
            size: HammingIndex(
                np.concatenate([p for p, _ in own]),
                np.repeat([i for _, i in own], [len(p) for p, _ in own]),
                np.concatenate([np.arange(len(p)) for p, _ in own]))
            for size, own in found.items()
        }

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """Items, places of windows in ``shingles`` that are like one of the item's, and where that begins in the item."""
        found = set()
        if self.short:
            places = np.flatnonzero(np.isin(shingles, np.fromiter(self.short, np.uint64)))
            found = {(item, int(place), 0) for place in places for item in self.short[int(shingles[place])]}
        longest = max(self.sizes, default=0)
        for start in range(0, len(shingles), _CHUNK):
            part = shingles[start:start + _CHUNK + longest]
            for size, prints in window_fingerprints(part, list(self.sizes), _GRID).items():
                index = self.sizes[size]
                at, own = index.near(prints, self.rule.radius)
                found.update(zip(index.item[own].tolist(), (start + at * _GRID).tolist(), index.offset[own].tolist()))
        return found

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, float, int]]:
        """Copies of items in texts: number of the text, item id, best similarity, and the word at which that begins."""
        shingles = [shingle_hashes(word_hashes(t), self.rule.shingle) for t in texts]
        bounds = np.cumsum([0, *map(len, shingles)])
        tried, best = set(), {}
        for item, place, offset in self.candidates(np.concatenate(shingles)):
            text = int(np.searchsorted(bounds, place, "right")) - 1
            own, wanted = shingles[text], self.items[item][1]
            # Words added or left out before the window move the start.
            slack = len(wanted) // 10 // self.rule.shingle + 1
            for shift in range(-slack, slack + 1):
                start = max(0, min(place - bounds[text] - offset + shift, len(own) - len(wanted)))
                if (text, item, start) in tried:
                    continue
                tried.add((text, item, start))
                alike = similarity(own[start:start + len(wanted)], wanted)
                if alike >= self.rule.similarity:
                    best[text, item] = max(best.get((text, item), (0.0, 0)), (alike, -int(start)))
        for (text, item), (alike, start) in sorted(best.items()):
            yield text, self.items[item][0], alike, -start


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs as often as it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / (x | y).total()


def too_short(items: DataFrame, text_column: str = "text", rule: MatchRule | None = None) -> DataFrame:
    """Items that :func:`find_passages` doesn't search, as they have less words than a shingle."""
    n_words = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return items.where(n_words < (rule or MatchRule()).shingle)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    rule: MatchRule | None = None,
) -> DataFrame:
    """Documents that hold a copy of an item: one row per document row and item.

    Columns: the ids of both, the ``similarity`` of the best window and its ``start_word``.
    Items are read in blocks of ``rule.items_at_once``, each searched in one pass over all
    documents without a shuffle, so that their index stays small. Null and empty texts and
    items match nothing. Other columns are ignored; repeated rows each get their rows.
    """
    rule = rule or MatchRule()
    texts = id_and_text(docs, id_column, text_column)
    kind = dict(texts.dtypes)["id"]
    context = docs.sparkSession.sparkContext
    rows = items.select(F.col(item_id_column).cast("bigint"), item_text_column).toLocalIterator()

    def search(index) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.value.matches(batch.column("text").to_pylist())) if batch.num_rows else []
                text, item, alike, start = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(alike, pa.float64()), pa.array(start, pa.int64())],
                    names=["id", "item", "similarity", "start_word"])

        return texts.mapInArrow(find, f"id {kind}, item bigint, similarity double, start_word bigint")

    blocks = [search(context.broadcast(ItemIndex(list(block), rule))) for block in batched(rows, rule.items_at_once)]
    found = reduce(DataFrame.union, blocks) if blocks else search(context.broadcast(ItemIndex([], rule)))
    return found.withColumnsRenamed({"id": id_column, "item": item_id_column})
