"""Shared lines, near duplicates and benchmark passages against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import line_index
from pulsegrid.llm.components import connected_components
from pulsegrid.llm.decontamination import HammingIndex, find_passages, too_short
from pulsegrid.llm.line_index import PerfectHash, drop_shared_lines
from pulsegrid.llm.near_duplicates import JoinRule, choose_bands, link_similar
from tests.llm.odd_rows import no_docs, odd_docs


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    for n in (0, 1, 2, 5000):
        places = PerfectHash(keys[:n])
        assert sorted(places(keys[:n]).tolist()) == list(range(n))


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 0], ids=["sent to tasks", "asked in shards"])
def test_shared_lines(spark, max_index_bytes):
    shared = "This line stands on very many pages of the site."
    assert len(shared) >= 40
    texts = [f"own {i}\n {shared.upper()}\t\r\n{'é' * 39}" for i in range(5)] + [None, "", "\n\n", "x" * 300_000]
    rows = drop_shared_lines(odd_docs(spark, texts), max_index_bytes=max_index_bytes).orderBy("row.doc_id").collect()
    assert [r.n_dropped for r in rows] == [1, 1, 1, 1, 0, 0, 0, 0, 0]  # the last document with the line keeps it
    assert [r.n_lines for r in rows] == [3] * 5 + [1, 1, 3, 1]
    assert rows[0].kept_text == f"own 0\n{'é' * 39}" and rows[4].kept_text == texts[4] and rows[7].kept_text == "\n\n"
    assert rows[0].row.value == "x" and rows[5].row.text is None
    assert drop_shared_lines(no_docs(spark), max_index_bytes=max_index_bytes).count() == 0


def test_shared_lines_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(line_index, "_SHARD_KEYS", 7)
    monkeypatch.setattr(line_index, "_PROBES", 20)
    rng = random.Random(1)
    lines = [f"{i:02} {'shared line of several pages ' * 2}" for i in range(60)]  # none is a part of another
    docs = odd_docs(spark, ["\n".join([lines[0], *rng.choices(lines, k=6), f"{i} own line"]) for i in range(150)]).repartition(3)
    one, many = ({r.row.doc_id: r.kept_text for r in drop_shared_lines(docs, max_index_bytes=size).collect()} for size in (1 << 20, 0))
    assert one == many and sum(lines[0] in text for text in one.values()) == 1


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 0], ids=["sent to tasks", "asked in shards"])
def test_shared_lines_of_null_and_repeated_ids(spark, max_index_bytes):
    shared, nameless = "This line stands on very many pages of the site.", "This line stands only on pages without an id."
    own = "A line that no other page has, whatever its id is: "
    last = 2**60 + 1
    texts = [(None, f"{own}{i}\n" * i + f"{shared}\n{nameless}") for i in range(5)]
    texts += [(7, f"{shared}\n{own}a"), (7, f"{own}b\n{shared}"), (last, f"{own}c\n{shared}"), (last, f"{shared}\n{own}d")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    got = {r.row.text: (r.n_dropped, r.kept_text) for r in drop_shared_lines(docs, max_index_bytes=max_index_bytes).collect()}
    for doc_id, text in texts:
        left = [x for x in text.split("\n") if doc_id == last or x not in (shared, nameless)]
        assert got[text] == (text.count("\n") + 1 - len(left), "\n".join(left))


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


def changed(rng, text, times):
    text = list(text)
    for _ in range(times):
        at = rng.randrange(len(text))
        text[at:at + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return text


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def alike(a, b):
    return len(a & b) >= 0.8 * len(a | b) if a and b else False


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_links_by_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "one two", "One  two", "three"]
    for size in (1, 2, 3, 40):
        for _ in range(4):
            base = words(rng, rng.randint(40, 120))
            texts += [" ".join(changed(rng, base, rng.randint(0, 2))) for _ in range(size)]
    texts += texts[-3:]
    sets = [shingles(t) for t in texts]
    links = [{j for j, b in enumerate(sets) if j != i and alike(a, b)} for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in own)]) for i, own in enumerate(links)]
    for block in (400, 7):  # blocks of seven split the large groups
        rows = link_similar(odd_docs(spark, texts), rule=JoinRule(recall=0.999999, max_hashes=256, block=block)).orderBy("doc_id").collect()
        assert [r.n_links for r in rows] == list(map(len, links))
        assert [r.class_id - 1 for r in rows] == root
    assert link_similar(no_docs(spark)).count() == 0


def test_one_id_with_several_texts(spark):
    rng = random.Random(2)
    a, b = (" ".join(words(rng, 60)) for _ in range(2))
    rows = spark.createDataFrame([(7, a), (7, b), (7, b), (9, a + " more"), (3, b + " more"), (8, "alone")], "doc_id bigint, text string")
    got = sorted(map(tuple, link_similar(rows).collect()))
    assert got == [(3, 3, 2), (7, 3, 2), (7, 3, 2), (7, 7, 1), (8, 8, 0), (9, 7, 1)]


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(100)] + [(205, 203), (203, 209), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(1, 101)} | {205: 203, 209: 203}


def test_hamming_index_is_complete():
    rng = np.random.default_rng(5)
    own = rng.integers(0, 2**64, 50, np.uint64)
    asked = np.concatenate([own ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (k, 50), np.uint64), axis=0) for k in (1, 2, 3, 5)])
    at, found = HammingIndex(own, np.arange(50), np.zeros(50, int)).near(asked, 3)
    close = np.bitwise_count(asked[:, None] ^ own[None, :]) <= 3
    assert sorted(zip(at.tolist(), found.tolist())) == sorted(map(tuple, np.argwhere(close).tolist()))


def test_passages_by_brute_force(spark):
    rng = random.Random(8)
    items = [words(rng, n) for n in (5, 6, 7, 8, 9, 15, 22, 38, 48, 49, 60, 140)]
    texts = [None, "", "one two"] + [
        " ".join(words(rng, rng.randint(0, 40)) + changed(rng, rng.choice(items), rng.randint(0, 3)) + words(rng, rng.randint(0, 40)))
        for _ in range(300)]
    expected = set()
    for d, text in enumerate(texts, 1):
        w = (text or "").split()
        for k, item in enumerate(items):
            own = shingles(" ".join(item))
            if any(alike(own, shingles(" ".join(w[s:s + len(item)]))) for s in range(max(1, len(w) - len(item) + 1))):
                expected.add((d, k))
    table = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(98, None), (99, "")], "item_id bigint, text string")
    found = find_passages(odd_docs(spark, texts), table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) > 100
    assert {i for _, i in expected} == set(range(len(items)))
    assert [r.item_id for r in too_short(table.union(spark.createDataFrame([(97, "a b c d")], table.schema))).orderBy("item_id").collect()] == [97, 98, 99]
    assert find_passages(no_docs(spark), table).count() == 0
    assert find_passages(odd_docs(spark, texts), table.limit(0)).count() == 0
