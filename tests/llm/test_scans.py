"""Secret and personal-data scans against Python's re module. All credentials and personal data here are made up."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsegrid.llm.disclosure import DisclosureRule, disclosing_words, personal_data_digests, personal_spans, sanitise
from pulsegrid.llm.secrets import peak_entropy, scan_secrets, secret_digests
from tests.llm.odd_rows import no_docs, odd_docs

SECRETS = {
    "assign": r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|passwd|SECRET|secret|[tT]oken|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def passes(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    return {
        "assign": lambda: len(m[2]) >= 12, "access": lambda: len(m[0]) >= 18, "hex": lambda: len(m[0]) >= 16,
        "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def expected(text, patterns):
    found = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(patterns.items())
                   for m in re.finditer(p, text or "") if passes(kind, m))
    digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in found).encode()).hexdigest()
    return (*[sum(f[3] == kind for f in found) for kind in patterns], digest)


PIECES = [
    "password=", "Token: '", "secret", "api_key = \"", "AKIA", "ABCDEF0123456789XY", "0123456789abcdef", "deadbeefdeadbeef", " ", "é", "😀", "\n",
    "a.b@c-d.example", "@", "x_y", ".", "10.0.0.255", "256.1.1.1", "001.2.3.4", "1.2.3", "4111 1111 1111 1111", "4111111111111112", "-", "5",
    "+1 (555) 010-9999", "+44", "(", "a@b", "..", "=", ":",
]


@pytest.mark.parametrize("scan,patterns", [
    (lambda d: secret_digests(scan_secrets(d)), SECRETS), (lambda d: personal_data_digests(sanitise(d)), PERSONAL)], ids=["secrets", "personal"])
def test_patterns_match_python(spark, scan, patterns):
    rng = random.Random(4)
    texts = [None, "", "a" * 200_000, "a." * 50_000, "7 " * 50_000, "x@y.zz " * 5_000]
    texts += ["".join(rng.choices(PIECES, k=rng.randint(1, 25))) for _ in range(600)]
    rows = scan(odd_docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:2 + len(patterns)] == expected(texts[r.doc_id - 1], patterns), texts[r.doc_id - 1]
    assert scan(no_docs(spark)).count() == 0
    twice = odd_docs(spark, ["a@b.example"]).union(odd_docs(spark, ["a@b.example"]))
    assert scan(twice).count() == 2


def test_sliding_entropy_is_exact(spark):
    rng, symbols, window = random.Random(1), string.ascii_lowercase + string.digits, 20
    runs = ["".join(rng.choices(symbols[:k] + "#", k=n)) for k in (2, 9, 36) for n in (5, 20, 21, 90)]
    got = spark.createDataFrame([(r,) for r in runs], "run string").select("run", peak_entropy(F.col("run"), symbols, window)).collect()
    for run, bits in got:
        windows = [Counter(run[i:i + window]) for i in range(len(run) - window + 1)]
        assert bits == pytest.approx(max([0, *(-sum(c / window * math.log2(c / window) for c in w.values()) for w in windows)]))


def test_random_strings_are_found_and_known_ones_allowed(spark):
    texts = ["key f3A9xQ7LmZ2pW8sKd4Rt6Yb1 here", "id 123e4567-e89b-12d3-a456-426614174000", "thisisaverylongplainwordwithoutdigits",
             "00000000000000000000000000000001a", "digest 9f86d081884c7d659a2feaa0c55ad015",
             "aGkQzLwPxRtYbNmVcDsEfUoI", "see articles/2019/quick-brown-fox-jumps", "example-bucket/f3A9xQ7LmZ2pW8sKd4Rt6Yb1",
             "f3A9xQ7Lexample2pW8sKd4Rt6Yb1", "getUserAccountByEmailAddressOrFullName", "a" * 200_000, "A-" * 100_000, "Ab" * 100_000]  # made up for this test
    kinds = [[s.kind for s in r.random] for r in scan_secrets(odd_docs(spark, texts)).orderBy("doc_id").collect()]
    assert kinds == [["random_token"], [], [], [], ["random_hex"], ["random_letters"], [], ["random_token"], [], [], [], [], []]


def test_words_that_disclose_an_entity_go(spark):
    texts = [f"{a} Zorblat wrote from z@corp.example about {b} and more text" for a, b in
             (("yesterday", "apples"), ("today", "pears"), ("later", "plums"), ("never", "figs"))]
    texts += [f"nothing wrote about here number {i} and more text from others" for i in range(40)]
    rows = sanitise(odd_docs(spark, texts), rule=DisclosureRule(reach=4)).orderBy("doc_id").collect()
    assert rows[0].sanitised == "yesterday  wrote from [EMAIL] about apples and more text"
    assert [w.kind for w in rows[0].words] == ["removed"]
    assert rows[10].sanitised is None and rows[10].words == []


def test_words_near_rare_addresses_go(spark):
    """Made-up people, each with an address of their own; only the domain, or the block of numbers, is common enough to be judged."""
    texts = [f"{a} Zorblat wrote from {a}@corp.example about {b} and more text" for a, b in
             (("ann", "apples"), ("bob", "pears"), ("cyd", "plums"), ("dee", "figs"))]
    texts += [f"{a} Quumble calls +1555010{i}999 on {b} and more text" for i, (a, b) in
              enumerate((("eve", "monday"), ("fay", "tuesday"), ("gus", "friday")))]
    texts += [f"nothing wrote about calls here number {i} and more text from others" for i in range(40)]
    texts += [" ".join(f"more text from p{i}@list.example" for i in range(50))]  # one document is one piece of evidence
    rows = sanitise(odd_docs(spark, texts), rule=DisclosureRule(reach=4)).orderBy("doc_id").collect()
    assert rows[0].sanitised == "ann  wrote from [EMAIL] about apples and more text"
    assert [[w.value for w in r.words] for r in rows] == [["Zorblat"]] * 4 + [["Quumble"]] * 3 + [[]] * 41


def test_disclosing_words_go_where_the_entity_is_absent(spark):
    """Made-up people and addresses; ids are null or repeated."""
    texts = [f"{a} Zorblat wrote from z@corp.example about {b} and more text" for a, b in
             (("yesterday", "apples"), ("today", "pears"), ("later", "plums"), ("never", "figs"))]
    texts += ["[EMAIL] is where zorblat wrote from"]
    texts += [f"nothing wrote about here number {i} and more text from others" for i in range(40)]
    for doc_id in (None, 7):
        docs = odd_docs(spark, texts).withColumn("doc_id", F.lit(doc_id).cast("bigint"))
        rows = [(r.sanitised, [w.value for w in r.words]) for r in sanitise(docs, rule=DisclosureRule(reach=4)).collect()]
        assert ("[EMAIL] is where  wrote from", ["zorblat"]) in rows
        assert sum(words == ["Zorblat"] for _, words in rows) == 4 and rows.count((None, [])) == 40


def test_common_words_near_addresses_stay(spark):
    """Made-up addresses, either of unrelated domains or of one large provider."""
    for address in ("a{0}@d{0}.example", "a{0}@mail.example"):
        texts = [f"{word} please write to inbox {address.format(i)} soon {word}" for i, word in enumerate(("one", "two", "three", "four"))]
        texts += [f"nothing about text {i}" for i in range(60)]
        rows = sanitise(odd_docs(spark, texts), rule=DisclosureRule(max_members=3)).collect()
        assert all(r.words == [] for r in rows)


def test_disclosure_shares_by_plain_counting(spark):
    rng, words = random.Random(8), ["ada", "bea", "cat", "dot", "eve", "fox"]
    people = ["x@one.example", "y@one.example", "z@two.example"]  # made up for this test
    texts = []
    for _ in range(150):
        text = rng.choices(words, k=rng.randint(1, 6))
        if rng.random() < 0.4:
            who = rng.choice(people)
            text.insert(rng.randint(0, len(text)), who)
            text += ["ada"] if who[0] == "x" else ["gnu"] if who[0] == "z" else []
        texts.append(" ".join(text))
    rule = DisclosureRule(reach=2, generalise_at=0.2)
    holds, near, stands = Counter(), {}, Counter()
    for text in texts:
        tokens = text.split()
        stands.update(set(re.split("[^a-z]+", text)))
        for at, token in enumerate(tokens):
            if "@" in token:
                context = tuple(tokens[max(at - 2, 0):at] + tokens[at + 1:at + 3])
                for entity in ("email:" + token, "email:@" + token.split("@")[1]):
                    holds[entity] += 1
                    for word in set(context):
                        near.setdefault((entity, word), []).append(context)
    shares = {}
    for (entity, word), contexts in near.items():
        p_entity, p_word, p_both = holds[entity] / 150, stands[word] / 150, len(contexts) / 150
        share = math.log2(p_both / (p_entity * p_word)) / -math.log2(p_entity)
        if len(set(contexts)) >= rule.min_contexts and share >= rule.generalise_at:
            shares[entity, word] = pytest.approx(share)
    found = personal_spans(spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")).checkpoint()
    assert {(r.entity, r.word): r.share for r in disclosing_words(found, found, rule).collect()} == shares
    assert ("email:@two.example", "gnu") in shares
