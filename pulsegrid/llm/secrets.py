"""Secrets in texts: fixed patterns, and runs of characters too random to be words.

A window slides along each long run of token characters. Its Shannon entropy is
kept by incremental counts: when a character enters and another leaves, only
their two counts and their two terms of the sum change. Each character class
has its own window and limit, as 16 symbols cannot reach the entropy of 64.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.spans import Kind, find_spans, in_order, written

_ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

SECRET_KINDS = [
    Kind("assign", _ASSIGN, marks=("=", ":")),
    Kind("access", r"AKIA[A-Z0-9]{14,}", marks=("AKIA",)),
    Kind("hex", r"[0-9a-f]{16,}"),
]


@dataclass(frozen=True)
class CharacterClass:
    """Characters that a random string may use, and when a window of them counts as random.

    ``run`` matches strings that wholly belong to the class and ``symbols`` lists its alphabet.
    """

    name: str
    run: str
    symbols: str
    window: int
    min_bits: float


# Runs that are looked at: 20 or more characters that encodings of random bytes use.
_RUN = Kind("run", r"[A-Za-z0-9+/_-]{20,}+={0,2}")

_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A run belongs to the first class that it matches. Long plain words and plain numbers belong to none.
# Nor do names in CamelCase, whose capitals all begin words.
CHARACTER_CLASSES = [
    CharacterClass("random_hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdefABCDEF", 20, 3.0),
    CharacterClass("random_token", r"^(?=.*[0-9])(?=.*[A-Za-z])", _DIGITS + _LOWER + _LOWER.upper() + "+/_-=", 20, 3.7),
    CharacterClass("random_letters", r"^(?=.*[a-z])(?=.*[A-Z])(?!(?:[A-Za-z][a-z]++[/_-]*+)++$)[^0-9]+$", _LOWER + _LOWER.upper(), 20, 4.0),
]

_WORD_OR_NUMBER = "(?:[0-9]++|[A-Za-z]?[a-z]*+)"

# Parts of random-looking runs that are no secrets: UUIDs, paths of plain words and numbers, and parts of a path with
# placeholders of documentation.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^{_WORD_OR_NUMBER}(?:[/_-]++{_WORD_OR_NUMBER})++$",
    r"(?i)(?<![^/])[^/]*?(?:example|placeholder|changeme|xxxx|0123456789|abcdefgh)[^/]*+",
]


def peak_entropy(run: Column, symbols: str, window: int) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` neighbouring characters of ``run``.

    Characters outside ``symbols`` count as one more symbol. Shorter runs give 0.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    codes = F.transform(F.regexp_extract_all(run, F.lit("(?s)."), F.lit(0)), lambda c: F.instr(F.lit(symbols), c))
    moves = F.zip_with(
        codes, F.concat(F.array_repeat(F.lit(-1), window), codes),
        lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))
    start = F.struct(
        F.array_repeat(F.lit(0), len(symbols) + 1).alias("counts"),
        F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(0.0).alias("peak"))

    def slide(s: Column, m: Column) -> Column:
        grown = F.get(s["counts"], m["enters"])
        shrunk = F.get(s["counts"], m["leaves"])
        change = F.when(m["enters"] == m["leaves"], F.lit(0.0)).otherwise(
            F.get(terms, grown + 1) - F.get(terms, grown)
            + F.when(m["leaves"] >= 0, F.get(terms, shrunk - 1) - F.get(terms, shrunk)).otherwise(F.lit(0.0)))
        counts = F.when(m["enters"] == m["leaves"], s["counts"]).otherwise(F.transform(
            s["counts"], lambda c, i: c + (i == m["enters"]).cast("int") - (i == m["leaves"]).cast("int")))
        total = s["sum"] + change
        bits = F.when(s["seen"] + 1 >= window, F.lit(math.log2(window)) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("sum"), (s["seen"] + 1).alias("seen"),
                        F.greatest(s["peak"], bits).alias("peak"))

    # The second array is longer by a window; those last moves enter nothing.
    moves = F.filter(moves, lambda m: m["enters"].isNotNull())
    return F.aggregate(moves, start, slide, lambda s: s["peak"])


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    classes: list[CharacterClass] | None = None,
    allowed: list[str] | None = None,
) -> DataFrame:
    """Find secrets in every text: one row per input row with its id, ``patterns`` and ``random``.

    ``patterns`` holds the matches of :data:`SECRET_KINDS`, ``random`` the runs whose
    peak entropy reaches their class's limit; what an ``allowed`` pattern matches is left out of account.
    Both are sorted arrays of spans (see :mod:`pulsegrid.llm.spans`). A null text
    counts as empty; empty texts have no spans. Other columns are ignored, repeated
    rows stay. One pass, without a shuffle.
    """
    classes = CHARACTER_CLASSES if classes is None else classes
    allowed = ALLOWED if allowed is None else allowed
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = find_spans(rows, "text", [*SECRET_KINDS, _RUN]).drop("text")
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], _ASSIGN, 1)) >= 12)

    def random_class(run: Column) -> Column:
        name = F.lit(None).cast("string")
        for c in reversed(classes):
            is_random = peak_entropy(run, c.symbols, c.window) >= c.min_bits
            name = F.when(run.rlike(c.run), F.when(is_random, F.lit(c.name))).otherwise(name)
        return name

    judged = lambda run: reduce(lambda rest, pattern: F.regexp_replace(rest, pattern, ""), allowed, run)
    # The judged part is a column of its own, so that it is worked out once.
    parts = F.transform("run", lambda s: F.struct(s.alias("span"), judged(s["value"]).alias("judged")))
    rows = rows.withColumn("run", parts)
    named = F.transform("run", lambda r: r["span"].withField("kind", random_class(r["judged"])))
    return rows.select(
        F.col("id").alias(id_column),
        in_order(assigned, F.col("access"), F.col("hex")).alias("patterns"),
        F.filter(named, lambda s: s["kind"].isNotNull()).alias("random"),
    )


def secret_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the pattern spans and all spans as text, one row per scanned row."""
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id_column,
        count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(F.col("patterns")), 256).alias("base_sha256"),
        written(in_order(F.col("patterns"), F.col("random"))).alias("spans"),
    )
