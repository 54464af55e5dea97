"""Personal data in texts, and the words that give it away even where it is masked.

A word discloses a protected entity (an address, a card, a phone number) when
the corpus shows that who reads the word can guess the entity. Pointwise mutual
information measures that: PMI(entity; word) = log2(p(entity, word) /
(p(entity) p(word))), of which the entity's whole information content,
log2(1 / p(entity)), is the most a word can give. Words that give a large part
of it are removed, words that give less are generalised.

Most values are too rare to be judged alone. So the addresses of a mail domain,
the phone numbers of a block and the hosts of a network count as one entity too,
as long as they are few: then they belong to one household or firm. Words near a
large provider's addresses, or near addresses in general, reveal nobody.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.spans import Kind, find_spans, in_order, replace_spans, written
from pulsegrid.session import run_dir

# Quantifiers are possessive: what follows them can't begin with what they took,
# so long runs without a match cost one pass. \G lets a match start where the last one ended.
_LOCAL = "[A-Za-z0-9._%+-]"
PERSONAL_KINDS = [
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", marks=("@",)),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", marks=(".",)),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", marks=("+",)),
]

_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class DisclosureRule:
    """When a word near an entity (a value or a small group of values) counts as disclosing it.

    A group is an entity if it has at most ``max_members`` different values. ``reach`` words on
    either side of an entity, within 200 characters, are its context. A word is judged
    once it stands in ``min_contexts`` different contexts of the entity, so that
    copies of one text are no evidence. ``remove_at`` and ``generalise_at`` are
    shares of the entity's information content.
    """

    reach: int = 5
    min_contexts: int = 3
    min_letters: int = 3
    max_members: int = 100
    remove_at: float = 0.9
    generalise_at: float = 0.75


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its right check digit (every second digit from the right doubled)."""
    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("."), F.lit(0)), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _personal_spans() -> Column:
    """Spans of all kinds whose values pass the check of their kind."""
    octets = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
    is_card = lambda s: F.when(F.length(_digits(s["value"])).between(14, 19), passes_luhn(_digits(s["value"])))
    return in_order(
        F.col("email"),
        F.filter("ip", lambda s: s["value"].rlike(octets)),
        F.filter("card", lambda s: F.coalesce(is_card(s), F.lit(False))),
        F.filter("phone", lambda s: F.length(_digits(s["value"])).between(10, 15)),
    )


def _entity(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], F.lower(F.regexp_replace(span["value"], r"[\x20()]|(?<=[0-9])-", "")))


def _group(span: Column) -> Column:
    """The mail domain, the block of 10,000 phone numbers or the network of 256 hosts that a value is in; null for cards."""
    return (
        F.when(span["kind"] == "email", F.concat(F.lit("email:@"), F.lower(F.substring_index(span["value"], "@", -1))))
        .when(span["kind"] == "phone", F.concat(F.lit("phones:"), F.regexp_replace(_digits(span["value"]), "[0-9]{4}$", "")))
        .when(span["kind"] == "ip", F.concat(F.lit("hosts:"), F.substring_index(span["value"], ".", 3)))
    )


def _entities(span: Column) -> Column:
    """The entities that a span belongs to: its value and its group."""
    return F.array_compact(F.array(_entity(span), _group(span)))


def personal_spans(texts: DataFrame) -> DataFrame:
    """Rows of ``id`` and ``text`` with a ``number`` of their own and the ``spans`` of :data:`PERSONAL_KINDS`."""
    return find_spans(texts, "text", PERSONAL_KINDS).select(
        "id", F.monotonically_increasing_id().alias("number"), "text", _personal_spans().alias("spans"))


def disclosing_words(docs: DataFrame, found: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Words that disclose an entity: rows of ``entity``, ``word`` and ``share`` of its information content.

    ``docs`` has a ``text``, ``found`` one row per document with ``number``, its own, and ``spans``.
    Frequencies count documents. All counts are sums that Spark combines before it shuffles.
    """
    total = found.agg(F.count(F.lit(1)).cast("double").alias("total"))
    mentions = found.select("number", F.explode("spans").alias("s")).select(
        "number", _entities(F.col("s")).alias("entities"),
        F.split(F.lower("s.before"), _BETWEEN_WORDS).alias("before"),
        F.split(F.lower("s.after"), _BETWEEN_WORDS).alias("after"),
    )
    long_enough = lambda w: (F.length(w) >= rule.min_letters) & ~w.rlike("^[0-9]+$")
    near = lambda words: F.filter(words, lambda w: w != "")
    last = lambda words: F.reverse(F.slice(F.reverse(near(words)), 1, rule.reach))
    contexts = mentions.select("number", "entities", F.concat(last(F.col("before")), F.slice(near(F.col("after")), 1, rule.reach)).alias("context"))
    pairs = (
        contexts.select("number", "entities", F.xxhash64("context").alias("context"),
                        F.explode(F.filter(F.array_distinct("context"), long_enough)).alias("word"))
        .select("number", F.explode("entities").alias("entity"), "word", "context")
        .groupBy("number", "entity", "word").agg(F.collect_set("context").alias("contexts"))
        # A document counts once, however often it names the entity.
        .select("entity", "word", F.posexplode("contexts").alias("nth", "context"))
        .groupBy("entity", "word", "context").agg(F.sum((F.col("nth") == 0).cast("int")).alias("n"))
        .groupBy("entity", "word").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("contexts"))
        .where(F.col("contexts") >= rule.min_contexts)
    )
    large = (
        found.select(F.explode(F.transform("spans", lambda s: F.struct(_group(s).alias("entity"), _entity(s).alias("value")))).alias("s"))
        .select("s.*").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > rule.max_members)
    )
    entities = (
        found.select(F.explode(F.array_distinct(F.flatten(F.transform("spans", _entities)))).alias("entity"))
        .groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
        .join(large, "entity", "left_anti")
    )
    words = (
        docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN_WORDS))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    )
    # A context can end inside a long word; its part must not count more often than it stands alone.
    pmi = F.log2(F.col("total") * F.least("n_both", "n_word") / (F.col("n_entity") * F.col("n_word")))
    return (
        pairs.join(entities, "entity").join(words, "word").crossJoin(F.broadcast(total))
        .where(F.col("n_entity") < F.col("total"))
        .select("entity", "word", (pmi / F.log2(F.col("total") / F.col("n_entity"))).alias("share"))
        .where(F.col("share") >= rule.generalise_at)
    )


def sanitise(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rule: DisclosureRule | None = None
) -> DataFrame:
    """Find personal data and the words that disclose it: one row per input row.

    Columns: the id; ``patterns``, the spans of :data:`PERSONAL_KINDS`; ``words``, spans of
    words that disclose an entity, of kind ``removed`` or ``generalised``, also where the
    document itself doesn't hold the entity or has it masked; ``sanitised``, the text with all
    of them replaced, null where nothing was found. A null text counts as empty. Other columns
    are ignored, repeated rows stay.
    """
    rule = rule or DisclosureRule()
    folder = run_dir(docs.sparkSession, "personal-data")

    def stored(table: DataFrame, name: str) -> DataFrame:
        """The table, written and read back: Spark then knows its size, and small ones are joined without a shuffle."""
        table.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = stored(personal_spans(texts), "found")
    disclosing = stored(disclosing_words(found, found, rule).groupBy("word").agg(F.max("share").alias("share")), "words")
    listed = stored(
        found.select("number", F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN_WORDS))).alias("word"))
        .join(disclosing, "word").groupBy("number").agg(
            F.collect_list(F.when(F.col("share") >= rule.remove_at, F.col("word"))).alias("removed"),
            F.collect_list(F.when(F.col("share") < rule.remove_at, F.col("word"))).alias("generalised")), "listed")
    pattern = lambda words: F.when(F.size(words) > 0, F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])")))
    marked = (
        found.join(listed, "number", "left")
        .withColumns({"by_removed": pattern("removed"), "by_generalised": pattern("generalised")})
        .drop("removed", "generalised")
    )
    marked = find_spans(marked, "text", [Kind("removed", F.col("by_removed")), Kind("generalised", F.col("by_generalised"))])
    # A word inside an address or number goes with it.
    outside = lambda w: ~F.exists("spans", lambda s: (w["start"] < s["end"]) & (s["start"] < w["end"]))
    words = F.transform(F.filter(in_order(F.col("removed"), F.col("generalised")), outside),
                        lambda w: w.withField("rank", w["rank"] + len(PERSONAL_KINDS)))
    return marked.select("id", "text", "spans", words.alias("words")).select(
        F.col("id").alias(id_column),
        F.col("spans").alias("patterns"),
        "words",
        F.when(F.size("spans") + F.size("words") > 0, replace_spans(F.col("text"), in_order(F.col("spans"), F.col("words")), _stand_in))
        .alias("sanitised"),
    )


def _stand_in(span: Column) -> Column:
    """What replaces a span: the kind of an entity, the shape of a generalised word, nothing for a removed one."""
    shape = F.when(span["value"].rlike("[0-9]"), "[CODE]").when(span["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
    return (F.when(span["kind"] == "removed", "").when(span["kind"] == "generalised", shape)
            .otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))


def personal_data_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the pattern spans and all spans as text, one row per sanitised row."""
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id_column, *[count(k.name).alias(f"n_{k.name}") for k in PERSONAL_KINDS],
        F.sha2(written(F.col("patterns")), 256).alias("base_sha256"),
        written(in_order(F.col("patterns"), F.col("words"))).alias("spans"),
    )
