"""Samples documents so that tokens reach target shares by source, language and topic at once.

Iterative proportional fitting (raking) scales the token weights of every
combination of the three until each margin has its target shares. It works on
sums per combination, not on documents. The probability of a document follows
from the weight and the tokens of its combination.

A combination can't give more tokens than it has. One that is asked for more
keeps all its documents, and the others make up for it as far as the targets
allow. So a tiny one doesn't decide how much of the others stays.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import shared_dir

_STEPS = 200  # sample sizes that are compared, as parts of all tokens
_MAX_ROUNDS = 200
_VERTICES = 12  # turns in which a value of the first margin finds its factor

MARGINS = ("source", "lang", "topic")
OTHER_TOPIC = "other"

# Terms that tell a topic, in any case.
TOPIC_TERMS = {
    "software": ["api", "code", "licensed", "password", "software", "version"],
    "commerce": ["cart", "checkout", "price", "shipping", "shop"],
    "law": ["contract", "copyright", "court", "law", "liability"],
    "health": ["doctor", "health", "hospital", "medicine", "patient"],
}


def topic_of(text: Column, terms: dict[str, list[str]] | None = None) -> Column:
    """The topic of the first listed term that stands in the text as a word, else ``other``."""
    topics = {term.lower(): topic for topic, own in (terms or TOPIC_TERMS).items() for term in own}
    pattern = r"(?i)\b(" + "|".join(sorted(topics)) + r")\b"
    names = F.create_map(*[F.lit(x) for pair in topics.items() for x in pair])
    first = F.nullif(F.lower(F.regexp_extract(text, pattern, 1)), F.lit(""))
    return F.coalesce(F.try_element_at(names, first), F.lit(OTHER_TOPIC))


def smoothed_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Targets between the present shares (``power`` 1) and equal ones (0): columns of the margin's name and ``share``."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("n_tokens"), F.lit(power)).alias("size")).where("size > 0")
    total = sums.agg(F.sum("size").alias("total"))
    return sums.crossJoin(F.broadcast(total)).select(margin, (F.col("size") / F.col("total")).alias("share"))


def _groups(cells: DataFrame, targets: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, dict]]:
    """Cells that can have a weight, one row per value of the first margin, and the shares of the other margins."""
    first, *rest = targets
    shares = {m: {r[m]: r["share"] for r in targets[m].select(m, "share").collect()} for m in rest}
    known = cells.where("n_tokens > 0")
    for m, own in shares.items():
        known = known.where(_looked_up(own, F.col(m)).isNotNull())
    rows = known.join(targets[first], first).groupBy(first, "share").agg(
        F.collect_list(F.struct(*rest, F.col("n_tokens").cast("double").alias("n"))).alias("cells"))
    return rows.checkpoint(), shares


def _looked_up(values: dict, key: Column) -> Column:
    if not values:
        return F.lit(None).cast("double")
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key)


def _rates(groups: DataFrame, factors: dict[str, dict], total: float, most: float) -> DataFrame:
    """Every cell with the ``rate`` at which its tokens are taken, ``most`` at most.

    The rate is the product of the factors of its values. Those of the first margin follow from the others: the
    factor with which the cells of the value have its share of ``total``, as far as they hold so many tokens.
    """
    others = lambda c: reduce(lambda x, m: x * _looked_up(factors[m], c[m]), factors, F.lit(1.0))
    known = groups.withColumn("cells", F.transform("cells", lambda c: F.struct(
        *[c[m].alias(m) for m in factors], c["n"].alias("n"), others(c).alias("g"))))
    wanted = F.col("share") * total

    def nearer(factor: Column, _turn: Column) -> Column:
        free = F.aggregate("cells", F.lit(0.0), lambda s, c: s + F.when(factor * c["g"] < most, c["n"] * c["g"]).otherwise(0.0))
        full = F.aggregate("cells", F.lit(0.0), lambda s, c: s + F.when(factor * c["g"] < most, 0.0).otherwise(c["n"] * most))
        return F.when((free > 0) & (wanted > full), (wanted - full) / free).otherwise(factor)

    factor = F.aggregate(F.sequence(F.lit(1), F.lit(_VERTICES)), F.lit(0.0), nearer)
    first = groups.columns[0]
    return known.withColumn("factor", factor).select(first, "factor", F.inline("cells")).select(
        first, *factors, "n", F.least(F.col("factor") * F.col("g"), F.lit(most)).alias("rate"))


def _fit(
    groups: DataFrame, shares: dict[str, dict], total: float, most: float = float("inf"), factors: dict[str, dict] | None = None,
    tolerance: float = 1e-3,
) -> dict[str, dict]:
    """The factors of all values but those of the first margin, for sums of ``total`` times the shares.

    A round is one small job that adds up the cells by the other margins. It ends once no sum that can still
    change is off by more than ``tolerance`` of its target, or, as targets can contradict each other, once a round
    moves next to no tokens.
    """
    factors, before = factors or {m: dict.fromkeys(own, 1.0) for m, own in shares.items()}, {}
    if not shares or not total:
        return factors
    for _ in range(_MAX_ROUNDS):
        weight, full = F.col("n") * F.col("rate"), F.col("rate") >= most
        sums = _rates(groups, factors, total, most).groupBy(*shares).agg(
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("free"), F.sum(F.when(full, weight).otherwise(0.0)).alias("full")).collect()
        free = {tuple(r[m] for m in shares): r["free"] for r in sums}
        full = {tuple(r[m] for m in shares): r["full"] for r in sums}
        now = {k: free[k] + full[k] for k in free}
        moved = sum(abs(x - before.get(k, 0.0)) for k, x in now.items()) / total
        factors, before, worst = {m: dict(own) for m, own in factors.items()}, now, 0.0
        for at, (m, own) in enumerate(shares.items()):
            for value, share in own.items():
                cells = [k for k in free if k[at] == value]
                a, b, wanted = sum(free[k] for k in cells), sum(full[k] for k in cells), share * total
                if not a + b or b and not a and wanted >= b:
                    continue  # it has no cells, or they are all full
                step = (wanted - b) / a if a and wanted > b else wanted / (a + b)
                worst = max(worst, abs((a + b) / wanted - 1) if wanted else 0.0)
                factors[m][value] *= step
                free.update((k, free[k] * step) for k in cells)
        if worst <= tolerance or moved <= tolerance / 100:
            return factors
    warnings.warn(f"raking has not settled after {_MAX_ROUNDS} rounds; shares are off by up to {worst:.1%}")
    return factors


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """Fit ``weight`` of the cells to all targets: their sums by each margin become its shares.

    ``cells`` has the margins and ``n_tokens``; cells without tokens or with a value that has
    no target get no weight. The first margin can have any number of values. Those of the others, and their
    combinations, are kept on the driver.
    """
    groups, shares = _groups(cells, targets)
    return _rates(groups, _fit(groups, shares, 1.0, tolerance=tolerance), 1.0, float("inf")).withColumn("weight", F.col("n") * F.col("rate"))


def largest_total(fitted: DataFrame, max_missing: float) -> float:
    """The most tokens that a sample with the fitted weights can have if at most ``max_missing`` of it is missing."""
    steps = F.transform(F.sequence(F.lit(1), F.lit(_STEPS)), lambda i: i / _STEPS)
    all_tokens = fitted.agg(F.sum("n")).first()[0] or 0.0
    missing = fitted.select("n", "weight", F.explode(steps).alias("part")).groupBy("part").agg(
        F.sum(F.greatest(F.col("weight") - F.col("n") / (F.col("part") * all_tokens), F.lit(0.0))).alias("missing"))
    part = missing.where(F.col("missing") <= max_missing).agg(F.max("part")).first()[0] if all_tokens else None
    return all_tokens * (part or 1 / _STEPS)


def fit_sample(
    cells: DataFrame, targets: dict[str, DataFrame], total_tokens: float | None = None, max_missing: float = 0.01
) -> DataFrame:
    """Cells with the ``probability`` of their documents, for a sample of ``total_tokens`` with the target shares.

    Without a total, it is the largest for which at most ``max_missing`` of the tokens that
    the targets ask for are not there.
    """
    groups, shares = _groups(cells, targets)
    factors = _fit(groups, shares, 1.0)
    if total_tokens is None:
        total_tokens = largest_total(_rates(groups, factors, 1.0, float("inf")).withColumn("weight", F.col("n") * F.col("rate")), max_missing)
    # From here on weights are tokens, and no cell gives more than it has.
    return _rates(groups, _fit(groups, shares, float(total_tokens), 1.0, factors), float(total_tokens), 1.0).select(
        *targets, F.col("rate").alias("probability"))


def mix_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    targets: dict[str, DataFrame] | None = None,
    power: float = 0.9,
    topic_terms: dict[str, list[str]] | None = None,
    seed: int = 0,
    total_tokens: int | None = None,
) -> DataFrame:
    """Sample whole documents towards target token shares by ``source``, ``lang`` and topic.

    One row per sampled row: its id, ``source``, ``lang``, ``topic``, ``n_tokens`` (words) and
    ``probability``. The sample has about ``total_tokens``, by default as many as the targets
    allow (see :func:`fit_sample`). Combinations that are short of tokens keep all their
    documents, the others as many as their weight asks for.
    ``targets`` has a table per margin, of its values and their ``share``; margins without one
    aim at smoothed present shares (see :func:`smoothed_shares`). Null margins count as an empty
    value. Texts without words weigh nothing and are left out. The same id, ``seed`` and
    probability always give the same choice.
    """
    shared_dir(docs.sparkSession)  # checkpoint() needs the cluster's shared folder
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        topic_of(text, topic_terms).alias("topic"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("n_tokens"),
    ).checkpoint()  # texts are read once
    cells = rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens")).checkpoint()
    aims = {m: (targets or {}).get(m) or smoothed_shares(cells, m, power) for m in MARGINS}
    rates = fit_sample(cells, aims, total_tokens)
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(float(2**53))
    return rows.where("n_tokens > 0").join(rates, list(MARGINS)).where(draw < F.col("probability")).select(
        F.col("id").alias(id_column), *MARGINS, "n_tokens", "probability")
