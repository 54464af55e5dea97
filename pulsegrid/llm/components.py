"""Connected components of a graph of any size, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: columns ``node`` and ``root``, for nodes other than the root.

    ``edges`` has two columns of one type, in any direction. Each turn links a node's neighbours
    to its smallest one, first the larger neighbours, then the smaller ones, until every component
    is a star; the number of turns grows with the logarithm of its longest path. Every turn is
    written to the checkpoint folder. No turn holds a node's neighbours in memory.
    """
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct().checkpoint()
    state = _state(stars)
    while True:
        both = stars.union(stars.select("root", "node"))
        stars = _link(both, F.col("root") > F.col("node"))
        stars = _link(stars, F.lit(True)).checkpoint()
        if state == (state := _state(stars)):
            return stars


def _link(pairs: DataFrame, chosen) -> DataFrame:
    """Link each node, and those of its neighbours that are chosen, to the smallest among itself and all neighbours."""
    smallest = pairs.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("near")).select("at", F.least("at", "near").alias("new"))
    moved = pairs.where(chosen).join(smallest, F.col("node") == F.col("at")).select(F.col("root").alias("node"), F.col("new").alias("root"))
    return moved.union(smallest.select("at", "new")).where("node != root").distinct()


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
