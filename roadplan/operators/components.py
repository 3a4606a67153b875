"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplan.session import materialise


def components(links: DataFrame) -> DataFrame:
    """Names the connected components of links `a`, `b`: one row (`node`, `name`) for
    each node that has a link to another; a component's name is one of its nodes.

    In every round each node takes the name of the neighbour, or itself, that
    comes first in an order drawn anew; links between equal names vanish, and the
    number of names falls by a constant factor."""
    names = None
    edges = materialise(links.filter("a <> b").distinct())
    turn = 0
    while names is None or not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = ends.unionByName(ends.select("a", F.col("a").alias("b")))
        moves = materialise(
            ends.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("order"), "b"))["b"].alias("to")))
        at, to = moves.select(F.col("a"), F.col("to").alias("a_to")), moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        names = moves.select(F.col("a").alias("node"), F.col("to").alias("name")) if names is None else materialise(
            names.join(at, F.col("name") == F.col("a"), "left").select("node", F.coalesce("a_to", "name").alias("name")))
        edges = materialise(
            edges.join(at, "a").join(to, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .filter("a <> b").distinct())
        turn += 1
    return names
