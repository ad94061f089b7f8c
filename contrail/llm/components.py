"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the smallest of them all."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(least.select("a", F.col("low").alias("b")))
    return moved.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``edges`` (a, b: long); a component is named by its smallest node.

    Star operations shrink every component to a star around its smallest node in
    a number of rounds that grows with the logarithm of its size.  Rounds go on
    until nothing changes.  No node's neighbours are ever gathered in one place.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state, before = materialize(ordered, "components"), None
    while True:
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
        state = materialize(_stars(_stars(state, larger=True), larger=False), "components")
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
