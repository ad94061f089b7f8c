"""Yearly route-network analytics: connected groups, random-walk rank, hop distances.

Each year's graph has the airports and undirected routes of that year's rows
of the monthly route table, a route weighing its flights summed over the
year.  All years are processed together as one edge table keyed by year, so
the work is spread over the cluster by (year, airport) and no year's graph is
gathered in one task or on the driver.  The iterative algorithms run one
distributed step per round (a join of the edge table with the current
per-airport values, then a grouped aggregate); a driver-side loop only
decides when to stop, from a one-number aggregate.  Lineage is cut with
``checkpoint()`` into the session's checkpoint folder every few rounds, so
plans stay small and a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.routes import route_flights_monthly
from contrail.session import ensure_checkpointing
from contrail.sources.flights import TYPED_FLIGHTS_CTE

# Damping factor of the random walk: the walker follows a route with this
# probability and jumps to a random airport otherwise.
DAMPING = 0.85
# Rounds between lineage cuts.
CHECKPOINT_EVERY = 5


def yearly_edges(flights: DataFrame) -> DataFrame:
    """Undirected weighted edges per year: ``year, airport_a, airport_b, w``."""
    monthly = route_flights_monthly(flights)
    return monthly.groupBy("year", "airport_a", "airport_b").agg(F.sum("n_flights").alias("w"))


def directed_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: ``year, src, dst, w`` (a self-loop appears once)."""
    loop = F.col("airport_a") == F.col("airport_b")
    both = edges.select("year", "w", F.inline(F.array(
        F.struct(F.col("airport_a").alias("src"), F.col("airport_b").alias("dst")),
        F.struct(F.when(~loop, F.col("airport_b")).alias("src"), F.col("airport_a").alias("dst")),
    )))
    return both.where(F.col("src").isNotNull()).select("year", "src", "dst", "w")


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select("year", F.inline(F.array(
        F.struct(F.col("airport_a").alias("iata")), F.struct(F.col("airport_b").alias("iata"))
    ))).distinct()


def _cut(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df


def route_network_components(flights: DataFrame) -> DataFrame:
    """Each airport's connected group per year, named by its smallest airport code.

    Min-label propagation: every round each airport takes the smallest label
    among itself and its neighbours.  Rounds stop when no label changes,
    which takes at most the graph's diameter plus one rounds.
    """
    ensure_checkpointing(flights.sparkSession)
    edges = yearly_edges(flights).checkpoint(eager=True)
    arcs = directed_edges(edges).select("year", "src", "dst")
    labels = _nodes(edges).withColumn("component", F.col("iata")).checkpoint(eager=True)
    while True:
        offered = arcs.join(labels.withColumnRenamed("iata", "src"), ["year", "src"]).select(
            "year", F.col("dst").alias("iata"), "component"
        )
        updated = labels.unionByName(offered).groupBy("year", "iata").agg(
            F.min("component").alias("component")
        )
        updated = updated.checkpoint(eager=True)
        changed = updated.join(labels.withColumnRenamed("component", "before"), ["year", "iata"]).where(
            F.col("component") != F.col("before")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            break
    return labels.select("year", "iata", "component")


def airport_rank_yearly(flights: DataFrame, damping: float = DAMPING, tolerance: float = 1e-9,
                        max_rounds: int = 1000, rounds_per_check: int = 10) -> DataFrame:
    """Flight-weighted random-walk rank of every airport in each year's network.

    Solves ``r = (1 - d) / N + d * P^T r`` with ``P`` the flight-weighted
    transition matrix of each year's undirected route graph, all years at
    once.  Every airport has a route, so no rank mass leaks.

    The walk on an undirected graph is reversible, so ``P`` has real
    eigenvalues in [-1, 1] and ``I - d P^T`` has its spectrum in
    [1 - d, 1 + d].  Chebyshev iteration uses those bounds to converge about
    three times faster than plain power iteration (error factor about 0.56
    per round instead of 0.85) while still needing only one matrix-vector
    product per round: a join of the current direction onto the
    edges and one grouped sum, which also carries the per-airport state, so
    a round costs one shuffle.  The start is each airport's share of the
    year's route weight.  The state is checkpointed every round; every
    ``rounds_per_check`` rounds it is compared with the state of that many
    rounds before, and iteration stops when the largest relative change
    falls below ``tolerance``.  Without that within ``max_rounds`` rounds the
    job fails, rather than return an unfinished rank.
    """
    ensure_checkpointing(flights.sparkSession)
    edges = yearly_edges(flights)
    arcs = directed_edges(edges)
    out_weight = arcs.groupBy("year", "src").agg(F.sum("w").alias("total_w"))
    arcs = arcs.join(out_weight, ["year", "src"]).select(
        "year", "src", "dst", (F.lit(damping) * F.col("w") / F.col("total_w")).alias("p")
    ).checkpoint(eager=True)
    strength = out_weight.groupBy("year").agg(
        F.sum("total_w").alias("year_w"), F.count(F.lit(1)).alias("n")
    )
    start = out_weight.join(strength, "year").select(
        "year", F.col("src").alias("iata"),
        (F.lit(1.0 - damping) / F.col("n")).alias("jump"),
        (F.col("total_w") / F.col("year_w")).alias("x"),
    ).checkpoint(eager=True)

    def flow(state: DataFrame, column: str) -> DataFrame:
        """State rows plus ``f = (d P^T v)`` for the vector in ``column``, one shuffle."""
        current = state.select("year", F.col("iata").alias("src"), F.col(column).alias("v"))
        pushed = arcs.join(current, ["year", "src"]).select(
            "year", F.col("dst").alias("iata"), (F.col("v") * F.col("p")).alias("f")
        )
        carried = state.withColumn("f", F.lit(0.0))
        for c in carried.columns:
            if c not in pushed.columns:
                pushed = pushed.withColumn(c, F.lit(None).cast("double"))
        both = carried.unionByName(pushed.select(*carried.columns))
        keep = [F.max(c).alias(c) for c in carried.columns if c not in ("year", "iata", "f")]
        return both.groupBy("year", "iata").agg(*keep, F.sum("f").alias("f"))

    # Spectrum bounds of I - d P^T and the Chebyshev constants.
    theta, delta = 1.0, damping
    sigma = theta / delta
    # Residual of the start: r = b - (x - d P^T x), first direction r / theta.
    state = flow(start, "x").select(
        "year", "iata", "jump", "x", (F.col("jump") - F.col("x") + F.col("f")).alias("r")
    )
    state = state.withColumn("dir", F.col("r") / F.lit(theta)).checkpoint(eager=True)
    rho = 1.0 / sigma
    settled = state
    for step in range(1, max_rounds + 1):
        moved = flow(state, "dir")
        rho_next = 1.0 / (2.0 * sigma - rho)
        x = F.col("x") + F.col("dir")
        r = F.col("r") - (F.col("dir") - F.col("f"))
        state = moved.select(
            "year", "iata", "jump", x.alias("x"), r.alias("r"),
            (F.lit(rho_next * rho) * F.col("dir") + F.lit(2.0 * rho_next / delta) * r).alias("dir"),
        )
        rho = rho_next
        # A round reads the state twice (as the broadcast direction and as
        # the carried rows), so lineage is cut every round to keep the plan
        # from doubling.
        state = state.checkpoint(eager=True)
        if step % rounds_per_check:
            continue
        change = state.join(settled.select("year", "iata", F.col("x").alias("before")),
                            ["year", "iata"]).agg(
            F.max(F.abs(F.col("x") - F.col("before")) / F.col("x")).alias("c")
        ).first()["c"]
        settled = state
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"the rank did not settle within {max_rounds} rounds")
    return state.select("year", "iata", F.col("x").alias("rank_score"))


def route_hops_from_busiest(flights: DataFrame) -> DataFrame:
    """Fewest route legs from each year's busiest airport to every airport it reaches.

    The source is the airport with the largest summed route weight (ties to
    the smallest code).  Breadth-first search advances one frontier per round
    with a join and an anti-join against airports already reached.
    """
    ensure_checkpointing(flights.sparkSession)
    edges = yearly_edges(flights).checkpoint(eager=True)
    arcs = directed_edges(edges)
    degree = arcs.groupBy("year", F.col("src").alias("iata")).agg(F.sum("w").alias("weight"))
    pick = Window.partitionBy("year").orderBy(F.desc("weight"), "iata")
    sources = degree.withColumn("r", F.row_number().over(pick)).where(F.col("r") == 1).select(
        "year", F.col("iata").alias("source")
    )
    arcs = arcs.join(sources, "year").select("year", "source", "src", "dst").checkpoint(eager=True)
    reached = sources.select("year", "source", F.col("source").alias("iata"), F.lit(0).alias("hops"))
    reached = reached.checkpoint(eager=True)
    frontier = reached
    for step in itertools.count(1):
        nxt = frontier.withColumnRenamed("iata", "src").join(arcs, ["year", "source", "src"]).select(
            "year", "source", F.col("dst").alias("iata")
        ).distinct()
        nxt = nxt.join(reached, ["year", "source", "iata"], "left_anti").withColumn("hops", F.lit(step))
        nxt = nxt.checkpoint(eager=True)
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        reached = _cut(reached, step)
        frontier = nxt
    return reached.select("year", "source", "iata", F.col("hops").cast("int").alias("hops"))


# Reference statement in DuckDB SQL over a ``flights`` view of raw records,
# used by the tests to check ``route_network_components``: every airport's
# reachable set by a recursive query, and the smallest code in it.
ROUTE_NETWORK_COMPONENTS_SQL = (
    f"WITH RECURSIVE {TYPED_FLIGHTS_CTE}, "
    "e AS (SELECT DISTINCT year, airport_a AS src, airport_b AS dst FROM tf "
    "WHERE airport_a IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL "
    "UNION SELECT DISTINCT year, airport_b, airport_a FROM tf "
    "WHERE airport_a IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL), "
    "reach(year, iata, other) AS (SELECT DISTINCT year, src, src FROM e "
    "UNION SELECT r.year, r.iata, e.dst FROM reach r JOIN e ON r.year = e.year AND r.other = e.src) "
    "SELECT year, iata, min(other) AS component FROM reach GROUP BY 1, 2"
)
