"""Exact top-k search with bounds from segment statistics, coarse to fine.

Vectors are cut into segments.  With the mean ``m`` and the deviation ``s`` of a
segment of ``w`` components, the squared distance of two vectors is at least
``sum(w * ((m1 - m2)**2 + (s1 - s2)**2))``.  With the vectors' lengths known, this
is an upper bound of their inner product.

The coarsest resolution is a cell of similar vectors: ranges of its members'
segment statistics bound what a query can score anywhere in it.  Every query
first meets the vectors that lie in one block with it, which gives it a score to
beat, and then travels only to cells that may hold a better one.  There, vectors
that cannot reach the k-th best score are dropped at the coarsest resolution that
shows it; the others are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import materialize

#: Segments per vector, coarse to fine.
RESOLUTIONS = (4, 16)
#: Rows of a block: one task compares a block of queries with a block of candidates.
CANDIDATE_BLOCK = 1 << 13
QUERY_BLOCK = 1 << 12
#: Most cells.  Their centres are vectors of the table, which affect the speed only; larger cells have several blocks.
CELLS = 1 << 11


def _quantised(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _segments(vectors: np.ndarray, count: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that their products bound inner products."""
    cuts = np.linspace(0, vectors.shape[1], min(count, vectors.shape[1]) + 1).astype(int)
    widths = np.sqrt(np.diff(cuts))
    means = np.add.reduceat(vectors, cuts[:-1], axis=1) / widths
    squares = np.add.reduceat(vectors * vectors, cuts[:-1], axis=1)
    return np.hstack([means, np.sqrt(np.maximum(squares - means * means, 0))])


def _top(queries: np.ndarray, floors: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(candidate ids, scores) per query of the k best candidates that reach its floor, ties to smaller ids.

    ``own`` is the query's own position among ``rows``, or -1.
    """
    chunk = 2048
    order = np.argsort(-(rows * rows).sum(axis=1), kind="stable")  # long vectors first: the bound to beat rises soon
    rows, ids = rows[order], ids[order]
    fine = [(_segments(queries, count), _segments(rows, count)) for count in RESOLUTIONS]
    for q, query in enumerate(queries):
        best, scores, floor = np.empty(0, int), np.empty(0), floors[q]
        for low in range(0, len(rows), chunk):
            left = np.arange(low, min(low + chunk, len(rows)))
            for of_query, of_rows in fine if np.isfinite(floor) else ():
                bound = of_rows[left] @ of_query[q]
                left = left[bound >= floor - _slack(floor)]
            left = left[order[left] != own[q]]
            if not len(left):
                continue
            best, scores = np.concatenate([best, left]), np.concatenate([scores, rows[left] @ query])
            if len(best) > k:
                first = np.lexsort((ids[best], -scores))[:k]
                best, scores = best[first], scores[first]
            if len(best) == k:
                floor = max(floor, scores.min())
        yield ids[best], scores


def _slack(floor: np.ndarray) -> np.ndarray:
    """Room for rounding in bounds that are compared with ``floor``."""
    return 1e-6 * (1 + np.abs(floor))


def _with_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``vectors`` with the number of the nearest centre as ``cell``."""
    lengths = (centres * centres).sum(axis=1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.vstack(batch["embedding"]).astype(float)
                yield batch.assign(cell=(lengths - 2 * points @ centres.T).argmin(axis=1))

    return vectors.mapInPandas(place, "row long, vec_id long, is_query boolean, embedding array<long>, cell long")


def _cell_bounds(placed: DataFrame, centres: np.ndarray) -> pd.DataFrame:
    """Per cell: its rows, its radius around the centre, and the ranges of its members' segment statistics."""
    statistics = _segments(centres, RESOLUTIONS[-1]).shape[1]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            order = batch["cell"].to_numpy().argsort(kind="stable")
            points, cells = np.vstack(batch["embedding"]).astype(float)[order], batch["cell"].to_numpy()[order]
            found, starts, counts = np.unique(cells, return_index=True, return_counts=True)
            radius, segments = np.linalg.norm(points - centres[cells], axis=1), _segments(points, RESOLUTIONS[-1])
            yield pd.DataFrame({
                "cell": found,
                "n": counts,
                "radius": np.maximum.reduceat(radius, starts),
                "low": list(np.minimum.reduceat(segments, starts)),
                "high": list(np.maximum.reduceat(segments, starts)),
            })

    partial = placed.select("embedding", "cell").mapInPandas(measure, "cell long, n long, radius double, low array<double>, high array<double>")
    ranges = [F.array(*(of(F.col(side)[j]) for j in range(statistics))).alias(side) for side, of in (("low", F.min), ("high", F.max))]
    return partial.groupBy("cell").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"), *ranges).orderBy("cell").toPandas()


def _in_block(k: int):
    """The k best partners of a block's queries among the block's rows."""

    def search(block: pd.DataFrame) -> pd.DataFrame:
        rows = np.vstack(block["embedding"]).astype(float)
        own = np.flatnonzero(block["is_query"])
        found = _top(rows[own], np.full(len(own), -np.inf), own, rows, block["vec_id"].to_numpy(), k)
        return _table(block.iloc[own], found)

    return search


def _from_elsewhere(k: int):
    """Partners of visiting queries among a block's rows, as far as they reach the queries' floors."""

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return _table(queries, ())
        visitors, rows = (np.vstack(side["embedding"]).astype(float) for side in (queries, block))
        nobody = np.full(len(queries), -1)
        return _table(queries, _top(visitors, queries["floor"].to_numpy(), nobody, rows, block["vec_id"].to_numpy(), k))

    return search


def _table(queries: pd.DataFrame, found: Iterable[tuple]) -> pd.DataFrame:
    ids, scores = zip(*found, strict=True) if len(queries) and found else ((), ())
    sizes = [len(part) for part in ids]
    repeated = {name: np.repeat(queries[name].to_numpy()[: len(sizes)], sizes) for name in ("row", "vec_id")}
    joined = [np.concatenate([np.empty(0), *parts]).astype(int) for parts in (ids, scores)]
    return pd.DataFrame({"row": repeated["row"], "query_id": repeated["vec_id"], "vec_id": joined[0], "score": joined[1]})


_FOUND = "row long, query_id long, vec_id long, score long"


def visits(queries: DataFrame, cells: pd.DataFrame, centres: np.ndarray) -> DataFrame:
    """Every query once for each other block that may hold a partner reaching its floor.

    ``queries`` has row, vec_id, embedding, block and floor; ``cells`` has the
    bounds of all cells with their ``first`` block and number of ``blocks``.
    """
    low, high = (np.vstack(cells[side]) for side in ("low", "high"))
    radius, own_centres = cells["radius"].to_numpy(), centres[cells["cell"]]
    first, blocks = cells["first"].to_numpy(), cells["blocks"].to_numpy()

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                points = np.vstack(part["embedding"]).astype(float)
                segments = _segments(points, RESOLUTIONS[-1])
                by_range = np.maximum(segments, 0) @ high.T + np.minimum(segments, 0) @ low.T
                by_centre = points @ own_centres.T + np.linalg.norm(points, axis=1)[:, None] * radius
                floor = part["floor"].to_numpy()[:, None]
                query, cell = np.nonzero(np.minimum(by_range, by_centre) >= floor - _slack(floor))
                query, nth = np.repeat(query, blocks[cell]), np.concatenate([np.empty(0, int), *map(np.arange, blocks[cell])])
                there = part.iloc[query].assign(target=np.repeat(first[cell], blocks[cell]) + nth)
                yield there[there["target"] != there["block"]].drop(columns="block")

    return queries.mapInPandas(route, "row long, vec_id long, embedding array<long>, floor double, target long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best partners of every query by integer inner product of ``floor(scale * x)``.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among
    its rows.  Every row but the query's own is a candidate.  Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id; fewer than ``k``
    rows if there are fewer candidates.  Rows whose vector or vec_id is null, or
    whose vector holds null or non-finite components or has another length than
    most, take no part.  Rows that repeat a vec_id are vectors of their own.  An
    empty table has an empty result.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    clean = materialize(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
            _quantised(F.col("embedding"), scale).alias("embedding"),
        ),
        "vectors",
    )
    width = F.size("embedding").alias("width")
    sizes = clean.groupBy(width).agg(F.count("*").alias("n")).filter("width > 0").orderBy(F.desc("n"), "width").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    of_width = clean.filter(F.size("embedding") == sizes["width"])

    n_cells = min(CELLS, math.ceil(sizes["n"] / CANDIDATE_BLOCK))
    drawn = of_width.select("embedding").orderBy(F.xxhash64("embedding")).limit(n_cells).toPandas()["embedding"]
    centres = np.unique(np.vstack(drawn).astype(float), axis=0)
    in_cells = materialize(_with_cells(of_width, centres), "vectors-in-cells")
    cells = _cell_bounds(in_cells, centres)
    cells["blocks"] = -(-cells["n"] // CANDIDATE_BLOCK)
    cells["first"] = cells["blocks"].cumsum() - cells["blocks"]
    numbered = vectors.sparkSession.createDataFrame(cells[["cell", "blocks", "first"]])
    placed = in_cells.join(F.broadcast(numbered), "cell").select(
        "row", "vec_id", "is_query", "embedding", (F.col("first") + F.pmod(F.xxhash64("row"), "blocks")).alias("block")
    )

    near = materialize(placed.groupBy("block").applyInPandas(_in_block(k), _FOUND), "partners-in-block")
    reached = near.groupBy("row").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor"))
    queries = placed.filter("is_query").join(reached, "row", "left").select(
        "row", "vec_id", "embedding", "block", F.coalesce("floor", F.lit(-math.inf)).alias("floor")
    )
    travelling = materialize(visits(queries, cells, centres), "visits")
    groups = travelling.groupBy("target").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("groups"))
    visitors = travelling.join(groups, "target").withColumn("group", F.pmod(F.xxhash64("row"), "groups"))
    hosts = placed.join(groups, F.col("block") == F.col("target")).withColumn("group", F.explode(F.expr("sequence(0L, groups - 1)")))
    both = visitors.select("target", "group", "row", "vec_id", "embedding", "floor").groupBy("target", "group").cogroup(
        hosts.select("block", "group", "vec_id", "embedding").groupBy("block", "group")
    )
    found = near.unionAll(both.applyInPandas(_from_elsewhere(k), _FOUND))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
