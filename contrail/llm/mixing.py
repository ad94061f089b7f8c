"""Mix document sources to target weights by Pareto order sampling.

Every source gets a target size in words.  Each of its documents is first taken
in as many whole copies as the target allows for all of them; the fraction that
remains is filled by a sample without replacement: documents are ranked by their
random odds divided by their inclusion odds, and the lowest ranks are taken until
the remaining words are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.text import word_count
from contrail.session import materialize

#: A source may be repeated at most this many times.
MAX_REPEATS = 3
#: Weights given to the sources in code-point order, repeating.
WEIGHT_CYCLE = (1, 2, 3)
#: Resolution at which the ranks of one source are summed to find the cut.
RANK_BINS = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from rows of (source, size).

    Sources share the total size by weight.  A target stops at ``MAX_REPEATS``
    times its source, and what is cut off is shared among the others by weight.
    The result is ``min(MAX_REPEATS * size, level * weight)`` for the one level
    at which the targets add up to the total.  Returns one row per source:
    source, source_size, target.  The windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, WEIGHT_CYCLE))
    weighted = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(ordered) - 1) % len(WEIGHT_CYCLE)))
    )
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * MAX_REPEATS
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("source_size") * F.lit(float(MAX_REPEATS)), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def pareto_rank(key: Column, inclusion_odds: Column) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 without changing the order."""
    uniform = (F.shiftrightunsigned(key, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rank = uniform / (1 - uniform) / inclusion_odds
    return rank / (1 + rank)


def _row_key(seed: int) -> Column:
    return F.xxhash64("doc_id", "text", "source", F.lit(seed))


def mix(docs: DataFrame, preference: Column | None = None, seed: int = 17) -> DataFrame:
    """Number of copies of every document that brings each source near its target.

    ``docs`` needs doc_id, text and source; ``preference`` is a positive column
    over them that multiplies a document's inclusion odds (default: all alike).
    Returns doc_id, key (a hash of the row), size, source_size, target, copies and
    taken (= copies * size), one row per input row.  Reruns agree.  A null or empty text has size 0 and is
    never sampled; a null source is a source of its own; repeated rows are
    separate documents; other columns are ignored.
    """
    sized = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.coalesce(preference if preference is not None else F.lit(1.0), F.lit(1.0)).alias("preference"),
            _row_key(seed).alias("key"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "mix-sizes",
    )
    targets = materialize(source_targets(sized), "mix-targets")
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(repeats + F.lit(1e-9))
    share = F.greatest(repeats - whole, F.lit(0.0))
    placed = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("whole", whole)
        .withColumn("open_words", share * F.col("source_size"))
        .withColumn("rank", pareto_rank(F.col("key"), F.col("preference") * share / (1 - share)))
        .withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
        .withColumn("drawn", (F.col("size") > 0) & (F.col("open_words") > 0))
        .select("row", "doc_id", "key", "source", "size", "source_size", "target", "whole", "open_words", "rank", "bin", "drawn")
    )
    chosen = _sample(placed.filter("drawn"))
    copies = F.col("whole") + F.coalesce(F.col("extra"), F.lit(0))
    return placed.join(chosen, "row", "left").select(
        "doc_id",
        "key",
        "size",
        "source_size",
        "target",
        copies.cast("long").alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"),
    )


def _sample(drawn: DataFrame) -> DataFrame:
    """Rows taken once more, by rank.

    A long document at the cut can leave many words open, so the ranks behind it
    are tried once more with the documents that still fit, and at last the one
    document nearest to the rest is added if that brings the source nearer.
    """
    first, rest = _fill(drawn)
    left = drawn.join(first, "row", "left_anti").drop("open_words")
    left = materialize(left.join(rest, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-left")
    second, rest = _fill(left.filter("size <= open_words"))
    nearest = (
        left.drop("open_words")
        .join(second, "row", "left_anti")
        .join(rest, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("off", F.abs(F.col("size") - F.col("open_words")))
        .filter("off < open_words")
        .groupBy("source")
        .agg(F.min(F.struct("off", "rank", "row")).alias("pick"))
        .select("pick.row")
    )
    return first.unionAll(second).unionAll(nearest).withColumn("extra", F.lit(1))


def _fill(drawn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lowest ranks whose sizes add up to at most open_words per source, and what stays open.

    Sums per bin of ranks find the bin with the cut; only its rows are sorted.
    """
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (
        drawn.groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.first("open_words").alias("open_words"))
        .withColumn("upto", F.sum("words").over(upto))
    )
    over = F.col("upto") > F.col("open_words")
    cuts = materialize(
        bins.groupBy(F.col("source").alias("of")).agg(
            F.coalesce(F.min(F.when(over, F.col("bin"))), F.max("bin") + 1).alias("cut"),
            F.coalesce(F.max(F.when(~over, F.col("upto"))), F.lit(0)).alias("before"),
            F.first("open_words").alias("all_words"),
        ),
        "mix-cuts",
    )
    around = drawn.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    by_rank = Window.partitionBy("source").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_cut = materialize(
        around.filter("bin = cut")
        .withColumn("upto", F.col("before") + F.sum("size").over(by_rank))
        .filter("upto <= open_words")
        .select("of", "row", "upto"),
        "mix-at-cut",
    )
    used = at_cut.groupBy(F.col("of").alias("at")).agg(F.max("upto").alias("used"))
    rest = cuts.join(used, F.col("of").eqNullSafe(F.col("at")), "left").select(
        "of", (F.col("all_words") - F.coalesce("used", "before")).alias("open_words")
    )
    return around.filter("bin < cut").select("row").unionAll(at_cut.select("row")), rest


def mixed_documents(docs: DataFrame, preference: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with all its columns, each row as often as ``mix`` takes it.

    Rows with equal doc_id, text and source stand for each other.
    """
    wanted = mix(docs, preference, seed).groupBy(F.col("key").alias("wanted_key")).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    same_row = Window.partitionBy("wanted_key").orderBy(F.lit(0))
    found = docs.select(F.struct(*docs.columns).alias("document"), _row_key(seed).alias("row_key")).join(wanted, F.col("row_key") == F.col("wanted_key"))
    once = found.withColumn("nth", F.row_number().over(same_row)).filter("nth = 1")
    return once.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")
