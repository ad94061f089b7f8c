"""Quality rules over document texts as a short-circuit cascade of column expressions.

The cost of every rule and the share of documents that it rejects are estimated
on a sample.  The rules then run in order of rejections per cost, and a document
leaves at the first rule it fails, so most texts never reach the dear ones.  The
order changes the running time and the reported rule, never which documents stay.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import WORD
from contrail.session import materialize

SYMBOL = "[#*$%&|<>]"
#: Seconds below which differences between running times say nothing.
LEAST_COST = 0.002


@dataclass(frozen=True)
class QualityRule:
    """``fails`` is a SQL condition for documents to reject; null counts as false."""

    name: str
    fails: str


#: Rules over ``text`` and the columns of ``measure``.
RULES = (
    QualityRule("symbols", "5 * n_symbols > n_words"),
    QualityRule("repeated_lines", "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * size(split(text, '\\n'))"),
    QualityRule("long_words", "word_chars > 25 * n_words"),
    QualityRule("shouting", "2 * regexp_count(text, '[A-Z\\\\u00C0-\\\\u00DE]') > word_chars"),
    QualityRule("exclamations", "4 * (length(text) - length(replace(text, '!', ''))) > n_words"),
)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with its word, symbol and repetition counts.

    Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words: the
    words that lie in three-word windows found twice or more in the text.  A null
    text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(
        "doc_id",
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    windows = F.transform(
        F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"), F.slice("words", 3, F.size("words")).alias("last")),
        lambda w, at: F.struct(F.xxhash64(w["words"], w["next"], w["last"]).alias("window"), at.alias("at")),
    )
    sorted_windows = counted.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"),
    )
    neighbours = F.arrays_zip("windows", F.slice("windows", 2, F.size("windows")).alias("after"))
    # a window equal to the one sorted behind it: both occur twice or more
    pairs = F.filter(neighbours, lambda n: n["windows"]["window"] == n["after"]["window"])
    covered = F.flatten(
        F.transform(
            pairs,
            lambda n: F.array(*(n[side]["at"] + step for side in ("windows", "after") for step in range(3))),
        )
    )
    return sorted_windows.select(
        "doc_id",
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
    )


def order_rules(measured: DataFrame, rules: tuple[QualityRule, ...] = RULES, runs: int = 4) -> list[QualityRule]:
    """``rules`` by estimated rejections per second over the sample ``measured``, best first.

    A rule's cost is its shortest time in some ``runs`` less that of a condition
    without work, so that starting a job doesn't count.  Among rules that reject
    nothing, cheap ones come first.
    """
    sample = materialize(measured, "rule-sample")

    def timed(fails: str) -> tuple[float, float]:
        """Shortest time in seconds, and the share of rows for which ``fails`` is true."""
        share, times = F.avg(F.coalesce(F.expr(fails), F.lit(False)).cast("double")), []
        for _ in range(runs):
            began = time.perf_counter()
            rejected = sample.agg(share).first()[0] or 0.0
            times.append(time.perf_counter() - began)
        return min(times), rejected

    timed("false")  # the first job also pays for loading code
    idle, _ = timed("false")
    rank = {}
    for rule in rules:
        seconds, rejected = timed(rule.fails)
        cost = max(seconds - idle, LEAST_COST)
        rank[rule.name] = (-rejected / cost, cost)
    return sorted(rules, key=lambda rule: rank[rule.name])


def first_failed(rules: list[QualityRule]) -> Column:
    """Name of the first rule that rejects the row, null if none does; later rules aren't evaluated."""
    chain = F.when(F.expr(rules[0].fails), rules[0].name)
    for rule in rules[1:]:
        chain = chain.when(F.expr(rule.fails), rule.name)
    return chain


def judge(docs: DataFrame, rules: tuple[QualityRule, ...] = RULES, sample_rows: int = 2000) -> DataFrame:
    """One verdict per document: its counts, base_failed, kept and failed_rule.

    base_failed: fewer than 50 words, or more than half of them in repeated
    windows.  Such documents are dropped before the cascade.  Empty and null
    texts fail; repeated rows are judged alike; other columns are ignored.  The
    order of the rules is estimated on about ``sample_rows`` random documents.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select("doc_id", "text").sample(share, seed=1).hint("rebalance")
    measured = measure(docs)
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    cascade = first_failed([QualityRule("base", "base_failed"), *order_rules(measure(sample), rules)])
    return (
        measured.withColumn("base_failed", base_failed)
        .withColumn("failed_rule", cascade)
        .withColumn("kept", F.col("failed_rule").isNull())
        .drop("text")
    )
