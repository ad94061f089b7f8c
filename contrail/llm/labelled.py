"""Labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classifiers are fitted on at most this many labelled documents.
TRAINING_ROWS = 20_000


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's labels are kept for measuring: one of ``folds`` parts by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, held: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out part.

    The documents are those with the lowest hashes of their ids.  Only the chosen
    ids and labels are broadcast; the texts are not shuffled.
    """
    chosen = (
        labels.filter(~held & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("double"))
