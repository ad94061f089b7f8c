"""Quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.labelled import held_out, training_texts
from contrail.llm.trees import Forest, fit

#: Byte classes whose shares of the text are features.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&<>@^~",
    b"|",
    b"!?",
    b".,;:",
    b" ",
    b"\n",
    bytes(range(128, 256)),
)
_MEMBERS = np.array([[byte in members for members in BYTE_CLASSES] for byte in range(256)], dtype=float)
HELD_OUT = (4, 2)
ACCEPT = 0.7


def statistics(texts: pd.Series) -> np.ndarray:
    """One row of features per text; a null text counts as empty."""
    rows = np.zeros((len(texts), len(BYTE_CLASSES) + 7))
    for row, text in zip(rows, texts, strict=True):
        text = text or ""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        words, lines = text.split(), text.split("\n")
        counts = Counter(words)
        row[: len(BYTE_CLASSES)] = np.bincount(data, minlength=256) @ _MEMBERS / max(1, len(data))
        total = max(1, len(words))
        row[len(BYTE_CLASSES) :] = (
            np.log1p(len(words)),
            len(data) / total,
            len(counts) / total,
            max(counts.values(), default=0) / total,
            sum(map(str.isupper, counts)) / max(1, len(counts)),
            len(set(lines)) / len(lines),
            sum(len(word) == 1 for word in counts) / max(1, len(counts)),
        )
    return rows


def train(docs: DataFrame, labels: DataFrame) -> Forest:
    """Fit the classifier on labelled documents outside the held-out part."""
    examples = training_texts(docs, labels, "quality", held_out(*HELD_OUT))
    features = F.pandas_udf(lambda texts: pd.Series(list(statistics(texts))), "array<double>")
    found = examples.select(features("text").alias("row"), "label").toPandas()
    width = len(BYTE_CLASSES) + 7
    return fit(np.vstack(found["row"]) if len(found) else np.zeros((0, width)), found["label"].to_numpy(float))


def score(text: Column, forest: Forest) -> Column:
    """Probability that a text is of good quality."""
    return F.pandas_udf(lambda texts: pd.Series(forest.score(statistics(texts))), "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of at least 0.7) for every document.

    Null and empty texts get the score of an empty text; without labels every
    score is one half.  Other columns are ignored.
    """
    scored = docs.select("doc_id", held_out(*HELD_OUT).alias("held_out"), score(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
