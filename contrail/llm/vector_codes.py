"""Vectors compressed to one byte per part, by codebooks refined over all vectors.

A vector is cut into parts, and every part is replaced by the number of the
nearest entry of its position's codebook.  The search for that entry is exact.
For each dimension the entries' coordinates lie sorted, and every place in that
order has a bit mask of the entries before it.  The distance to the nearest of a
few entries is a first radius.  In each dimension it selects a range of places,
whose entries are the difference of two masks; the entries within reach in every
dimension are those that the masks of all dimensions share.  Only their distances
are computed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Every so many entries, one is measured to find the first radius.
PIVOT_STEP = 16
#: Parts whose candidates are measured together.
CHUNK = 128


class Codebook:
    """The entries of one part position, sorted by every dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0)
        self.coordinates = np.take_along_axis(entries, order, axis=0).T.copy()
        own_bit = np.zeros((count, -(-count // 64)), np.uint64)
        own_bit[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.before = np.zeros((width, count + 1, own_bit.shape[1]), np.uint64)
        for dimension in range(width):
            np.bitwise_or.accumulate(own_bit[order[:, dimension]], axis=0, out=self.before[dimension, 1:])

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part a row of flags: which entries differ by at most the radius in every dimension."""
        shared = np.broadcast_to(~np.uint64(0), (len(parts), -(-len(self.entries) // 64))).copy()
        for x, coordinates, before in zip(parts.T, self.coordinates, self.before):
            first = np.searchsorted(coordinates, x - radius, "left")
            end = np.searchsorted(coordinates, x + radius, "right")
            shared &= before[end] ^ before[first]
        flags = np.unpackbits(shared.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return flags[:, : len(self.entries)].astype(bool)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each part's nearest entry, ties to the lower one, and the squared distance."""
        codes, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for low in range(0, len(parts), CHUNK):
            chunk = parts[low : low + CHUNK]
            to_pivots = ((chunk[:, None] - self.entries[None, ::PIVOT_STEP]) ** 2).sum(axis=2).min(axis=1)
            row, entry = np.nonzero(self.within(chunk, np.sqrt(to_pivots).astype(np.int64) + 1))
            apart = np.take(chunk, row, axis=0)
            apart -= np.take(self.entries, entry, axis=0)
            distances = np.full((len(chunk), len(self.entries)), np.iinfo(np.int64).max)
            distances[row, entry] = np.einsum("ij,ij->i", apart, apart)
            codes[low : low + CHUNK], errors[low : low + CHUNK] = distances.argmin(axis=1), distances.min(axis=1)
        return codes, errors


def _cut(vectors: pd.Series | list, parts: int) -> list[np.ndarray]:
    """Each part position's integers; values so large that distances would overflow count as the largest that don't."""
    rows = np.array([*vectors], np.int64)
    limit = math.isqrt(2**60 // max(1, rows.shape[1])) // 2
    return np.array_split(rows.clip(-limit, limit), parts, axis=1)


def integer_vectors(vectors: DataFrame, scale: int = SCALE, keep: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, the columns ``keep``, and every embedding as ``floor(scale * x)``, written once for the rounds to read.

    Without the rows whose vec_id or vector is null, whose vector holds null or
    non-finite components, or whose vector has another length than most.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    clean = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~unusable)
    width = F.size("embedding").alias("width")
    usual = clean.groupBy(width).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usual_width = F.size("embedding") == (0 if usual is None else usual["width"])
    return materialize(clean.filter(usual_width).select("vec_id", *keep, whole.alias("embedding")), "integer-vectors")


def _sums(parts: int, books: list[np.ndarray]):
    """Per task, part position and entry: how many parts are nearest to it, and their sum."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexed = [Codebook(book) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        totals = [np.zeros_like(book) for book in books]
        for batch in batches:
            if len(batch):
                for part, book, count, total in zip(_cut(batch["embedding"], parts), indexed, counts, totals):
                    codes, _ = book.nearest(part)
                    count += np.bincount(codes, minlength=len(count))
                    np.add.at(total, codes, part)
        for position, (count, total) in enumerate(zip(counts, totals)):
            used = np.flatnonzero(count)
            if len(used):
                yield pd.DataFrame({"part": position, "entry": used, "n": count[used], "total": [*total[used]]})

    return per_task


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part position, from :func:`integer_vectors`.

    A codebook starts as the parts of the ``entries`` smallest vec_ids.  Each
    round assigns every part of every vector to its nearest entry and moves each
    entry to the rounded-down mean of its parts; unused entries stay.  Only the
    codebooks and their sums reach the driver.  Without vectors they are empty.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(entries).collect()
    if not first:
        return [np.zeros((0, 0), np.int64)] * parts
    books = _cut([row["embedding"] for row in first], parts)
    widest = max(book.shape[1] for book in books)
    for _ in range(rounds):
        sums = vectors.mapInPandas(_sums(parts, books), "part int, entry int, n long, total array<long>")
        means = sums.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(widest))).alias("total")
        )
        books = [book.copy() for book in books]
        for mean in means.collect():
            book = books[mean["part"]]
            book[mean["entry"]] = [total // mean["n"] for total in mean["total"][: book.shape[1]]]
    return books


def encode(vectors: DataFrame, books: list[np.ndarray], keep: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, the columns ``keep``, code and error of every row of :func:`integer_vectors`.

    ``code`` has one byte per part, the number of its nearest entry; ``error`` is
    the squared distance between the vector and its entries.
    """

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexed = [Codebook(book) for book in books]
        for batch in batches:
            if len(batch):
                found = [book.nearest(part) for part, book in zip(_cut(batch["embedding"], len(books)), indexed)]
                packed = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                yield batch[["vec_id", *keep]].assign(code=[row.tobytes() for row in packed], error=sum(error for _, error in found))

    kept = vectors.select("vec_id", *keep).schema.add("code", "binary").add("error", "long")
    return vectors.mapInPandas(codes, kept)


def fingerprint(books: list[np.ndarray]) -> str:
    """SHA-256 of all components of all entries in decimal, in order, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """Code of every vector, its error, and the error of all vectors with its label.

    ``vectors`` has vec_id, embedding and label.  Returns vec_id, code (two hex
    digits per part), error, label_error (null labels count as one label; null if
    the sum exceeds a long) and codebooks_sha256.  Rows without a usable vector are
    left out, see :func:`integer_vectors`; rows that repeat a vec_id each get their code.
    """
    whole = integer_vectors(vectors, keep=("label",))
    books = fit(whole)
    coded = materialize(encode(whole, books, keep=("label",)), "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256")
    )
