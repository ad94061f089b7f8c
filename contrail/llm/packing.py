"""Pack documents into token sequences along a space-filling curve.

Documents are turned into hashed vectors, projected to a few dimensions and put
in the order of a Hilbert curve through that space, so that neighbours in a
sequence resemble each other.  The curve is dealt out in ranges; each task cuts
its stretch into full sequences.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
DIMENSIONS = 4
BITS = 8
FEATURES = 1 << 12
#: How the vocabulary's tokenizer splits texts before merging bytes.
SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts without two white-space characters in a row; it needs no lookahead and runs faster.
SPLIT_SINGLE = SPLIT.replace(r"\s+(?!\S)|\s+", r"\s")
VOCABULARY = "byte_bpe_50k.tiktoken"


@cache
def tokenizer(folder: str) -> Callable[[str], list[int]]:
    """Byte-level BPE encoder from the rank file in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    general, single = (
        tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for split in (SPLIT, SPLIT_SINGLE)
    )
    double_space = re.compile(r"\s\s")
    return lambda text: general(text) if double_space.search(text) else single(text)


@cache
def _projection() -> np.ndarray:
    return np.random.default_rng(5).standard_normal((FEATURES, DIMENSIONS))


def document_points(texts: pd.Series) -> np.ndarray:
    """Every text as a point in the unit cube: hashed four-byte strings, projected and squashed."""
    points = np.zeros((len(texts), DIMENSIONS))
    for k, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if len(data) >= 4:
            grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
            counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
            points[k] = counts @ _projection() / np.sqrt(np.square(counts, dtype=float).sum())
    return 1 / (1 + np.exp(-2 * points))


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points in the unit cube, on a grid of ``2**bits`` cells a side."""
    axes = np.minimum(points * (1 << bits), (1 << bits) - 1).astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            turned = (axes[axis] & bit) != 0
            swap = np.where(turned, 0, (axes[0] ^ axes[axis]) & lower)
            axes[0] ^= np.where(turned, lower, swap)
            axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flip
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> level) & 1)
    return key


class _Packer:
    """Cuts a stream of documents into sequences; ``pieces`` holds those of finished sequences."""

    def __init__(self, first_sequence: int) -> None:
        self.sequence, self.room = first_sequence, SEQUENCE_TOKENS
        self.open: list[tuple] = []
        self.pieces: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.room]
            self.open.append((doc_id, start, part, len(ids)))
            start += len(part)
            self.room -= len(part)
            if not self.room:
                self.close()

    def close(self) -> None:
        offset = 0
        for doc_id, start, part, total in self.open:
            self.pieces.append((doc_id, start, len(part), part.tobytes(), total, self.sequence, offset))
            offset += len(part)
        self.sequence, self.room, self.open = self.sequence + 1, SEQUENCE_TOKENS, []

    def finish(self) -> None:
        """Cut the unfinished sequence into sequences whose lengths are powers of two: they need no padding."""
        rest, left = self.open, SEQUENCE_TOKENS - self.room
        self.open = []
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            while room:
                doc_id, start, part, total = rest.pop(0)
                self.open.append((doc_id, start, part[:room], total))
                if len(part) > room:
                    rest.insert(0, (doc_id, start + room, part[room:], total))
                room -= min(room, len(part))
            self.close()


def pack(docs: DataFrame, vocabulary_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 tokens, none of them padded.

    A document is the tokens of its text and one end-of-text token, which is all
    that a null or empty text has.  Returns one row per piece: doc_id, start and
    length in its document, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset.  Texts that repeat are packed as often; other columns
    are ignored.
    """

    @F.pandas_udf("long")
    def curve_key(texts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_key(document_points(texts)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(vocabulary_dir)
        packer = _Packer(TaskContext.get().partitionId() << 33)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(doc_id, np.array([*encode(text or ""), END_OF_TEXT], dtype="<u4"))
                if len(packer.pieces) > 10_000:
                    yield pd.DataFrame(packer.pieces, columns=names)
                    packer.pieces = []
        packer.finish()
        yield pd.DataFrame(packer.pieces, columns=names)

    keyed = docs.select(F.col("doc_id").cast("long"), "text", curve_key("text").alias("key"))
    # the id splits stretches of equal documents
    ties = F.xxhash64("doc_id")
    return (
        keyed.repartitionByRange("key", ties)
        .sortWithinPartitions("key", ties, "doc_id")
        .select("doc_id", "text")
        .mapInPandas(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )
