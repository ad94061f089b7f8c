"""Join documents whose word shingles overlap, with Bayesian pruning of candidates.

Texts with equal words are one node.  Nodes that share a band of MinHash values
are candidates; groups of candidates are cut into blocks that are compared in
pairs.  For every pair, MinHash values are compared a few at a time, and the pair
is dropped as soon as the probability that it reaches the threshold is below a
tolerance.  What is left is verified on the shingles themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.shingles import mixed, shingle_hashes, word_hashes
from contrail.session import materialize

THRESHOLD = 0.8
#: A pair at the threshold misses all bands with a probability of 6 in a million.
BANDS, BAND_VALUES = 30, 5
VALUES = BANDS * BAND_VALUES
#: MinHash values compared before each decision, and the probability at which a pair is given up.
STEP, TOLERANCE = 15, 1e-6
#: Most texts and shingles in a block, but for a single longer text.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 19

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 1 << 31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(1, 1 << 63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte of each MinHash value, and a 64-bit hash of the whole values of each band.

    Bytes are enough to compare a pair.  Over billions of texts, bands of bytes
    would meet by chance and chain unrelated texts together.
    """
    low, best = (shingles >> np.uint64(32)).astype(np.uint32), np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        best = np.minimum(best, (low[start : start + 2048] * _FACTORS + _SHIFTS).min(axis=1))
    bands = mixed((best.reshape(BANDS, BAND_VALUES) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64))
    return (best * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8), bands


@cache
def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """After each step, the matches below which the threshold is out of reach.

    From a uniform prior over similarities; bytes of different values are equal
    once in 256 times.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    equal = similarity + (1 - similarity) / 256
    least = []
    for compared in range(STEP, VALUES + 1, STEP):
        for matches in range(compared + 1):
            logs = matches * np.log(equal) + (compared - matches) * np.log1p(-equal)
            chance = np.exp(logs - logs.max())
            if chance[similarity >= threshold].sum() >= tolerance * chance.sum():
                break
        least.append(matches)
    return least


def _row_key() -> Column:
    """Identifies a document by its id and text; nulls differ from all values."""
    nulls = (F.col(name).isNull().cast("string") for name in ("doc_id", "text"))
    return F.unhex(F.md5(F.concat_ws("|", *nulls, F.col("doc_id").cast("string"), F.col("text"))))


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, the hash of the text's words (null without words), signature, bands and number of shingles."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = word_hashes(text or "")
                shingles = shingle_hashes(words)
                if len(words):
                    key = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
                    rows.append((key, *(part.tobytes() for part in signature(shingles)), len(shingles)))
                else:
                    rows.append((None, None, None, 0))
            signed = pd.DataFrame(rows, columns=["words", "signature", "bands", "size"], index=batch.index)
            yield pd.concat([batch[["doc_id", "row_key"]], signed], axis=1)

    schema = "doc_id long, row_key binary, words binary, signature binary, bands binary, size long"
    return docs.select(F.col("doc_id").cast("long"), "text", _row_key().alias("row_key")).mapInPandas(sign, schema)


def _candidates(nodes: DataFrame) -> DataFrame:
    """(node, component) of nodes that share a band with another one, directly or through others."""
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("bands", 8 * k + 1, 8)) for k in range(BANDS)))
    banded = nodes.select("node", F.explode(bands).alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    links = banded.join(hubs, "band").filter("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return components(links)


def _compare(pairs: pd.DataFrame) -> pd.DataFrame:
    """Links between two blocks (or within one): per text, how many documents it links to, and a hub of its links."""
    row, column = pairs["low"].iat[0], pairs["high"].iat[0]
    pairs = pairs.sort_values("node", ignore_index=True)
    block, copies = pairs["block"].to_numpy(), pairs["copies"].to_numpy()
    signatures = np.frombuffer(b"".join(pairs["signature"]), np.uint8).reshape(-1, VALUES)
    shingles = [np.frombuffer(data, np.uint64) for data in pairs["shingles"]]
    sizes = np.array([len(s) for s in shingles])
    _, numbers = np.unique(np.concatenate(shingles), return_inverse=True)
    ends = np.cumsum(sizes)
    links, hub, need = np.zeros(len(pairs), int), np.arange(len(pairs)), least_matches()
    marked = np.zeros(numbers.max() + 1, bool)

    def root(k: int) -> int:
        while hub[k] != k:
            hub[k] = hub[hub[k]]
            k = hub[k]
        return k

    right = np.flatnonzero(block == column)
    for a in np.flatnonzero(block == row):
        left = right[right > a] if row == column else right
        matches = np.zeros(len(left), int)
        for step, least in enumerate(need):
            part = slice(step * STEP, step * STEP + STEP)
            matches = matches + (signatures[left, part] == signatures[a, part]).sum(axis=1)
            left, matches = left[matches >= least], matches[matches >= least]
        if not len(left):
            continue
        own = numbers[ends[a] - sizes[a] : ends[a]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[numbers[ends[b] - sizes[b] : ends[b]]]) for b in left])
        marked[own] = False
        left = left[shared >= THRESHOLD * (sizes[a] + sizes[left] - shared)]
        links[a] += copies[left].sum()
        links[left] += copies[a]
        for b in left:
            low, high = sorted((root(a), root(b)))
            hub[high] = low
    linked = np.flatnonzero(links)
    nodes = pairs["node"].to_numpy()
    return pd.DataFrame({"node": nodes[linked], "hub": nodes[[root(k) for k in linked]], "links": links[linked]})


def _verified(docs: DataFrame, nodes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(node, hub, links) from comparing all candidates of a component, in blocks."""
    placed = nodes.join(candidates, "node")
    blocks = placed.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("long").alias("blocks")
    )
    placed = placed.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_hashes(word_hashes(text)).tobytes())

    texts = docs.select("text", _row_key().alias("row_key")).join(placed, "row_key").dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    spread = (
        texts.withColumn("shingles", shingles("text"))
        .select("node", "component", "copies", "signature", "shingles", "block", other.alias("other"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other")
    )
    return spread.groupBy("component", "low", "high").applyInPandas(_compare, "node long, hub long, links long")


def similarity_classes(docs: DataFrame) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a class is what links connect.  Words are compared
    without letter case and ASCII punctuation.  Returns doc_id, class_id (the
    smallest doc_id of the class), n_links, keep (true for one document of each
    class) and row_key, one row per document.  Repeated rows are linked
    documents.  Documents without words, such as null texts, link to none.
    """
    signed = materialize(_signed(docs), "signed-documents")
    nodes = materialize(
        signed.filter("words is not null")
        .groupBy("words")
        .agg(
            F.count("*").alias("copies"),
            F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key"),
            F.first("signature").alias("signature"),
            F.first("bands").alias("bands"),
            F.first("size").alias("size"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-texts",
    )
    links = materialize(_verified(docs, nodes, materialize(_candidates(nodes), "candidates")), "links")
    classes = components(links.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (
        nodes.select("words", "copies", "node")
        .join(counted, "node", "left")
        .join(classes, "node", "left")
        .select("words", F.coalesce("component", "node").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    member = materialize(signed.select("doc_id", "row_key", "words").join(grouped, "words", "left"), "class-members")
    first = member.filter("class is not null").groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    )
    return member.join(first, "class", "left").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("class").isNull() | (F.col("first.row_key") == F.col("row_key"))).alias("keep"),
        "row_key",
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, but only one document of each class of near duplicates.

    Rows that repeat both id and text are one document, also if it has no words;
    documents without words otherwise stay.  An empty table stays empty.
    """
    kept = similarity_classes(docs).filter("keep").select(F.col("row_key").alias("kept_key")).distinct()
    same_row = Window.partitionBy("kept_key").orderBy(F.lit(0))
    found = docs.select(F.struct(*docs.columns).alias("document"), _row_key().alias("row_key")).join(kept, F.col("row_key") == F.col("kept_key"))
    return found.withColumn("nth", F.row_number().over(same_row)).filter("nth = 1").select("document.*")
