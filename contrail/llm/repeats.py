"""Remove byte strings of a minimum length that occur earlier in the corpus.

Texts are cut into overlapping pieces around anchors, chosen so that two equal
strings of the minimum length always lie in pieces with equal anchors.  Pieces
whose anchor occurs once are done; equal pieces are folded to their first place;
what is left is brought together by anchor and compared with a Burrows-Wheeler
transform: extending strings backwards, breadth first, yields common prefixes by
increasing length, up to the minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.shingles import mixed
from contrail.session import materialize

MIN_BYTES = 100
ANCHOR_BYTES = 16
#: Strings of the minimum length hold this many possible anchors; the one with the smallest hash is theirs.
CHOICES = MIN_BYTES - ANCHOR_BYTES + 1
#: A string of the minimum length has at least so many bytes on one side of its anchor.
BESIDE = (MIN_BYTES - ANCHOR_BYTES) // 2
#: Pieces of one anchor that are compared at once, and bytes gathered before a transform is built.
BLOCK_PIECES, SHARD_BYTES = 1 << 14, 1 << 18

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, as long as the longest text so far."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if length > len(self.up):
            bases = (_BASE, pow(_BASE, -1, 1 << 64))
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(2 * length, base, np.uint64)])) for base in bases
            )
        return self.up[:length], self.down[:length]


_POWERS = _Powers()


def pieces(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, start and length of the pieces of one text.

    Every string of the minimum length lies in the piece of its anchor, and equal
    strings have anchors with equal hashes.
    """
    count = len(data) - MIN_BYTES + 1
    if count < 1:
        return tuple(np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    codes = np.frombuffer(data, np.uint8)
    up, down = _POWERS.of(len(codes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[codes] * up[:-1])])
    grams = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * down[: len(codes) - ANCHOR_BYTES + 1])
    # the place in the low half finds the first of equal hashes
    least, width = grams & np.uint64(0xFFFFFFFF << 32) | np.arange(len(grams), dtype=np.uint64), 1
    while width < CHOICES:
        step = min(width, CHOICES - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # strings in a row with one anchor share a piece
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ends = np.concatenate([starts[1:], [count]]) + MIN_BYTES - 1
    content = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return grams[least[starts] & np.uint64(0xFFFFFFFF)], content, starts, ends - starts


def own_repeats(content: np.ndarray) -> np.ndarray:
    """Which pieces of a text equal an earlier piece of it."""
    repeated = np.ones(len(content), bool)
    repeated[np.unique(content, return_index=True)[1]] = False
    return repeated


def common_prefixes(text: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in order of their first ``limit`` codes, and where a new prefix of that length begins.

    ``text`` holds codes from 0 to 511 and is read as a circle.
    """
    size = len(text)
    rank, width = np.zeros(size, np.uint64), 7
    for k in range(width):
        rank = (rank << np.uint64(9)) | np.roll(text, -k).astype(np.uint64)
    while True:
        order = np.argsort(rank)
        if width >= limit:
            break
        ordered = rank[order]
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
        rank, width = (rank << np.uint64(32)) | np.roll(rank, -width), 2 * width
    transform = text[order - 1].astype(np.int16)
    places = np.argsort(transform, kind="stable").astype(np.int32)  # the k-th suffix continues the one at places[k] backwards
    ordered = transform[places]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    waiting = np.flatnonzero(~fresh)
    low, high = places[waiting - 1], places[waiting]
    for _ in range(1, limit):
        before = np.cumsum(fresh, dtype=np.int32)
        parted = before[high] > before[low]
        if not parted.any():
            break
        fresh[waiting[parted]] = True
        waiting, low, high = waiting[~parted], low[~parted], high[~parted]
    return order, fresh


def later_strings(contents: list[bytes], documents: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, first, last start) of runs of strings that also start earlier; documents are ranked by their numbers."""
    sizes = np.array([len(content) for content in contents])
    text = np.frombuffer(b"\0".join([*contents, b""]), np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)
    offset = np.arange(len(text)) - (ends - sizes)[piece]
    key = (documents[piece] << 36) + starts[piece] + offset
    key[offset > sizes[piece] - MIN_BYTES] = np.iinfo(np.int64).max
    order, fresh = common_prefixes(text, MIN_BYTES)
    key, heads = key[order], np.flatnonzero(fresh)
    earliest = np.repeat(np.minimum.reduceat(key, heads), np.diff(np.append(heads, len(key))))
    later = np.unique(key[(key > earliest) & (key < np.iinfo(np.int64).max)])
    first = np.flatnonzero(np.diff(later, prepend=-2) != 1)
    last = np.append(first[1:], len(later)) - 1
    return later[first] >> 36, later[first] & ((1 << 36) - 1), later[last[: len(first)]] & ((1 << 36) - 1)


def may_share(contents: list[bytes], anchors: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which pieces may share a string of the minimum length with another piece of their group.

    Such a string holds the anchor, and at least ``BESIDE`` bytes before or after
    it.  A piece whose bytes on both sides are like no other's is done.
    """
    text, sizes = np.frombuffer(b"".join(contents), np.uint8), np.array([len(content) for content in contents])
    ends = np.cumsum(sizes)
    up, down = _POWERS.of(len(text) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[text] * up[:-1])])
    grams = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * down[: len(text) - ANCHOR_BYTES + 1])
    piece = np.repeat(np.arange(len(sizes)), sizes)[: len(grams)]
    found = np.flatnonzero(grams == anchors[piece])
    at = found[np.unique(piece[found], return_index=True)[1]]
    shared = np.zeros(len(sizes), bool)
    for low in (at - BESIDE, at + ANCHOR_BYTES):
        whole = np.flatnonzero((low >= ends - sizes) & (low + BESIDE <= ends))
        start = low[whole]
        beside = mixed((sums[start + BESIDE] - sums[start]) * down[start]) + groups[whole].astype(np.uint64) * _VALUES[0]
        _, first, times = np.unique(beside, return_inverse=True, return_counts=True)
        shared[whole[times[first] > 1]] = True
    return shared


def _keyed(docs: DataFrame) -> DataFrame:
    """doc (id and tag of the text, ordered like the ids) and text of each distinct document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("tag")).alias("doc"), text.alias("text"))


def _same(other: DataFrame) -> Column:
    return F.col("doc.id").eqNullSafe(other["id"]) & (F.col("doc.tag") == other["tag"])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings to remove, from pieces sorted by group; groups are joined until they fill a transform."""

    def flush(rows: pd.DataFrame) -> pd.DataFrame:
        documents = rows[["id", "tag"]].drop_duplicates().sort_values(["id", "tag"], na_position="first", ignore_index=True)
        number = rows[["id", "tag"]].merge(documents.reset_index(), how="left", on=["id", "tag"])["index"].to_numpy()
        document, first, last = later_strings(list(rows["content"]), number, rows["start"].to_numpy())
        return documents.iloc[document].assign(start=first, end=last + MIN_BYTES)

    def compare(rows: pd.DataFrame, heads: np.ndarray) -> Iterator[pd.DataFrame]:
        """Whole groups, which begin at row 0 and at ``heads``."""
        group = np.searchsorted(heads, np.arange(len(rows)), "right")
        shared = may_share(rows["content"].to_list(), rows["anchor"].to_numpy().view(np.uint64), group)
        rows, group = rows[shared], group[shared]
        if len(rows):
            new = np.flatnonzero(np.diff(group)) + 1
            shard = np.cumsum(rows["content"].str.len().to_numpy())[new - 1] // SHARD_BYTES
            cuts = [0, *new[np.diff(shard, prepend=0) > 0], len(rows)]
            yield from (flush(rows.iloc[low:high]) for low, high in zip(cuts, cuts[1:]))

    names, rest = ["anchor", "low", "high"], None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[names].to_numpy()
        heads = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        if len(heads):  # the last group may go on in the next batch
            yield from compare(rows.iloc[: heads[-1]], heads[:-1])
            rows = rows.iloc[heads[-1] :]
        rest = rows
    if rest is not None and len(rest):
        yield from compare(rest, np.empty(0, np.int64))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of strings of 100 bytes that also start earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same
    one; strings are judged on the texts as given.  Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept (the bytes that stay).  A null text
    counts as empty.  Rows that repeat both id and text are one document and get
    the same result; different texts of one id are ordered by their hashes; a null
    id comes first.
    """
    keyed = _keyed(docs)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                anchor, content, *_ = pieces(text.encode("utf-8", "replace"))
                found.append(anchor[~own_repeats(content)].view(np.int64))
            yield pd.DataFrame({"anchor": np.concatenate(found)})

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch["text"]):
                anchor, content, start, length = pieces(text.encode("utf-8", "replace"))
                new = ~own_repeats(content)
                found.append((anchor[new].view(np.int64), content[new].view(np.int64), start[new], length[new], np.full(new.sum(), row)))
            *columns, rows = (np.concatenate(parts) for parts in zip(*found, strict=True))
            documents = batch[["id", "tag"]].iloc[rows].reset_index(drop=True)
            yield documents.assign(**dict(zip(("anchor", "content", "start", "length"), columns, strict=True)))

    shared = keyed.select("text").mapInPandas(anchors, "anchor long").groupBy("anchor").count().filter("count > 1").select("anchor")
    flat = keyed.select("doc.*", "text")
    found = materialize(
        flat.mapInPandas(places, "anchor long, content long, id long, tag long, start long, length long").join(shared, "anchor"),
        "shared-pieces",
    )
    place = F.struct("id", "tag", "start")
    firsts = materialize(found.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max("length").alias("length")), "first-pieces")
    kinds = firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    copies = found.join(firsts.drop("length"), ["anchor", "content"]).filter(place != F.col("first"))
    whole = copies.select("id", "tag", "start", (F.col("start") + F.col("length")).alias("end"))

    wanted = (
        firsts.join(kinds, "anchor")
        .groupBy("first.id", "first.tag")
        .agg(*(F.collect_list(column).alias(name) for name, column in (("anchor", "anchor"), ("start", "first.start"), ("length", "length"), ("kinds", "kinds"))))
    )
    block = F.pmod(F.xxhash64("id", "tag"), F.ceil(F.col("kinds") / BLOCK_PIECES))
    cut = _cut_pieces(keyed.join(wanted, _same(wanted)).select("doc.*", "text", "anchor", "start", "length", "kinds"))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("kinds") / BLOCK_PIECES) - 1))
    spread = (
        cut.withColumn("block", block)
        .withColumn("other", partner)
        .select("anchor", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "tag", "start", "content")
    )
    compared = (
        spread.repartition("anchor", "low", "high")
        .sortWithinPartitions("anchor", "low", "high")
        .mapInPandas(_compare, "id long, tag long, start long, end long")
    )
    spans = whole.unionAll(compared).groupBy("id", "tag").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return keyed.join(spans, _same(spans), "left").select("doc.id", "text", "starts", "ends").mapInPandas(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _cut_pieces(texts: DataFrame) -> DataFrame:
    """One row per wanted piece with its bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents = []
            for text, starts, lengths in zip(batch["text"], batch["start"], batch["length"], strict=True):
                data = text.encode("utf-8", "replace")
                contents += [data[start : start + length] for start, length in zip(starts.tolist(), lengths.tolist(), strict=True)]
            wanted = {name: np.concatenate(batch[name].to_list()) for name in ("anchor", "start", "kinds")}
            documents = batch[["id", "tag"]].iloc[np.repeat(np.arange(len(batch)), batch["start"].str.len())].reset_index(drop=True)
            yield documents.assign(**wanted, content=contents)

    return texts.mapInPandas(cut, "anchor long, start long, kinds long, id long, tag long, content binary")


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without their spans and without pieces that repeat within them."""
    for batch in batches:
        rows = []
        for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"], strict=True):
            data = text.encode("utf-8", "replace")
            _, content, start, length = pieces(data)
            again = own_repeats(content)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, start[again], 1)
            np.add.at(edges, (start + length)[again], -1)
            if starts is not None:
                np.add.at(edges, starts, 1)
                np.add.at(edges, ends, -1)
            gone = np.cumsum(edges)[:-1] > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((len(data), len(data) - len(kept), runs, kept))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=batch["id"].to_numpy())
