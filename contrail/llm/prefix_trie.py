"""The trie of conversation beginnings: what many conversations share, and what sharing saves.

A node is a distinct sequence of first turns, named by a 128-bit digest chained
over the turns.  Conversations are dealt out freely; each shard gives its distinct
digests the slots of a minimal perfect hash table, scatters what its conversations
bring into flat arrays and adds it up through the parents' slots, deepest first.
Shards' nodes then add up by digest, so that no task holds a whole subtree, however
many conversations begin alike.

What a subtree sums over *distinct* nodes would not add up over shards.  So every
node belongs to its smallest member, which is in one shard only.  A conversation
owns the end of its path, from some depth on, as members of a node are members of
its parents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import word_count
from contrail.session import materialize

DIGEST_BYTES = 16
#: Digest of the sequence without turns.
ROOT = bytes(DIGEST_BYTES)
#: Odd numbers that mix the bits of a digest's halves.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its turns in order, each as (turn, digest, words).

    Null turns come first; of equal turn numbers the smaller digest does.  A null
    role or text counts as empty, and rows without a conv_id are left out.  The
    texts themselves stay behind: a turn takes some 60 bytes, however long it is.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), word_count(F.col("text")).alias("words"))
    return conversations.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def with_shared_starts(turns: DataFrame, every: int = 20, longest: int = 3) -> DataFrame:
    """Conversations whose first turns come from the one with the next lower id divisible by ``every``.

    How many, 0 to ``longest``, is drawn by a hash of the conv_id; they take the
    place of as many own turns.  If the other conversation is shorter or absent,
    fewer or none come from it.
    """
    base = F.col("conv_id") - F.col("conv_id") % every
    starts = turns.filter(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("base"), F.slice("turns", 1, longest).alias("start"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).cast("int")
    none = F.array().cast(turns.schema["turns"].dataType)
    rest = F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))
    return turns.join(starts, base == F.col("base"), "left").select(
        "conv_id", F.concat(F.slice(F.coalesce("start", none), F.lit(1), taken), rest).alias("turns")
    )


def paths(turns: DataFrame) -> DataFrame:
    """conv_id, path (the chained digests of all its nodes, the root's first) and words of each node's last turn."""

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chained = []
            for digests in batch["digests"]:
                nodes = [ROOT]
                for at in range(0, len(digests), DIGEST_BYTES):
                    nodes.append(hashlib.blake2b(nodes[-1] + digests[at : at + DIGEST_BYTES], digest_size=DIGEST_BYTES).digest())
                chained.append(b"".join(nodes))
            words = [np.append(0, words).astype("<i8").tobytes() for words in batch["words"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "path": chained, "words": words})

    digests = F.unhex(F.array_join(F.transform("turns", lambda turn: turn.digest), ""))
    flat = turns.select("conv_id", digests.alias("digests"), F.col("turns.words").alias("words"))
    return flat.mapInPandas(chain, "conv_id long, path binary, words binary")


def perfect_slots(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """For rows of two integers each, a slot per row, the same for equal rows only, and the number of slots.

    The slots are numbered without gaps.  Level by level, the keys left are hashed
    to places; a place that only equal keys hash to becomes a slot, which comparing
    the whole keys decides, and the others go on to the next level.
    """
    slots, count, level = np.empty(len(keys), np.int64), 0, 0
    left = np.arange(len(keys))
    while len(left):
        level += 1
        size = 2 * len(left)
        mixed = keys[left] @ MULTIPLIERS + np.uint64(level)
        mixed = (mixed ^ (mixed >> np.uint64(33))) * MULTIPLIERS[0]
        place = ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)
        holder = np.empty(size, np.int64)
        holder[place] = left
        shared = np.zeros(size, bool)
        shared[place[(keys[holder[place]] != keys[left]).any(axis=1)]] = True
        alone = ~shared[place]
        used = np.zeros(size, np.int64)
        used[place[alone]] = 1
        slots[left[alone]] = count + np.cumsum(used)[place[alone]] - 1
        count += int(used.sum())
        left = left[~alone]
    return slots, count


class Shard:
    """The nodes of some conversations in flat arrays, one place per slot."""

    def __init__(self, batch: pd.DataFrame):
        keys = np.frombuffer(b"".join(batch["path"]), "<u8").reshape(-1, 2)
        lengths = batch["path"].str.len().to_numpy() // DIGEST_BYTES
        self.ends = np.cumsum(lengths) - 1
        self.conversation = np.repeat(np.arange(len(batch)), lengths)
        self.row_depth = np.arange(len(keys)) - np.repeat(self.ends - lengths + 1, lengths)
        self.slots, self.count = perfect_slots(keys)
        self.keys = np.empty((self.count, 2), "<u8")
        self.keys[self.slots] = keys
        self.depth = np.empty(self.count, np.int64)
        self.depth[self.slots] = self.row_depth
        self.below = np.flatnonzero(self.row_depth)
        self.parent = np.full(self.count, -1)
        self.parent[self.slots[self.below]] = self.slots[self.below - 1]
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1)[:0:-1]

    def scatter(self, slots: np.ndarray, values, start: int = 0, by: np.ufunc = np.add) -> np.ndarray:
        """An array of ``start`` with ``values`` brought in at ``slots``."""
        out = np.full(self.count, start, np.int64)
        by.at(out, slots, values)
        return out

    def up(self, values: np.ndarray, by: np.ufunc = np.add) -> np.ndarray:
        """Each node's value joined with those of all nodes below it."""
        for level in self.levels:
            by.at(values, self.parent[level], values[level])
        return values

    def smallest_member(self, conv_ids: np.ndarray) -> np.ndarray:
        return self.up(self.scatter(self.slots[self.ends], conv_ids, np.iinfo(np.int64).max, np.minimum), np.minimum)

    def digests(self, of: np.ndarray) -> list[bytes | None]:
        """Digests of the given slots; none for the root's parent."""
        return [None if slot < 0 else key.tobytes() for slot, key in zip(of, self.keys[of])]


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per shard and node: its smallest member and whether a node lies below it."""
    for batch in batches:
        if len(batch):
            shard = Shard(batch)
            inner = shard.scatter(shard.slots[shard.below - 1], 1, by=np.maximum)
            yield pd.DataFrame({
                "digest": shard.digests(np.arange(shard.count)),
                "depth": shard.depth,
                "conv_id": shard.smallest_member(batch["conv_id"].to_numpy()),
                "inner": inner,
            })


def owned(paths: DataFrame) -> DataFrame:
    """Conversations that are the smallest member of a node: from which depth on, and whether none goes on from their end."""
    nodes = paths.mapInPandas(_members, "digest binary, depth long, conv_id long, inner long")
    nodes = nodes.groupBy("digest", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner"))
    last = F.max(F.struct("depth", "inner"))
    return nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), (last["inner"] == 0).alias("is_leaf"))


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per shard and node: what its conversations add to the node's figures."""
    for batch in batches:
        if len(batch):
            shard = Shard(batch)
            ends = shard.slots[shard.ends]
            words = np.frombuffer(b"".join(batch["words"]), "<i8")
            # The first owner's turns are needed; what later members repeat is saved.
            repeated = shard.row_depth < batch["owned_from"].to_numpy()[shard.conversation]
            first = shard.below[~repeated[shard.below]]
            yield pd.DataFrame({
                "digest": shard.digests(np.arange(shard.count)),
                "parent": shard.digests(shard.parent),
                "depth": shard.depth,
                "conv_id": shard.smallest_member(batch["conv_id"].to_numpy()),
                "n_convs": shard.up(shard.scatter(ends, 1)),
                "n_children": shard.scatter(shard.slots[first - 1], 1),
                "n_leaves": shard.up(shard.scatter(ends, batch["is_leaf"].to_numpy().astype(np.int64))),
                "saved_tokens": shard.up(shard.scatter(shard.slots, words * repeated)),
            })


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by digest and conv_id, as one text per run of equal digests."""
    for batch in batches:
        if len(batch):
            ids, digests = batch["conv_id"].tolist(), batch["digest"].tolist()
            cuts = [0, *(i for i in range(1, len(ids)) if digests[i] != digests[i - 1]), len(ids)]
            runs = [(digests[low], ids[low], ",".join(map(str, ids[low:high]))) for low, high in zip(cuts, cuts[1:])]
            yield pd.DataFrame(runs, columns=["digest", "first_id", "ids"])


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hash per digest over its texts, which arrive in order and are not kept."""
    digest, state = None, None
    for batch in batches:
        done = []
        for of, ids in zip(batch["digest"], batch["ids"]):
            if of == digest:
                state.update(b",")
            else:
                if state:
                    done.append((digest, state.hexdigest()))
                digest, state = of, hashlib.sha256()
            state.update(ids.encode())
        yield pd.DataFrame(done, columns=["digest", "ends_sha256"])
    if state:
        yield pd.DataFrame([(digest, state.hexdigest())], columns=["digest", "ends_sha256"])


def hashed_ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined conv_ids that end at each digest.

    The ids are first sorted by range and joined to longer texts, so that copies of
    one conversation reach the task that hashes them in few rows, which it streams.
    """
    ends = paths.select(F.expr(f"substring(path, -{DIGEST_BYTES})").alias("digest"), "conv_id")
    texts = ends.repartitionByRange("conv_id").sortWithinPartitions("digest", "conv_id")
    texts = texts.mapInPandas(_joined_ids, "digest binary, first_id long, ids string")
    return texts.repartition("digest").sortWithinPartitions("digest", "first_id").mapInPandas(_hashed_ids, "digest binary, ends_sha256 string")


def trie(turns: DataFrame) -> DataFrame:
    """Every node of the trie of conversations given as (conv_id, turns), see :func:`ordered_turns`.

    Returns conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (words that storing each node once saves in the subtree) and
    ends_sha256 (hash of the members that have no further turn).  A conversation
    without turns ends at the root; without conversations there is no node.
    """
    walks = materialize(paths(turns), "conversation-paths")
    mine = walks.join(owned(walks), "conv_id", "left").select(
        "conv_id",
        "path",
        "words",
        F.coalesce("owned_from", F.lit(2**62)).alias("owned_from"),
        F.coalesce("is_leaf", F.lit(False)).alias("is_leaf"),
    )
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    parts = mine.mapInPandas(_totals, "digest binary, parent binary, depth long, conv_id long, " + ", ".join(f"{name} long" for name in figures))
    nodes = materialize(
        parts.groupBy("digest", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in figures)),
        "conversation-nodes",
    )
    parents = nodes.filter("n_children > 0").select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(hashed_ends(walks), "digest", "left")
        .select("conv_id", "depth", "parent_conv_id", *figures, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    )
