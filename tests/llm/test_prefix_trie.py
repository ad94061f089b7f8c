from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
from contrail.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, turns string, depth int, digest string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)


def built(spark, rows):
    turns = prefix_trie.ordered_turns(table(spark, rows))
    return sorted(map(tuple, prefix_trie.trie(prefix_trie.with_shared_starts(turns)).collect()), key=repr)


def expected(rows):
    """The same nodes from a dictionary of whole prefixes."""
    own = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0)):
        own[conv_id].append((role or "", text or ""))
    rebuilt = {}
    for c, turns in own.items():
        taken = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(own.get(c - c % 20, [])[:taken] + turns[taken:])
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    nodes = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c in convs if rebuilt[c] == node))
        saved = sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below if other)
        leaves = sum(not any(longer[:-1] == other and longer for longer in below) for other in below)
        nodes.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(other) == len(node) + 1 for other in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(nodes, key=repr)


def test_equals_prefix_dictionary(spark):
    """Made-up chats: few different turns, so that many beginnings agree; some whole conversations repeat."""
    draw = random.Random(4)
    rows = []
    for c in range(150):
        if c not in (40, 41, 77):
            for turn in range(draw.choice([1, 2, 2, 3, 4, 7])):
                rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", draw.choice(["hello", "hello there", "a  b\tc", "", None])))
    rows += [(c, turn, "user", f"one long chat, turn {turn}") for c in range(200, 240) for turn in range(5)]
    rows += [(300, None, None, "first"), (300, 0, "user", "second"), (10**12, 0, "u", "ser"), (10**12 + 20, 0, "us", "er")]
    draw.shuffle(rows)
    assert built(spark, rows) == expected(rows)


def test_repeated_turns_long_conversation_and_none(spark):
    rows = [(20, 0, "user", "again")] * 3 + [(21, turn, "user", "on and on") for turn in range(3000)]
    nodes = built(spark, rows)
    assert max(node[1] for node in nodes) in (3000, 2999 + 3)
    assert sum(node[3] for node in nodes if node[1] == 0) == 2
    assert built(spark, []) == []
    assert built(spark, [(None, 0, "user", "no id")]) == []


def test_slots_are_perfect():
    draw = np.random.default_rng(3)
    keys = draw.integers(0, 40, (5000, 2)).astype("<u8")
    slots, count = prefix_trie.perfect_slots(keys)
    pairs = {(slot, *key) for slot, key in zip(slots.tolist(), keys.tolist())}
    assert len(pairs) == count == len({tuple(key) for key in keys.tolist()})
    assert sorted({slot for slot, *_ in pairs}) == list(range(count))
