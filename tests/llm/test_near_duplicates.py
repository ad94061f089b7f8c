from __future__ import annotations

import random
from itertools import combinations

from contrail.llm.components import components
from contrail.llm.near_duplicates import one_of_each_class, similarity_classes


def shingles(text):
    words = "".join(c.lower() if c.isalnum() or ord(c) > 127 else " " for c in text or "").split(" ")
    words = [w for w in words if w]
    size = min(5, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def edited(words, edits, random_source):
    words = list(words)
    for _ in range(edits):
        words[random_source.randrange(len(words))] = f"x{random_source.random()}"
    return " ".join(words)


def test_links_and_classes_equal_brute_force(documents_of, odd_documents):
    pick = random.Random(4)
    texts = []
    for _ in range(12):
        words = [f"w{pick.randrange(500)}" for _ in range(pick.choice([6, 40, 120]))]
        texts += [edited(words, k // 2, pick) for k in range(8)]
    rows = [(100 + k, text, "s") for k, text in enumerate(texts)] + odd_documents
    sets = [shingles(text) for _, text, _ in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if shared and shared >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = {g: min((rows[k][0] is None, rows[k][0] or 0) for k in range(len(rows)) if group[k] == g)[1] for g in group}
    want = sorted(str((rows[k][0], smallest[group[k]] if rows[k][0] is not None else None, links[k])) for k in range(len(rows)))
    found = similarity_classes(documents_of(rows)).collect()
    assert sorted(str((r["doc_id"], r["class_id"], r["n_links"])) for r in found) == want
    assert sum(links) > 50


def test_one_document_of_each_class_stays(odd, empty):
    kept = one_of_each_class(odd)
    assert kept.columns == odd.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 1 and 2 not in ids
    assert {3, 4, 5, 6, 7, 8, 9, None} <= set(ids)
    assert one_of_each_class(empty).count() == 0


def test_documents_that_differ_only_in_nulls_stay_apart(documents_of):
    rows = [(7, None, "s"), (None, "7", "s"), (7, "", "s"), (None, None, "s"), (7, None, "s")]
    kept = one_of_each_class(documents_of(rows)).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, {row[:2] for row in rows}))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(101, 100), (5, 5)], "a long, b long")
    found = dict(components(edges).collect())
    assert found == {k: 1 for k in range(1, 61)} | {100: 100, 101: 100}
