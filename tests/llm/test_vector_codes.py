from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from contrail.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, label, "x", 0, 1) for i, v, label in vectors], SCHEMA)


def expected(vectors, entries=256, rounds=4):
    """The same codes from plain loops over all entries."""
    usable = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in vectors if v and all(x is not None and math.isfinite(x) for x in v))
    step = len(usable[0][1]) // 4
    books = [[v[p * step : (p + 1) * step] for _, v, _ in usable[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for _, v, _ in usable:
                part = v[p * step : (p + 1) * step]
                groups.setdefault(nearest(part, book)[1], []).append(part)
            books[p] = [[sum(c) // len(c) for c in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [(i, [nearest(v[p * step : (p + 1) * step], books[p]) for p in range(4)], label) for i, v, label in usable]
    errors = [(i, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label) for i, best, label in found]
    return sorted((i, code, error, sum(e for *_, e, of in errors if of == label), digest) for i, code, error, label in errors)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    drawn = [(i, (centres[i % 12] + draw.normal(size=8) * 0.2).tolist(), None if i % 7 == 0 else i % 3) for i in range(420)]
    same = [(1000 + i, drawn[3][1], 2) for i in range(60)]
    odd = [(500, None, 1), (501, [None] * 8, 1), (502, [math.nan] * 8, 1), (503, [math.inf] + [0.0] * 7, 1), (504, [-300.0] * 8, 9)]
    return drawn[::-1] + same + odd


def test_equals_plain_loops(spark, vectors):
    assert sorted(map(tuple, vector_codes.compress(table(spark, vectors)).collect())) == expected(vectors)


def test_fewer_vectors_than_entries_and_none(spark):
    few = [(3, [0.5, 0.25, 1.0, 2.0], None), (1, [0.5, 0.25, 1.0, 2.0], None), (2, [0.0, -0.25, 1.0, -2.0], 4)]
    assert sorted(map(tuple, vector_codes.compress(table(spark, few)).collect())) == expected(few)
    assert vector_codes.compress(table(spark, [])).count() == 0


def test_odd_lengths_and_huge_values(spark):
    rows = [(1, [1e30, 1.0, 2.0, 3.0, 4.0, 5.0], 1), (2, [0.0] * 6, 1), (2, [0.0] * 6, 1), (3, [1.0], 1), (4, [], None)]
    found = vector_codes.compress(table(spark, rows)).collect()
    assert sorted((r.vec_id, r.error) for r in found) == [(1, 0), (2, 0), (2, 0)]


def test_masks_keep_every_entry_within_reach():
    draw = np.random.default_rng(6)
    entries, parts = draw.integers(-50, 50, (100, 3)), draw.integers(-60, 60, (200, 3))
    radius = draw.integers(0, 40, 200)
    near = np.abs(parts[:, None] - entries[None]).max(axis=2) <= radius[:, None]
    assert (vector_codes.Codebook(entries).within(parts, radius) == near).all()
