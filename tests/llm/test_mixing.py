from __future__ import annotations

import pytest
from contrail.llm.mixing import mix, mixed_documents


def test_sources_reach_their_targets(documents_of):
    docs = documents_of([(k, "w " * (1 + k * 7 % 40), f"s{k % 4}") for k in range(800)])
    rows = mix(docs).collect()
    assert len(rows) == 800
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        words = by_source.setdefault(r["doc_id"] % 4, [r["target"], 0])
        words[1] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert sum(target for target, _ in by_source.values()) == pytest.approx(total)
    # four sources share by weights 1, 2, 3, 1
    assert [round(by_source[k][0] / total, 6) for k in range(4)] == [round(w / 7, 6) for w in (1, 2, 3, 1)]
    assert all(abs(taken - target) <= 2 for target, taken in by_source.values())


def test_a_small_source_stops_at_three_copies(documents_of):
    docs = documents_of([(1, "a b", "a"), (2, "w " * 50, "b"), (3, "w " * 48, "b")])
    targets = {r["doc_id"]: (r["target"], r["taken"]) for r in mix(docs).collect()}
    assert targets[1] == (6.0, 6)
    assert targets[2][0] == targets[3][0] == 94.0


def test_reruns_agree_and_odd_rows_work(odd, empty, odd_documents):
    first, second = (sorted(map(str, mix(odd).collect())) for _ in range(2))
    assert first == second and len(first) == len(odd_documents)
    assert all(r["taken"] == 0 for r in mix(odd).filter("size = 0").collect())
    assert mix(empty).count() == 0


def test_documents_are_repeated_as_often_as_counted(odd):
    mixed = mixed_documents(odd)
    assert mixed.columns == odd.columns
    taken = {r["doc_id"]: r["n"] for r in mix(odd).groupBy("doc_id").agg({"copies": "sum"}).withColumnRenamed("sum(copies)", "n").collect()}
    found = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert found == {k: n for k, n in taken.items() if n}
