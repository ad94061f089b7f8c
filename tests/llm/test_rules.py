from __future__ import annotations

import re
from collections import Counter

from contrail.llm.rules import QualityRule, judge, order_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {k + step for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(documents_of, odd_documents):
    rows = [*odd_documents, (20, "a b c\na b c\n\n d a b\nd", "s"), (21, "x x x x", "s"), (22, "p q r p q", "s"), (23, "<a> & #b", "s")]
    found = judge(documents_of(rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((doc_id, *counts(text))) for doc_id, text, _ in rows)


def test_verdicts(documents_of, empty):
    plain = " ".join(f"word{k}" for k in range(80))
    docs = documents_of([(1, plain, "s"), (2, "too short", "s"), (3, plain.replace(" ", "## "), "s"), (4, plain.upper(), "s"), (5, "a b c " * 50, "s"), (6, None, "s")])
    found = {r["doc_id"]: (r["kept"], r["failed_rule"]) for r in judge(docs).collect()}
    assert found == {1: (True, None), 2: (False, "base"), 3: (False, "symbols"), 4: (False, "shouting"), 5: (False, "base"), 6: (False, "base")}
    assert judge(empty).count() == 0


def test_rules_that_reject_more_come_first(spark):
    rules = (QualityRule("never", "id < 0"), QualityRule("often", "id % 2 = 0"))
    assert [rule.name for rule in order_rules(spark.range(500), rules)] == ["often", "never"]


def test_of_rules_that_reject_alike_the_cheap_one_comes_first(spark):
    texts = spark.range(3000).selectExpr("id", "repeat(concat('word', id, ' '), 400) as text")
    dear = QualityRule("dear", "regexp_count(text, '(a|o)[^d]*d[0-9]+ ') > 0 and id % 2 = 0")
    cheap = QualityRule("cheap", "id % 2 = 0")
    assert [rule.name for rule in order_rules(texts, (dear, cheap))] == ["cheap", "dear"]
