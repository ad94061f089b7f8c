from __future__ import annotations

import random

import numpy as np
from contrail.llm.repeats import common_prefixes, may_share, pieces, remove_repeats


def kept_by_scan(rows):
    """Texts of unique ids without the bytes of strings that start earlier."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            string = data[k : k + 100]
            gone[k : k + 100] |= string in seen
            seen.add(string)
        kept[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return kept


def test_equals_a_scan_of_all_strings(documents_of):
    pick = random.Random(6)

    def word():
        return "".join(pick.choices("abcdefgé\0", k=pick.randrange(2, 9)))

    passages = [" ".join(word() for _ in range(40)) for _ in range(4)]
    rows = [(k, f"{word()} {pick.choice(passages)}{word()} {pick.choice(passages)[pick.randrange(60):]} {word()}") for k in range(120)]
    rows += [(200, "ab " * 300), (201, "x" * 500), (202, None), (203, ""), (204, "short"), (205, passages[0][:99]), (206, "ab " * 90 + "end")]
    found = remove_repeats(documents_of([(*row, "s") for row in rows])).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == kept_by_scan(rows)
    assert all(r["n_bytes"] - r["n_removed"] == len(r["kept"]) for r in found)


def test_prefixes_equal_sorted_suffixes():
    text = np.random.default_rng(0).integers(1, 4, 2000)
    order, fresh = common_prefixes(text, 8)
    prefixes = [tuple(np.roll(text, -k)[:8]) for k in order]
    assert prefixes == sorted(prefixes)
    assert all(fresh[k] == (prefixes[k] != prefixes[k - 1]) for k in range(1, len(text)))


def test_texts_of_one_id_stay_apart(documents_of):
    told = "a passage of words that two of the texts share, told once more in full so that it is long enough to be removed"
    other = "other words that no second text holds, which must all stay where they are, whatever is removed from the others"
    # the last two texts have 64-bit hashes with the same upper 24 bits
    rows = [(0, told, "s"), (1, f"{told} 38", "s"), (1, f"{other} 14919", "s")]
    found = remove_repeats(documents_of(rows)).collect()
    assert sorted(bytes(r["kept"]).decode() for r in found) == [" 38", told, f"{other} 14919"]


def test_odd_rows(odd, empty, odd_documents):
    assert remove_repeats(odd).count() == len(odd_documents)
    assert remove_repeats(empty).count() == 0


def test_pieces_dropped_before_the_comparison_share_nothing():
    """Texts made up for the test: copies of parts of one passage, cut at random, among other words."""
    pick = random.Random(9)
    passage = "".join(pick.choices("abcdef ", k=300))
    texts = ["".join(pick.choices("abcdef ", k=150)) for _ in range(200)]
    for k in range(0, 200, 2):
        start = pick.randrange(200)
        texts[k] += passage[start : start + pick.choice([90, 99, 100, 101, 120])] + texts[k - 1]
    cut = [(anchor, text.encode()[s : s + n]) for text in texts for anchor, _, s, n in zip(*pieces(text.encode()))]
    cut = sorted(set(cut))
    anchors, group = np.unique(np.array([anchor for anchor, _ in cut]), return_inverse=True)
    kept = may_share([content for _, content in cut], anchors[group], group)
    for k, (anchor, content) in enumerate(cut):
        strings = {content[i : i + 100] for i in range(len(content) - 99)}
        shares = any(other == anchor and j != k and any(text[i : i + 100] in strings for i in range(len(text) - 99)) for j, (other, text) in enumerate(cut))
        assert kept[k] or not shares
    assert 0 < kept.sum() < len(cut)
