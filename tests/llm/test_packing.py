from __future__ import annotations

import os

import numpy as np
from contrail.llm.packing import hilbert_key, pack
from tokenizers import Tokenizer


def test_the_curve_visits_every_cell_through_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    key = hilbert_key((cells + 0.5) / 8, bits=3)
    assert len(set(key)) == len(cells)
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_give_back_all_tokens(odd, documents_of, odd_documents, empty):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    rows = sorted(pack(odd, folder).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    filled, pieces = {}, []
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces.append((str(r["doc_id"]), r["start"], ids, r["doc_tokens"]))
    assert all(length == 1024 or length & (length - 1) == 0 for length in filled.values())
    got, want = {}, {}
    for doc_id, _, ids, _ in sorted(pieces):
        got.setdefault(doc_id, []).extend(ids)
    for doc_id, text, _ in odd_documents:
        want.setdefault(str(doc_id), []).extend([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    assert got["6"] == want["6"]
    assert pack(empty, folder).count() == 0
