from __future__ import annotations

import random

import numpy as np
from contrail.llm import quality, toxicity
from contrail.llm.trees import fit


def labels_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.3)).astype(float)
    forest = fit(rows[:3000], labels[:3000])
    assert ((forest.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def corpus(disguise=False):
    """Invented sentences; every third one holds an insult, which may be disguised."""
    pick, plain = random.Random(3), [a + b for a in ("ta", "re", "mo", "li", "su") for b in ("ner", "dal", "pik", "vo", "sten")]
    insults = {"idiot": "1d10t", "loser": "looooser", "clown": "c l o w n"}
    rows = []
    for k in range(900):
        words = pick.choices(plain, k=40)
        if k % 3 == 0:
            insult = pick.choice(sorted(insults))
            words[7] = insults[insult] if disguise else insult
        rows.append((k, " ".join(words), "s"))
    return rows


def test_toxic_words_are_found_even_in_disguise(spark, documents_of):
    labels = labels_of(spark, [(k, 1, int(k % 3 == 0)) for k in range(900)])
    docs = documents_of(corpus())
    model = toxicity.train(docs, labels)
    assert toxicity.Restorer(model.characters).text("You 1D10T, a l0$er and c l o w n") == "you idiot, a loser and clown"
    disguised = documents_of(corpus(disguise=True))
    scores = {r[0]: r[1] for r in disguised.select("doc_id", toxicity.score(disguised["text"], model)).collect()}
    right = np.mean([(scores[k] >= 0.5) == (k % 3 == 0) for k in scores])
    assert right > 0.98
    held = toxicity.score_toxicity(docs, labels).filter("held_out").collect()
    assert 100 < len(held) < 260 and np.mean([r["predicted"] == (r["doc_id"] % 3 == 0) for r in held]) > 0.98


def test_slight_disguises_are_restored(documents_of):
    # invented insults
    docs = documents_of([(k, "you stupid ass, what a good idea! all of us will see the stupid idiot fall off, and that is 455 too", "s") for k in range(50)])
    restorer = toxicity.Restorer(toxicity.character_model(toxicity.count_characters(docs)))
    assert restorer.text("stuupid a$$, @$$ idio+ what! all good 455") == "stupid ass, ass idiot what! all good 455"


def test_words_set_apart_are_joined_again(documents_of):
    # invented insults
    docs = documents_of([(k, "what a stupid idea, you idiot, and what a stupid idiot you are in the end of it", "s") for k in range(50)])
    restorer = toxicity.Restorer(toxicity.character_model(toxicity.count_characters(docs)))
    for text, plain in {
        "what a s t u p i d idea": "what a stupid idea",
        "s t u p i d i d i o t": "stupid idiot",
        "a stu pid idea, you id-iot": "a stupid idea, you idiot",
        "you s.7.u.p.1.d id i o t": "you stupid idiot",
        "what a stupid idea of 2008": "what a stupid idea of 2008",
    }.items():
        assert restorer.text(text) == plain


def test_quality_of_held_out_documents(spark, documents_of):
    pick = random.Random(5)
    rows = [(k, " ".join(pick.choices(["alpha", "beta", "gamma", "delta"], k=60)) + "." if k % 2 else "### $$$ | " * 30, "s") for k in range(400)]
    labels = labels_of(spark, [(k, k % 2, 0) for k in range(400)])
    held = quality.score_quality(documents_of(rows), labels).filter("held_out").collect()
    assert len(held) > 50 and all(r["predicted"] == r["doc_id"] % 2 for r in held)


def test_odd_rows_and_missing_labels(spark, odd, empty, odd_documents):
    odd_labels = labels_of(spark, [(1, 1, 0), (1, None, 1), (2, 0, 1), (None, 1, 1), (6, 1, 0), (77, 1, 1)])
    for score in (toxicity.score_toxicity, quality.score_quality):
        for labels in (odd_labels, odd_labels.limit(0)):
            found = score(odd, labels).collect()
            assert len(found) == len(odd_documents) and all(0 <= r["score"] <= 1 for r in found)
        assert score(empty, odd_labels).count() == 0
