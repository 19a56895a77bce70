"""Toxicity learned from labels of whole texts; the insults are made-up words of these tests."""

import random

import numpy as np
import pyarrow as pa

from rigledger.llm import toxicity
from tests.llm.odd_texts import ODD, prose, table

INSULTS = ["blorg", "you fnarpish", "zquilted"]


def made_up_texts(n, seed):
    """Texts of several sentences; in about a third, one sentence holds an insult."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        sentences = [prose(6, rng.randrange(10**6)).capitalize() for _ in range(rng.randrange(1, 8))]
        place = rng.randrange(len(sentences)) if rng.random() < 0.35 else None
        if place is not None:
            sentences[place] += " " + rng.choice(INSULTS) + rng.choice(["", "er", "est"])
        rows.append((". ".join(sentences) + ".", int(place is not None)))
    return rows


def learned(spark, rows):
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.learn(docs.drop("toxic"), docs.drop("text"))


def test_held_out_texts_and_sentences(spark):
    known, held_out = made_up_texts(500, 1), made_up_texts(200, 2)
    model = learned(spark, [*known, (None, 1), ("no label", None)])
    rows = toxicity.score(spark.createDataFrame(held_out, "text string, toxic int"), model).collect()
    assert np.mean([(x.score >= 0.5) == x.toxic for x in rows]) >= 0.97
    found = [x for x in rows if x.toxic and x.offending]
    assert len(found) >= 60
    for x in found:
        for start, end, score in x.offending:
            sentence = x.text.encode()[start:end].decode()
            assert any(word in sentence for word in INSULTS) and sentence.count(".") <= 1 and score > 0.5


def test_noisy_or_of_plain_sentences(spark):
    """The score is one minus the product of the sentences' chances to be clean, whole texts included."""
    weights = np.random.default_rng(3).normal(0, 1, toxicity.WEIGHTS + 1)
    weights[-1] = 0
    model = toxicity.SentenceModel(weights, -2.0)
    rows = toxicity.score(table(spark, [*ODD, "One two! Three? four\nfive . . six"]), model).orderBy("doc_id").collect()
    assert len(rows) == len(ODD) + 1 and rows[0].kept == "k" and rows[0].lang == "en"
    for x in rows:
        sentences = [s for s in (x.text or "").replace("!", ".").replace("?", ".").replace("\n", ".").split(".") if s.strip()]
        clean = 1.0
        for s in sentences or [""]:
            _, found, _, _, of, word = next(toxicity.sentence_words(pa.array([s])))
            assert len(found) == 1
            clean *= 1 / (1 + np.exp(model.odds(1, of, word)[0]))
        assert abs(x.score - (1 - clean)) < 1e-9


def test_without_labels_or_rows(spark):
    rows = [("some text", 0), ("", 0), (None, 0)]
    docs, model = spark.createDataFrame(rows, "text string, toxic int"), learned(spark, rows)
    assert {round(x.score, 6) for x in toxicity.score(docs, model).collect()} == {round(1 / (1 + np.exp(4)), 6)}
    assert toxicity.score(docs.limit(0), model).count() == 0
    assert learned(spark, []).bias == -4.0
