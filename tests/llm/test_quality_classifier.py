"""The quality classifier: measures, the class prior, and accuracy on texts it has not seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm import quality_classifier as qc


def made_up_texts(n, good_share, seed):
    """Plain sentences, or words that are shouted, marked or repeated (made up for the test)."""
    rng = random.Random(0)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    rng.seed(seed)
    texts, good = [], []
    for _ in range(n):
        text = rng.choices(words, k=rng.randint(30, 200))
        good.append(rng.random() < good_share)
        if not good[-1]:
            text = rng.choice([lambda: [w.upper() + "!!" for w in text], lambda: [w + "|" for w in text], lambda: text[:3] * 40])()
        texts.append(" ".join(text) + ".")
    return texts, np.array(good)


def test_measures_do_not_depend_on_the_piece_size(monkeypatch):
    text = "Abc, déf\n 12!! \x00".encode() * 40
    whole = qc.measure(text)
    monkeypatch.setattr(qc, "PIECE", 7)
    assert qc.measure(text)[:-2] == pytest.approx(whole[:-2])
    assert (whole[:-2] ** 2).sum() == pytest.approx(1)
    assert qc.measure(None).tolist() == qc.measure(b"").tolist()


@pytest.mark.parametrize("share", [0.4, 0.8])
def test_prior_is_estimated(share):
    texts, good = made_up_texts(1500, share, 1)
    measures = np.array([qc.measure(t.encode()) for t in texts])
    trusted = np.array([qc.measure(t.encode()) for t in made_up_texts(700, 1.0, 2)[0]])
    assert qc.fit(trusted, measures).prior == pytest.approx(good.mean(), abs=0.08)


def test_held_out_texts_are_told_apart(spark):
    texts, good = made_up_texts(1200, 0.7, 3)
    rows = [(i, t, bool(g)) for i, (t, g) in enumerate(zip(texts, good))] + [(5000, None, False), (None, "", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality boolean")
    labels = df.where("quality AND doc_id % 2 = 0").select("doc_id", F.lit(1).alias("quality"))
    seen = df.where("doc_id % 2 = 0 OR doc_id IS NULL")
    scored = qc.score(df, qc.train(seen, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r.quality_score <= 1 for r in scored)
    right = [(r.quality_score >= qc.THRESHOLD) == r.quality for r in scored if r.doc_id is not None and r.doc_id % 2]
    assert np.mean(right) > 0.97


def test_without_good_texts_or_rows(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, quality int")
    assert [r.quality_score for r in qc.score(df, qc.train(df, none)).collect()] == [0.0]
    assert qc.score(df.where("false"), qc.train(df.where("false"), none)).count() == 0
