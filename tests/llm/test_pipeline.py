"""Every stage of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the operators use for columns of their own.
CLASHING = ["copies", "repeats", "starts", "strings", "_words", "row", "_leaf", "budget", "simhash", "kept"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    common = ["the", "and", "of", "to", "in", "is", "that", "for"]
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 8))) for _ in range(2000)]
    sentence = lambda: " ".join(w for _ in range(5) for w in (rng.choice(common), rng.choice(words))).capitalize() + "."
    text = lambda n: " ".join(sentence() for _ in range(n))
    passage = text(6)
    rows = [(i, text(12), "en", f"web-{i % 4}") for i in range(30)]
    rows += [(100, rows[3][1], "en", "web-1"), (3, *rows[3][1:]), (None, text(12), None, None)]
    rows += [(i, f"{text(8)} {passage} {text(8)}", "de", "web-2") for i in (200, 201)]
    rows += [(300, None, "en", "web-1"), (301, "", "en", "web-1"), (302, "# " * 50, "en", "web-1")]
    df = spark.createDataFrame([(d, t, lang, s, len(t or "")) for d, t, lang, s in rows],
                               "doc_id long, text string, lang string, source string, n_chars long")
    return df.select("*", *(F.coalesce("doc_id", F.lit(-1)).alias(name) for name in CLASHING)), passage


def test_stages_keep_columns_and_take_effect(spark, documents):
    docs, passage = documents
    ids = lambda df: sorted(-1 if r.doc_id is None else r.doc_id for r in df.select("doc_id").collect())
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, ""), "stage-test")
        assert docs.columns == before.columns
        seen[name] = ids(docs)
        assert set(seen[name]) <= set(ids(before))
        for r in docs.collect():  # other columns stay with their row
            assert {r[c] for c in CLASHING} == {-1 if r.doc_id is None else r.doc_id}
            assert r.n_chars == len(r.text)
        if name == "repeated passages":
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert passage in texts[200] and passage not in texts[201]
    usual = [-1, *range(30), 200, 201]
    assert seen["quality rules"] == sorted([*usual, 3, 100])
    assert seen["near duplicates"] == seen["repeated passages"] == usual
    assert seen["source mix"]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert sorted(encoded.columns) == sorted({*docs.columns, "tokens"} - {"text"})
    assert encoded.where("size(tokens) > 0").count() == docs.count()


def test_stages_of_an_empty_table(spark, documents):
    docs = documents[0].where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
