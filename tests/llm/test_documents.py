"""Quality, mixing, licenses, chats, toxicity and encoding on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm import chat, encoding, licenses, mixing, quality, toxicity


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside), len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a " * 9, "x y " * 200, "é€ 😀 #|\n#|\n \n\n#|", "the cat and the dog. " * 3]
    for _ in range(60):
        words = rng.choices(["the", "of", "cat", "dog|", "ü", "sat\n", "and\v", "x y"], k=rng.randint(1, 120))
        texts.append(" ".join(words + words[: rng.choice([0, 0, 12, 40])]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit(1))
    for r in quality.quality_report(df).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == measures(r.text), r.text
        assert not (r.base_failed and r.kept)
    assert quality.keep_good(df).columns == df.columns


def test_mix_follows_weights_and_fills_siblings_first(spark):
    leaves = [("web", "en", "a", 1000), ("web", "en", "b", 10), ("web", "de", "c", 1000), ("books", "en", "d", 100)]
    df = spark.createDataFrame(leaves, "domain string, lang string, source string, supply long")
    weights = {("web",): 1.0, ("books",): 1.0}
    got = {r.source: r.budget for r in mixing.leaf_budgets(df, weights, 800, max_epochs=2).collect()}
    # books hold 200 at most; b holds 20 and a takes what b lacks
    assert got == pytest.approx({"d": 200, "c": 300, "b": 20, "a": 280})


@pytest.mark.parametrize("path", [("web",), ("web", "en"), ("web", "en", "a")])
def test_weight_zero_gives_no_budget(spark, path):
    leaves = [("web", "en", "a", 1000), ("web", "en", "b", 1000), ("web", "de", "c", 1000), ("books", "en", "d", 1000)]
    df = spark.createDataFrame(leaves, "domain string, lang string, source string, supply long")
    got = {r.source: r.budget for r in mixing.leaf_budgets(df, {path: 0.0}, 800).collect()}
    left_out = {leaf[2] for leaf in leaves if leaf[:len(path)] == path}
    assert all((budget == 0) == (source in left_out) for source, budget in got.items())
    assert sum(got.values()) == pytest.approx(800)


def test_mixed_tokens_meet_the_budget(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('w ', cast(1 + id % 7 AS int)) AS text", "'en' AS lang",
                                        "if(id % 3 = 0, 'a', null) AS source", "0 AS copies")
    total = docs.agg(F.sum(mixing.words("text"))).first()[0]
    mixed = mixing.mix(docs, {("d", "en", "a"): 9.0}, F.lit("d"), 0.9, max_epochs=2)
    used = mixed.agg(F.sum(mixing.words("text") * F.col("copies"))).first()[0]
    assert 0.9 * total <= used <= 0.9 * total + 14
    assert mixing.repeat_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.where("false"), {}, F.lit("d"), 0.9).count() == 0


def test_mix_keeps_sources_whose_rows_share_an_id(spark):
    rows = [(i, "en", source, "one two three") for source, i in (("same", 7), ("none", None)) for _ in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    got = Counter(r.source for r in mixing.mix(df, {}, F.lit("web"), 0.5).collect())
    assert got == {"same": 10, "none": 10}


def test_license_notices_inside_texts(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    bsd = licenses.NOTICES["BSD"]
    rows = [(i, f"{filler} {n}\n{filler}") for i, n in enumerate(licenses.NOTICES.values())]
    rows += [(50, filler), (51, None), (52, ""), (53, bsd.replace("source", "any")), (54, bsd[: len(bsd) // 2])]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.license) for r in got}
    assert {(i, n) for i, n in enumerate(licenses.NOTICES)} <= found
    assert {d for d, _ in found} == {*range(len(licenses.NOTICES))} | ({53} if (53, "BSD") in found else set())


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (6, 0, None, ""), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r.text for r in chat.render_conversations(df).collect()}
    assert set(got) == {2, 5, 6}
    assert got[2] == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|assistant|>\nbye\n"


def test_snapshot_that_ends_between_equal_turns_is_dropped(spark):
    # made-up turns; the longer conversation logged its second turn twice
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "hello?")]
    rows += [(2, *turn[1:]) for turn in rows] + [(2, 1, "user", "hello?")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [tuple(r) for r in chat.maximal_conversations(df).collect()] == [(2, 3)]


def test_toxicity_learns_words_from_text_labels(spark):
    rng = random.Random(2)
    calm = [f"w{i}" for i in range(200)]

    def text(bad):
        sentences = [rng.choices(calm, k=8) for _ in range(rng.randint(1, 30))]
        if bad:
            rng.choice(sentences)[3] = rng.choice(["grumbleword", "snarlword"])
        return ". ".join(map(" ".join, sentences))

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df, df.where("doc_id < 700"))
    got = toxicity.score(df.where("doc_id >= 700"), model).collect()
    assert np.mean([(r.toxicity.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in got]) > 0.97
    for r in got:
        for s in r.toxicity.offending:
            assert re.search("grumble|snarl", rows[r.doc_id][1][s.start : s.end])
    assert toxicity.score(df.where("doc_id = 1").withColumn("text", F.lit(None).cast("string")), model).first().toxicity.score == 0


def best_score(vocabulary, text):
    """The greatest total score of any split of a text into pieces, tried at every position."""
    text, best = " " + text, [0.0]
    for end in range(1, len(text) + 1):
        ways = [best[start] + vocabulary.costs[vocabulary.plain[text[start:end]]]
                for start in range(max(0, end - vocabulary.longest), end) if text[start:end] in vocabulary.plain]
        best.append(max(ways, default=best[-1] + vocabulary.unknown))
    return best[-1]


def test_encoding_round_trip_and_chunks(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a\tb\n c  ", "日本 😀 <s>", "x" * 700, "a▁b ▁", *(
        "".join(rng.choices("the and of ing é\n", k=rng.randint(1, 900))) for _ in range(30))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r.tokens for r in encoding.encode(df).collect()}
    cut = {r.doc_id: r for r in encoding.decode(encoding.encode(df, chunk_chars=64)).collect()}
    with open(encoding.default_model(), "rb") as file:
        vocabulary = encoding.Vocabulary(file.read())
    for i, text in enumerate(texts):
        assert cut[i].text == text
        if text and "😀" not in text:
            total = [vocabulary.costs[np.array(t)].sum() for t in (whole[i], cut[i].tokens)]
            assert total[0] == total[1] == best_score(vocabulary, text)
        if text and " " in text:
            assert cut[i].tokens == whole[i]


def test_toxicity_of_a_sample_without_telling_words():
    # made-up texts: every word is rare, so that none tells the toxic text apart
    texts = [f"one{i} two{i}. three{i}".encode() for i in range(8)]
    model = toxicity.fit(texts, np.array([1] + [0] * 7))
    assert model.weights == {} and 0 < toxicity.score_text(texts[0], model.bias, toxicity.WordWeights({}))[0] < 1
