import math
from collections import Counter, defaultdict

import pytest

from marketflow.llm import language_model

TEXTS = ["the cat sat on the mat", "the cat ate the rat\nthe rat ran", "a dog sat on a log", "The dog and the cat",
         "on the mat the cat sat", "a cat and a dog ran", "the end", "", None, "a cat sat", "the dog ate a rat on the log"]


def brute_force(train, texts):
    """Interpolated modified Kneser-Ney with dictionaries, straight from its definition."""
    tokens = [[*(t or "").lower().split(), "</s>"] for t in train]
    pairs = Counter(p for t in tokens for p in zip(["<s>", *t], t))
    words = Counter(w for t in tokens for w in t)
    contexts = defaultdict(list)
    for (h, _), c in pairs.items():
        contexts[h].append(c)
    types = Counter(w for _, w in pairs)

    def discounts(counts):
        n = [sum(c == i for c in counts) for i in (1, 2, 3, 4)]
        return language_model._discounts(n)

    high, low = discounts(pairs.values()), discounts(types.values())
    taken = lambda c, d: d[min(c, 3) - 1] if c else 0.0
    rest = sum(taken(c, low) for c in types.values()) / len(pairs)
    out = []
    for t in texts:
        t, score, base = [*(t or "").lower().split(), "</s>"], 0.0, 0.0
        for h, w in zip(["<s>", *t], t):
            lower = (types[w] - taken(types[w], low)) / len(pairs) + rest / (len(words) + 1)
            seen = contexts.get(h)
            p = lower
            if seen:
                c = pairs[h, w]
                p = (c - taken(c, high)) / sum(seen) + sum(taken(x, high) for x in seen) / sum(seen) * lower
            score += math.log10(p)
            base += math.log10((words[w] + 0.5) / (words.total() + 0.5 * (len(words) + 1)))
        out.append((len(t), sum(w in words for w in t), base, score))
    return out


def test_scores_equal_the_definition(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    new = [*TEXTS, "an unseen word in the text", "the the the"]
    texts = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    model = language_model.train(rows.repartition(3))
    got = {r.doc_id: r.lm for r in language_model.score(texts, model).collect()}
    for i, expected in enumerate(brute_force(TEXTS, new)):
        assert tuple(got[i])[:2] == expected[:2]
        assert tuple(got[i])[2:] == pytest.approx(expected[2:], rel=1e-9)


def test_chances_sum_to_one(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    model = language_model.train(rows)
    words = sorted({w for t in TEXTS for w in (t or "").lower().split()})
    # the chance of a one-word text is that of the word after the start, times that of the end after the word
    import numpy as np
    hashes = np.array([language_model.xxhash.xxh64_intdigest(w) for w in words] + [language_model.END, 12345], dtype=np.uint64)
    before = np.full(len(hashes), language_model.START, dtype=np.uint64)
    chances = 10 ** language_model._score(model, before, hashes, np.arange(len(hashes)))["score"]
    assert chances.sum() == pytest.approx(1.0)


def test_empty_training_table(spark):
    none = spark.createDataFrame([], "text string")
    model = language_model.train(none)
    got = language_model.score(spark.createDataFrame([("a b",), (None,)], "text string"), model).select("lm.*").collect()
    assert [(r.n_tokens, r.n_known) for r in got] == [(3, 0), (1, 0)]
    assert all(math.isfinite(r.score) for r in got)
