"""Near-duplicate fingerprints and groups against brute force; all texts are made up."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from marketflow.llm import minhash, simhash


def texts_with_copies(seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(500)]
    texts = [None, "", " \n", "One two", "one  TWO"]
    base = rng.choices(words, k=400)
    for _ in range(90):  # one large group of near copies
        copy = list(base)
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(60)]
    return [(i * 7 % 997, t) for i, t in enumerate(texts)]


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in prints}


def test_simhash_groups_equal_brute_force(spark, monkeypatch):
    rows = texts_with_copies()
    prints = {i: fingerprint(t) for i, t in rows}
    expected = {i: (f"{prints[i]:016x}", g) for i, g in groups(prints).items()}
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for crowded in (simhash.PAIRED_CELL, 2):
        monkeypatch.setattr(simhash, "PAIRED_CELL", crowded)
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(df).collect()}
        assert got == expected
    kept = sorted(r.doc_id for r in simhash.keep_first(df).collect())
    assert kept == sorted({g for _, g in expected.values()})


def test_simhash_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b c", 0), (1, "a b c", 0), (None, "a b c", 0), (4, None, 0)],
                               "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(df).collect())
    assert got == [(0, None), (1, 1), (1, 1), (4, 4)]
    assert simhash.keep_first(df).columns == df.columns and simhash.keep_first(df).count() == 3
    assert simhash.near_duplicate_groups(df.where("false")).count() == 0


def test_minhash_neighbours_and_likeness(spark):
    rows = texts_with_copies()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in minhash.edit_sensitivity(df).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    shingles = lambda t: set(minhash.shingle_hashes(t.encode()).tolist())
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        changed = minhash.edited(text, after)
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        for other, near in ((changed, got[i].near_edited), (after, got[i].near_next)):
            a, b = shingles(text), shingles(other)
            exact = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(near - exact) < 0.2
    assert minhash.edit_sensitivity(df.where("false")).count() == 0
    assert minhash.edit_sensitivity(df.where("doc_id = 0")).first().near_next == 1.0


def test_minhash_rows_get_their_class_in_the_same_pass(spark):
    rows = [(i + 2**60, t) for i, t in texts_with_copies()]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    classes = minhash.near_duplicate_classes(df)
    want = {r.doc_id: r.class_id for r in classes.collect()}
    got = [(r.doc_id, r.class_id) for r in minhash.edit_sensitivity(df, classes=classes).collect()]
    assert sorted(got) == sorted((i, want[i]) for i, _ in rows) and len(set(want.values())) < len(want)
    odd = spark.createDataFrame([(None, "a"), (3, "b"), (3, "c"), (None, None), (5, "d")], "doc_id long, text string")
    named = spark.createDataFrame([(5, 3), (3, 3), (4, 4)], "doc_id long, class_id long")
    got = [(r.doc_id, r.class_id) for r in minhash.edit_sensitivity(odd, classes=named).collect()]
    assert sorted(got, key=str) == [(3, 3), (3, 3), (5, 3), (None, None), (None, None)]


def test_joins_shuffle_only_noted_texts(spark):
    texts = spark.range(-5000, 5000).withColumn("raw", F.lit("text"))
    wanted = {-5000, -1, 0, 1, 77, 4999}
    got = [r.id for r in minhash._noted(texts, "id", spark.createDataFrame([(i,) for i in wanted] * 2, "b long")).collect()]
    assert wanted <= set(got) and len(got) <= len(wanted) + 3
    assert minhash._noted(texts, "id", spark.range(0)).count() == 0


@pytest.mark.parametrize("n_words", [5_000, 200_000])
def test_long_texts_without_a_common_word_are_unlike(n_words):
    one, other = (minhash.signature(" ".join(f"{name}{i}" for i in range(n_words)).encode()) for name in "ab")
    assert minhash.likeness(one, other) < 0.05


@pytest.mark.parametrize("block", [minhash.BLOCK_TEXTS, 3])
def test_minhash_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block)
    rng = random.Random(8)
    rows = texts_with_copies()
    base = " ".join(f"v{i}" for i in range(300))
    drift = base.split()
    for i in range(12):  # each text is like its neighbours, the last unlike the first
        drift[i * 20 : i * 20 + 12] = [f"n{i}{j}" for j in range(12)]
        rows.append((2000 + i, " ".join(drift)))
    for i in range(60):  # many texts share buckets; some are similar to few others or none
        words = base.split()
        for j in rng.sample(range(300), i // 4):
            words[j] = f"m{rng.randrange(3)}{j}"
        rows.append((2100 + i, " ".join(words)))
    rows += [(3000, base), (3001, base), (3002, rng.choice(rows)[1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in minhash.near_duplicate_classes(df).collect()}
    sets = {i: set(minhash.shingle_hashes((t or "").encode()).tolist()) for i, t in rows}
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = [(a, b) for a in sets for b in sets if a < b and alike(sets[a], sets[b])]
    classes = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            classes[a] = classes[b] = min(classes[a], classes[b])
    assert got == classes
    prints = minhash.edit_sensitivity(df)
    assert {r.doc_id: r.class_id for r in minhash.near_duplicate_classes(df, prints).collect()} == classes


def test_groups_and_kept_texts_are_joined_without_a_broadcast(spark):
    texts = spark.createDataFrame(texts_with_copies(), "doc_id long, text string")
    for result in (simhash.near_duplicate_groups(texts), simhash.keep_first(texts)):
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
