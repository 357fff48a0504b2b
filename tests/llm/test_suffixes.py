import random

import numpy as np
import pytest

from marketflow.llm import suffixes


def brute_force(texts):
    """Remaining bytes of each text: every 100-byte string that starts earlier is marked."""
    seen, kept = set(), {}
    for doc, text in sorted(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(raw[i : i + 100])
        kept[doc] = (len(raw), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)),
                     bytes(b for b, g in zip(raw, gone) if not g))
    return kept


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        symbols = np.array([rng.randint(1, rng.choice([1, 2, 5, 50])) for _ in range(rng.randint(0, 60))], dtype=np.int64)
        assert suffixes.suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


@pytest.mark.parametrize("seed", range(2))
def test_removed_bytes_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(200)]
    passages = [" ".join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(12)]
    texts = []
    for doc in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(1, 40)))
                 for _ in range(rng.randint(0, 5))]
        text = " ".join(parts)
        if rng.random() < 0.3 and texts:  # a copy with a small edit
            text = texts[-1][1] or ""
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "x", "yy"]) + text[at + 1 :]
        texts.append((doc * 3, text))
    texts += [(1, None), (2, ""), (1000, "ab" * 300), (1001, "a" * 99), (1002, "a" * 250), (1003, "a" * 100), (1004, "ba" * 120)]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r.repeats) for r in suffixes.remove_repeats(df).collect()}
    assert {k: (*v[:3], bytes(v[3])) for k, v in got.items()} == brute_force(texts)


def test_text_that_repeats_only_within_itself(spark):
    line = "".join(map(chr, range(35, 115)))  # 80 different characters
    texts = [(1, "a" * 250), (2, "-" * 150), (3, " erwh" * 60), (4, line * 3), (5, "xyz" * 33 + "xy"), (6, "q" * 99)]
    got = {r.doc_id: tuple(r.repeats) for r in suffixes.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[1][1] == 249
    assert {k: (*v[:3], bytes(v[3])) for k, v in got.items()} == brute_force(texts)


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(None, long, 1), (5, long, 2), (5, long, 3), (7, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, repeats int")
    got = suffixes.remove_repeats(df).select("doc_id", "repeats.n_removed").collect()
    removed = [r.n_removed for r in got if r.doc_id == 5]
    assert len(got) == 4 and removed[0] == removed[1]
    assert suffixes.remove_repeats(df.where("false")).count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(100)) for name in ("red", "green", "blue"))
    rows = [(5, first), (5, first), (6, second), (6, "x" + second), (None, third), (None, third), (None, first + third), (2**63 - 1, third[5:])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.text, r.repeats.n_removed) for r in suffixes.remove_repeats(df).collect()]
    assert [n for _, text, n in got if text == first] == [0, 0]
    assert sorted(n for doc, _, n in got if doc == 6) == [0, len(second)]
    assert [n for doc, _, n in got if doc == 2**63 - 1] == [0]
    # the start of one row without an id is new, all else stands in other rows
    unnamed = sorted((len(text), n) for doc, text, n in got if doc is None)
    assert len(unnamed) == 3 and unnamed[2][1] >= len(first + third) - 5
    assert sum(n == len(third) for _, n in unnamed[:2]) >= 1
    alone = spark.createDataFrame([(None, first), (None, second), (None, third)], "doc_id long, text string")
    assert [r.repeats.n_removed for r in suffixes.remove_repeats(alone).collect()] == [0, 0, 0]


def test_common_passage_is_not_sorted_in_one_group(spark, monkeypatch):
    rng = random.Random(3)
    common = "".join(rng.choices("abcdefgh ", k=300))
    texts = [(doc, "".join(rng.choices("abcdefgh ", k=130)) + common + "".join(rng.choices("abcdefgh ", k=130))) for doc in range(400)]
    texts += [(1000 + i, texts[i][1][50:400]) for i in range(5)] + [(2000, "-" * 5000)]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    raw = df.selectExpr("doc_id AS doc", "-1L AS nth", "0 AS at", "CAST(text AS BINARY) AS raw")
    asked = suffixes._compare_hashes(raw, 4).where("anchor IS NOT NULL AND NOT crowded")
    assert max([r[1] for r in asked.groupBy("anchor").count().collect()], default=0) <= 2 * suffixes.SLICE_CROWD
    monkeypatch.setattr(suffixes, "CROWD_BYTES", 2000)
    expected = brute_force(texts)
    got = {r.doc_id: tuple(r.repeats) for r in suffixes.remove_repeats(df).collect()}
    assert {k: (*v[:3], bytes(v[3])) for k, v in got.items()} == expected
