"""Hard negatives through the index against a comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm import hard_negatives
from marketflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, anchor):
    rows = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows]
    out = []
    for i, lab, v in rows:
        if not anchor(i):
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), j, other) for j, other, w in rows if j != i)
        positives = [(-s, j) for s, j, other in scored if other == lab][:5]
        for score, p in positives:
            window = [(-s, j) for s, j, other in scored if other != lab and 80 * score <= -100 * s <= 100 * score]
            out += [(i, p, k, j, score, s) for k, (s, j) in enumerate(window[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample,block", [(16_384, 8_192), (40, 16)])
def test_equals_comparison_of_all_rows(spark, monkeypatch, sample, block):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 9))
    rows = [(i, int(rng.integers(3)), (centres[i % 12] * 0.4 + rng.normal(size=9) * 0.1).astype(np.float32).tolist())
            for i in range(600)]
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(90)]  # one vector many times, with ties
    rows.append((2000, 9, rows[3][2]))  # alone with its label
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and got == want


def test_few_cells_are_visited_where_vectors_are_tight(spark):
    rows = [(i, 0, [float(k == i % 8) for k in range(8)]) for i in range(400)]
    vectors = hard_negatives.clean_vectors(spark.createDataFrame(rows, SCHEMA))
    index, _ = hard_negatives.build_index(vectors)
    anchor = np.array([256.0] + [0.0] * 7)
    assert len(list(index.cells(anchor, 256.0**2))) == 1
    assert len(list(index.cells(anchor, -math.inf))) == np.count_nonzero(index.blocks)


def test_odd_rows(spark):
    # made-up vectors; only ids 0, 1, 2 and 3 take part, and 1 is given twice
    rows = [(0, 0, [1.0, 0.0]), (1, 0, [1.0, 0.5]), (1, 5, [1.0, 0.0]), (2, 1, [0.9]), (3, 1, [0.5, 0.0]), (None, 1, [0.9, 0.0]),
            (4, None, [0.9, 0.0]), (5, 1, None), (6, 1, [None, 1.0]), (7, 1, [math.nan, 1.0]), (8, 1, [math.inf, 1.0])]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x"))
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 256 * 256, 230 * 256)]
    assert mine_hard_negatives(df.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(df.where("vec_id = 0"), F.lit(True)).count() == 0


def test_window_ends_are_exact(spark):
    # the positive scores 101, so that negatives need 80.8 to 101
    rows = [(0, 0, [1.0]), (1, 0, [101.0]), (2, 1, [80.0]), (3, 1, [81.0]), (4, 1, [101.0]), (5, 1, [102.0])]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, scale=1.0)
    assert [(r.rank, r.negative_id, r.negative_score) for r in got.orderBy("rank").collect()] == [(1, 4, 101), (2, 3, 81)]
