"""Quality of texts, learnt from texts known to be good and from unlabelled ones.

Bad texts need no labels (positive-unlabelled learning).  Unlabelled texts are
a mix of good and bad ones, so the risk on bad texts is their risk taken as
bad, less the share of good ones in it.  That share, the class prior, is
estimated first.  The difference can't really be negative; when it is, the
model has begun to learn single texts by heart and steps back.

Texts are judged by their form, in any language: how characters of each kind
follow each other, how well the text compresses, and its length.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import small_batches

#: Most good texts, and most unlabelled ones, that the model is fitted on: those with the smallest hash of their id.
FIT_GOOD, FIT_UNLABELLED = 3_000, 6_000
STEPS = 300
THRESHOLD = 0.5
#: Standardised measures are cut off here, so that a rare character doesn't decide alone.
MOST = 5.0
#: Bytes of a text that are counted at once.
PIECE = 1 << 20

# Kinds of bytes: small letters, capitals, digits, blanks, line ends, parts of non-ASCII letters, control
# characters, and every punctuation mark by itself.
_KINDS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\r\v\f", "\n", *string.punctuation]
KIND = np.full(256, len(_KINDS))
for _number, _members in enumerate(_KINDS):
    KIND[[ord(c) for c in _members]] = _number
KIND[128:] = len(_KINDS) + 1
N_KINDS = len(_KINDS) + 2
N_MEASURES = N_KINDS**2 + 2


def measure(raw: bytes | None) -> np.ndarray:
    """Roots of the shares of each pair of kinds, the compressed share, and the logarithm of the length."""
    raw = raw or b""
    pairs = np.zeros(N_KINDS**2)
    packer, packed = zlib.compressobj(1), 0
    for at in range(0, len(raw), PIECE):
        packed += len(packer.compress(raw[at:at + PIECE]))
        kinds = KIND[np.frombuffer(raw[at:at + PIECE + 1], dtype=np.uint8)]
        pairs += np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2)
    packed += len(packer.flush())
    return np.append(np.sqrt(pairs / max(1, len(raw) - 1)), [packed / (len(raw) + 20), math.log1p(len(raw)) / 10])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the standardised measures and a ``bias``; ``prior`` is the estimated share of good texts."""

    prior: float
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def standard(self, measures: np.ndarray) -> np.ndarray:
        return np.clip((measures - self.mean) / self.spread, -MOST, MOST)

    def score(self, raw: bytes | None) -> float:
        return float(_logistic(self.standard(measure(raw)) @ self.weights + self.bias))


def _minimise(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of the least non-negative risk.

    The loss is the probability given to the wrong side.
    """
    params = np.zeros(good.shape[1] + 1)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        p, u = (_logistic(x @ params[:-1] + params[-1]) for x in (good, unlabelled))
        pull_good, pull_unlabelled = prior * p * (1 - p) / len(p), u * (1 - u) / len(u)
        if u.mean() - prior * p.mean() < 0:  # the risk on bad texts: only raise it again
            pull_unlabelled = -pull_unlabelled
        else:
            pull_good = -2 * pull_good
        slope = np.append(good.T @ pull_good + unlabelled.T @ pull_unlabelled, pull_good.sum() + pull_unlabelled.sum())
        slope[:-1] += 0.01 * params[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        params -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return params[:-1], float(params[-1])


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    A model that tells the two samples' first halves apart ranks the second
    halves.  Above any cut, unlabelled texts hold at least the prior times the
    good ones' share; the cut where the two are closest, given the error of
    both shares, shows the prior.
    """
    weights, _ = _minimise(good[::2], unlabelled[::2], 0.5)
    cuts = np.sort(good[1::2] @ weights)[::-1]
    others = np.sort(unlabelled[1::2] @ weights)
    if not len(cuts) or not len(others):
        return 0.5
    share_good = np.arange(1, len(cuts) + 1) / len(cuts)
    share_all = 1 - np.searchsorted(others, cuts) / len(others)
    error = math.sqrt(math.log(40) / 2) * (len(cuts) ** -0.5 + len(others) ** -0.5)
    best = np.argmin((share_all + error) / share_good)
    return float(np.clip(share_all[best] / share_good[best], 0.05, 0.95))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit on the measures of good and of unlabelled texts; without good texts, every text scores 0."""
    if not len(good) or not len(unlabelled):
        return QualityModel(0.0, np.zeros(N_MEASURES), np.ones(N_MEASURES), np.zeros(N_MEASURES), -math.inf)
    model = QualityModel(0.0, unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, np.zeros(N_MEASURES), 0.0)
    good, unlabelled = model.standard(good), model.standard(unlabelled)
    prior = estimate_prior(good, unlabelled)
    return QualityModel(prior, model.mean, model.spread, *_minimise(good, unlabelled, prior))


def train(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Fit on ``texts`` (unlabelled) and on those that ``labels`` (id, label) marks as good with a 1.

    At most ``FIT_GOOD`` and ``FIT_UNLABELLED`` texts are used.  Only their measures
    are gathered, 3 kB each.  Other labels are ignored.
    """
    def sample(ids: DataFrame, most: int, is_good: bool) -> DataFrame:
        return (ids.select(F.col(id_col).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(most)
                .withColumn("_good", F.lit(is_good)))

    chosen = sample(labels.where(F.col(label_col) == 1), FIT_GOOD, True).unionByName(sample(texts, FIT_UNLABELLED, False))

    @F.pandas_udf("binary")
    def measured(raw: pd.Series) -> pd.Series:
        return raw.map(lambda x: measure(x).astype(np.float16).tobytes())

    rows = small_batches(texts).join(F.broadcast(chosen), texts[id_col].eqNullSafe(F.col("_id")))
    rows = rows.select("_good", measured(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("measures")).toPandas()
    measures = np.array([np.frombuffer(m, dtype=np.float16) for m in rows["measures"]], dtype=np.float64).reshape(-1, N_MEASURES)
    is_good = rows["_good"].to_numpy(dtype=bool)
    return fit(measures[is_good], measures[~is_good])


def score(texts: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``texts`` without its text, with ``quality_score`` appended: how likely each is good, from 0 to 1.

    Null texts count as empty.  Rows are scored alone; other columns pass through.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality_score(raw: pd.Series) -> pd.Series:
        return raw.map(shared.value.score, na_action=None).astype("float64")

    return small_batches(texts).withColumn("quality_score", quality_score(F.col(text_col).cast("binary"))).drop(text_col)
