"""Toxicity of texts and their offending sentences, learnt from labels of whole texts.

Only whole texts are labelled, so the model treats a text as a bag of sentences:
it is toxic when at least one sentence is.  A sentence's probability is a
logistic function of its words and their stems; the text's is their noisy-or.  Training the
words' weights against the text labels through the noisy-or teaches the model
which sentences caused them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import small_batches

#: Most labels that the model is fitted on; of more, those with the smallest hash of their id are taken.
FIT_TEXTS = 8_000
#: A feature gets a weight if it occurs in so many texts of the sample, ...
MIN_TEXTS = 5
#: ... and is more frequent in toxic ones by so many standard deviations.
MIN_EXCESS = 4.0
STEPS = 300
THRESHOLD = 0.3
#: Words whose weight a worker remembers.
REMEMBERED = 500_000

SENTENCE = re.compile(rb"[^.!?\n]+")
MARKS = b".,;:!?\"'()[]|*&$#%-"


def features(word: bytes) -> tuple[bytes, ...]:
    """The word without marks, and its first four and six bytes, which inflected forms share."""
    word = word.strip(MARKS)
    return (word, word[:4] + b"*", word[:6] + b"*") if len(word) > 6 else (word, word[:4] + b"*")


class WordWeights(dict):
    """Weight of each word as it stands in a text, added up from its features when first met."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in features(word))
        return total


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words' features."""

    bias: float
    weights: dict[bytes, float]


def sentences(raw: bytes | None) -> Iterator[tuple[int, int, set[bytes]]]:
    """Byte start, byte end and distinct lower-case words of each sentence."""
    for m in SENTENCE.finditer((raw or b"").lower()):
        if words := set(m.group().split()):
            yield m.start(), m.end(), words


def _telling(texts: list[bytes], labels: np.ndarray) -> dict[bytes, int]:
    """Column numbers of the features that toxic texts hold clearly more often than others."""
    parts = lru_cache(REMEMBERED)(features)
    seen, toxic = Counter(), Counter()
    for raw, label in zip(texts, labels):
        found = set(chain.from_iterable(map(parts, set(raw.lower().split()))))
        seen.update(found)
        if label:
            toxic.update(found)
    share = labels.mean()
    excess = {f: (k - seen[f] * share) / math.sqrt(seen[f] * share * (1 - share))
              for f, k in toxic.items() if seen[f] >= MIN_TEXTS}
    return {f: i for i, f in enumerate(sorted(f for f, x in excess.items() if x >= MIN_EXCESS))}


def fit(texts: list[bytes], labels: np.ndarray) -> SentenceModel:
    """Fit the weights by gradient steps on the log-loss of the noisy-or."""
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        return SentenceModel(-10.0 if share < 0.5 else 10.0, {})
    column = _telling(texts, labels)
    columns = lru_cache(REMEMBERED)(lambda word: [column[f] for f in features(word) if f in column])
    feature, sentence, text = [], [], []
    plain = np.zeros(len(texts))  # sentences without any such feature, which all have the same odds
    for t, raw in enumerate(texts):
        for _, _, words in sentences(raw):
            known = [i for w in words for i in columns(w)]
            if known:
                feature += known
                sentence += [len(text)] * len(known)
                text.append(t)
            else:
                plain[t] += 1
    feature, sentence, text = (np.array(x, dtype=np.int64) for x in (feature, sentence, text))
    params = np.append(np.zeros(len(column)), -6.0)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        odds = np.bincount(sentence, params[feature], len(text)) + params[-1]
        none = plain * np.logaddexp(0, params[-1])  # -log(no sentence is toxic)
        none += np.bincount(text, np.logaddexp(0, odds), len(labels))
        slope = (1 - labels) - labels / np.expm1(np.clip(none, 1e-9, 500))
        pull = slope[text] / (1 + np.exp(-odds))
        grad = np.append(np.bincount(feature, pull[sentence], len(column)),
                         pull.sum() + plain @ slope / (1 + np.exp(-params[-1]))) / len(labels)
        grad[:-1] += 1e-4 * params[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        params -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return SentenceModel(float(params[-1]), {f: float(params[i]) for f, i in column.items()})


def train(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> SentenceModel:
    """Fit on at most ``FIT_TEXTS`` of the ``labels`` (id, label), chosen by a hash of their ids.

    Null labels and labels without a text are ignored.
    """
    sample = (labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(FIT_TEXTS))
    rows = texts.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_raw"))
    fitted = rows.join(F.broadcast(sample), id_col).select("_raw", "_label").toPandas()
    return fit([bytes(x) for x in fitted["_raw"]], fitted["_label"].to_numpy())


def score_text(raw: bytes | None, bias: float, weights: WordWeights) -> tuple[float, list[tuple[int, int, float]]]:
    """The text's probability, and (byte start, byte end, probability) of each offending sentence."""
    none, found = 0.0, []
    for start, end, words in sentences(raw):
        odds = bias + sum(map(weights.__getitem__, words))
        none += math.log1p(math.exp(odds)) if odds < 30 else odds
        if odds > 0:
            found.append((start, end, 1 / (1 + math.exp(-odds))))
    return -math.expm1(-none), found


def score(texts: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """``texts`` without its text, with ``toxicity`` (score, offending) appended.

    ``offending`` lists the sentences more likely toxic than not, by their
    first and last byte offsets.  Null and empty texts have no sentence and
    score 0.  Rows are scored alone; other columns pass through.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = WordWeights(shared.value.weights)
        for raw in batches:
            scored = [score_text(x, shared.value.bias, weights) for x in raw]
            spans = [[{"start": a, "end": b, "score": p} for a, b, p in s] for _, s in scored]
            yield pd.DataFrame({"score": [s for s, _ in scored], "offending": spans})

    return small_batches(texts).withColumn("toxicity", toxicity(F.col(text_col).cast("binary"))).drop(text_col)
