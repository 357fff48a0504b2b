"""An interpolated modified Kneser-Ney bigram model, counted in Spark and mapped by its users.

Tasks count the pairs of neighbouring words of their texts and send them, packed
into arrays, to the shard that owns the first word.  A shard merges them into
sorted arrays of pair hashes with counts, which are written to the shared
folder.  A second exchange counts in how many different contexts each word
appears, the basis of Kneser-Ney's lower order.  Workers that score texts map
the arrays into memory and look up whole batches of pairs by binary search, so
the model never has to fit into a worker's heap.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import small_batches
from marketflow.session import run_folder

#: Tokens counted or scored at once.
SLICE_TOKENS = 2_000_000

# No word contains white space, so these stand for nothing else.
END = xxhash.xxh64_intdigest(b"\n")
START = xxhash.xxh64_intdigest(b" ")

_OWNER = np.uint64(0xFFFF << 48)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass(frozen=True)
class KneserNey:
    """Where the arrays lie, and the totals that all probabilities need."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    pair_types: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_backoff: float


def _slices(raws: Iterator[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Previous words, words and first-token offsets of consecutive texts, some million tokens at a time."""
    texts, size = [], 0
    for raw in raws:
        hashes = list(map(xxhash.xxh64_intdigest, (raw or b"").lower().split()))
        hashes.append(END)
        texts.append(np.array(hashes, dtype=np.uint64))
        size += len(hashes)
        if size >= SLICE_TOKENS:
            yield _slice(texts)
            texts, size = [], 0
    if texts:
        yield _slice(texts)


def _slice(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.concatenate(texts)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    before = np.roll(words, 1)
    before[starts] = START
    return before, words, starts


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash per pair whose upper bits are those of the first word, so a shard's pairs are neighbours."""
    mixed = (before * _MIX[0]) ^ (words * _MIX[1])
    mixed ^= mixed >> np.uint64(31)
    return (before & _OWNER) | (mixed * _MIX[0] >> np.uint64(16))


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(48)) * np.uint64(shards) >> np.uint64(16)).astype(np.int64)


def _split(shard: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The slice of each shard in an ascending array of shard numbers."""
    bounds = np.searchsorted(shard, np.arange(shards + 1))
    return ((s, slice(a, b)) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b)


def _pack(*arrays: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(a).tobytes() for a in arrays)


def _unpack(packed: pd.Series, *kinds: type) -> list[np.ndarray]:
    """The arrays that ``_pack`` joined, each appended over all rows."""
    width = sum(np.dtype(k).itemsize for k in kinds)
    parts = [[np.array([], dtype=k)] for k in kinds]
    for data in packed:
        n, at = len(data) // width, 0
        for part, kind in zip(parts, kinds) if n else ():
            part.append(np.frombuffer(data, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return [np.concatenate(p) for p in parts]


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ascending keys, where each first stands, and its summed counts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.array([], dtype=np.int64)
    return ordered[firsts], order[firsts], np.add.reduceat(counts[order], firsts, dtype=counts.dtype) if len(keys) else counts


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array; a repeated task replaces the file as a whole."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        np.save(out, array)
    store.move(draft, f"{path}/{name}.npy")


@lru_cache(maxsize=None)
def _load(folder: str, name: str) -> np.ndarray:
    """Map an array into memory; one in a remote store is fetched to the worker's own disk first."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    if not isinstance(store, pyarrow.fs.LocalFileSystem):
        own = os.path.join(tempfile.mkdtemp(), "array.npy")
        pyarrow.fs.copy_files(f"{path}/{name}.npy", own, source_filesystem=store,
                              destination_filesystem=pyarrow.fs.LocalFileSystem())
        path, name = os.path.dirname(own), "array"
    return np.load(f"{path}/{name}.npy", mmap_mode="r")


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and more, from how many items have counts 1 to 4."""
    if not all(n):
        return 0.5, 0.75, 0.9  # too little text to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    found = (i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))
    return tuple(min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, 1))


def _folder_uri(texts: DataFrame) -> str:
    """A fresh shared folder, as an address with three slashes where it is a mounted one."""
    scheme, path = re.fullmatch(r"(?:(\w+):)?(.*)", run_folder(texts.sparkSession, "bigrams")).groups()
    if scheme in (None, "file"):
        return "file://" + os.path.abspath(re.sub("^/+", "/", path))
    return f"{scheme}:{path}"


def train(texts: DataFrame, text_col: str = "text") -> KneserNey:
    """Count all of ``texts``; null texts count as empty, each text ends with an end token."""
    folder = _folder_uri(texts)
    shards = min(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2**16)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for before, words, _ in _slices(chain.from_iterable(f["raw"] for f in frames)):
            _, at, n = _sums(_pair_keys(before, words), np.ones(len(words), dtype=np.uint32))
            before, words = before[at], words[at]
            rows = [(s, _pack(before[x], words[x], n[x])) for s, x in _split(_shard(before, shards), shards)]
            yield pd.DataFrame(rows, columns=["shard", "packed"])

    def merge_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        before, words, counts = _unpack(rows["packed"], np.uint64, np.uint64, np.uint32)
        keys, at, n = _sums(_pair_keys(before, words), counts)
        before, words = before[at], words[at]
        _save(folder, f"pairs-{key[0]}", keys)
        _save(folder, f"counts-{key[0]}", n.astype(np.uint32))
        contexts, _, total = _sums(before, n.astype(np.int64))
        place = np.searchsorted(contexts, before)
        kinds = [np.bincount(place[x], minlength=len(contexts)) for x in (n == 1, n == 2, n > 2)]
        _save(folder, f"contexts-{key[0]}", contexts)
        _save(folder, f"context-counts-{key[0]}", np.stack([total, *kinds], axis=1).astype(np.uint32))
        endings, _, types = _sums(words, np.ones(len(words), dtype=np.uint32))
        out = [(s, _pack(endings[x], types[x]), None) for s, x in _split(_shard(endings, shards), shards)]
        totals = [int(n.sum()), len(contexts), len(n), *(int((n == i).sum()) for i in (1, 2, 3, 4))]
        return pd.DataFrame([*out, (key[0], b"", totals)], columns=["shard", "packed", "totals"])

    def merge_endings(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, _, types = _sums(*_unpack(rows["packed"], np.uint64, np.uint32))
        _save(folder, f"words-{key[0]}", words)
        _save(folder, f"word-types-{key[0]}", types.astype(np.uint32))
        pairs = np.sum([t for t in rows["totals"] if t is not None] or [np.zeros(7)], axis=0).astype(np.int64)
        return pd.DataFrame({"totals": [[*pairs.tolist(), *(int((types == i).sum()) for i in (1, 2, 3, 4)), len(types)]]})

    done = (small_batches(texts).select(F.col(text_col).cast("binary").alias("raw")).mapInPandas(count, "shard long, packed binary")
            .groupBy("shard").applyInPandas(merge_pairs, "shard long, packed binary, totals array<long>")
            .groupBy("shard").applyInPandas(merge_endings, "totals array<long>"))
    sums = done.agg(*(F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(12))).first()
    tokens, contexts, pair_types, *rest = sums
    pair_kinds, word_kinds, word_types = rest[:4], rest[4:8], rest[8]
    lower = _discounts(word_kinds)
    kinds = (word_kinds[0], word_kinds[1], word_types - word_kinds[0] - word_kinds[1])
    backoff = sum(d * k for d, k in zip(lower, kinds)) / pair_types if pair_types else 1.0
    return KneserNey(folder, shards, tokens, contexts, pair_types, _discounts(pair_kinds), lower, backoff)


def _find(model: KneserNey, kind: str, values: str, wanted: np.ndarray, columns: int = 0) -> np.ndarray:
    """Stored values of ascending hashes; zero for those that aren't stored."""
    found = np.zeros((len(wanted), columns) if columns else len(wanted), dtype=np.float64)
    for s, part in _split(_shard(wanted, model.shards), model.shards):
        try:
            keys = _load(model.folder, f"{kind}-{s}")
        except FileNotFoundError:
            continue  # a shard without words
        at = np.minimum(np.searchsorted(keys, wanted[part]), max(len(keys) - 1, 0))
        if len(keys):
            hit = keys[at] == wanted[part]
            found[part][hit] = _load(model.folder, f"{values}-{s}")[at[hit]]
    return found


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)], 0)


def _score(model: KneserNey, before: np.ndarray, words: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Token counts and log10 probabilities of the texts of one slice."""
    pairs, pair = np.unique(_pair_keys(before, words), return_inverse=True)
    seen = _find(model, "pairs", "counts", pairs)[pair]
    every, place = np.unique(np.append(words, before), return_inverse=True)
    word, context = place[: len(words)], place[len(words) :]
    stats = _find(model, "contexts", "context-counts", every, 4)
    types = _find(model, "words", "word-types", every)
    counts = stats[:, 0].copy()
    counts[every == END] = stats[every == START, 0]  # every text has one start and one end
    lower = _discounted(types, model.word_discounts) / max(model.pair_types, 1) + model.word_backoff / (model.vocabulary + 1)
    total = stats[:, 0]
    left = np.where(total > 0, stats[:, 1:] @ np.array(model.pair_discounts) / np.maximum(total, 1), 1.0)
    chance = _discounted(seen, model.pair_discounts) / np.maximum(total[context], 1) + left[context] * lower[word]
    base = (counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    return pd.DataFrame({
        "n_tokens": np.diff(np.append(starts, len(words))),
        "n_known": np.add.reduceat((counts > 0)[word].astype(np.int64), starts),
        "base_score": np.add.reduceat(np.log10(base)[word], starts),
        "score": np.add.reduceat(np.log10(chance), starts)})


def score(texts: DataFrame, model: KneserNey, text_col: str = "text") -> DataFrame:
    """``texts`` without its text, with ``lm`` appended: n_tokens, n_known, base_score and score.

    Scores are log10 probabilities of the whole text; ``base_score`` is that of
    single words with half a count added.  The perplexity is
    ``10 ** (-score / n_tokens)``.  Null and empty texts have the end token
    alone.  Rows are scored alone and other columns pass through.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(raw: pd.Series) -> pd.DataFrame:
        parts = [_score(model, *x) for x in _slices(iter(raw))]
        return pd.concat(parts, ignore_index=True)

    return small_batches(texts).withColumn("lm", scored(F.col(text_col).cast("binary"))).drop(text_col)
