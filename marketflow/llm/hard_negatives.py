"""Hard negatives: for an anchor and each of its best positives, the best-scoring rows of other labels just below.

An inverted multi-index finds them exactly.  Vectors are cut into halves, each
half has its own small codebook, and a pair of codes is a cell.  No row of a
cell scores higher against an anchor than the sum of two half-scores: that of
the code, plus the anchor half's length times the code's radius.  A heap visits
the cells by this sum and stops when no further cell can reach what is already
certain to be found.  The rows of the visited cells are then scored in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.session import stored

#: Rows that the codebooks are fitted on, those with the smallest hash of their id. They also give every
#: search its first lower bound. All rows are indexed.
SAMPLE_ROWS = 16_384
#: Codes of each half; their pairs are the cells.
CODES = 16
FIT_STEPS = 10
#: Rows that are scored together; larger cells are cut into several blocks.
BLOCK_ROWS = 8_192
#: Anchors that are scored together.
ANCHOR_ROWS = 256


def clean_vectors(rows: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id``, ``label`` and the whole-number ``vector`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    row = F.min(F.struct(F.col("label").cast("bigint").alias("label"), vector.alias("vector"))).alias("_row")
    return kept.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(row).select("vec_id", "_row.*")


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    length = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def _fit_codes(vectors: np.ndarray) -> np.ndarray:
    """Centres of ``vectors`` by k-means."""
    codes = vectors[np.linspace(0, len(vectors) - 1, min(CODES, len(vectors))).astype(int)]
    for _ in range(FIT_STEPS):
        nearest = _nearest(vectors, codes)
        for k in np.unique(nearest):
            codes[k] = vectors[nearest == k].mean(axis=0)
    return codes


def _nearest(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.argmin((codes**2).sum(axis=1) - 2 * vectors @ codes.T, axis=1)


@dataclass
class MultiIndex:
    """Codebooks of both halves with the radius of each code, blocks of each cell, and the sample."""

    width: int
    codes: tuple[np.ndarray, np.ndarray]
    sample_ids: np.ndarray
    sample_labels: np.ndarray
    sample: np.ndarray
    radii: tuple[np.ndarray, np.ndarray] | None = None
    blocks: np.ndarray | None = None  #: of each cell; 0 if it is empty

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.width // 2], vectors[:, self.width // 2:]

    def cells(self, anchor: np.ndarray, floor: float) -> Iterator[int]:
        """Cells that may hold a row scoring ``floor`` or more, the most promising first."""
        bounds = [half @ codes.T + np.linalg.norm(half) * radii
                  for half, codes, radii in zip(self.halves(anchor[None]), self.codes, self.radii)]
        (left, right) = (b[0] for b in bounds)
        i_order, j_order = np.argsort(-left), np.argsort(-right)
        left, right = left[i_order].tolist(), right[j_order].tolist()
        heap = [(-left[0] - right[0], 0, 0)]
        while heap and -heap[0][0] >= floor - 1e-6 * abs(floor) - 1e-3:  # room for rounding
            _, i, j = heapq.heappop(heap)
            cell = int(i_order[i]) * len(right) + int(j_order[j])
            if self.blocks[cell]:
                yield cell
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))


def build_index(vectors: DataFrame) -> tuple[MultiIndex, DataFrame] | None:
    """The index, and ``vectors`` with the ``block`` of every row; None if there are no rows."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return None
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    matrix = _matrix(sample["vector"], width)
    index = MultiIndex(width, (matrix[:, :0], matrix[:, :0]), sample["vec_id"].to_numpy(), sample["label"].to_numpy(), matrix)
    index.codes = tuple(map(_fit_codes, index.halves(matrix)))
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = shared.value.halves(_matrix(batch["vector"], shared.value.width))
            nearest = [_nearest(half, codes) for half, codes in zip(halves, shared.value.codes)]
            reach = [np.linalg.norm(half - codes[near], axis=1) for half, codes, near in zip(halves, shared.value.codes, nearest)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (*nearest, *reach))],
                                             [*batch.schema.names, "i", "j", "i_reach", "j_reach"])

    placed = stored(vectors.mapInArrow(place, "vec_id bigint, label bigint, vector array<double>, i bigint, j bigint, "
                                              "i_reach double, j_reach double"), "multi-index")
    codes = len(index.codes[0])
    index.radii, index.blocks = (np.zeros(codes), np.zeros(codes)), np.zeros(codes * codes, dtype=np.int64)
    for r in placed.groupBy("i", "j").agg(F.count("*").alias("n"), F.max("i_reach"), F.max("j_reach")).collect():
        index.blocks[r.i * codes + r.j] = r.n // BLOCK_ROWS + 1
        for side, code, reach in zip(index.radii, r[:2], r[3:]):
            side[code] = max(side[code], reach)
    cell = (F.col("i") * codes + F.col("j")).cast("int")
    part = F.pmod(F.xxhash64("vec_id"), F.get(F.lit(index.blocks.tolist()), cell))
    return index, placed.select("vec_id", "label", "vector", F.struct(cell.alias("cell"), part.cast("int").alias("part")).alias("block"))


def _best(scores: np.ndarray, top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column numbers of the best ``top`` scores of each row, of equal ones the first; -inf is none."""
    rows = np.arange(len(scores))
    for _ in range(min(top, scores.shape[1])):
        best = scores.argmax(axis=1)
        found = scores[rows, best] > -np.inf
        yield rows[found], best[found]
        scores[rows, best] = -np.inf


def best_matches(index: MultiIndex, rows: DataFrame, anchors: DataFrame, same_label: bool, top: int) -> DataFrame:
    """For each anchor and each of its score windows, the best ``top`` rows with its label, or with another.

    ``anchors`` has vec_id, label, vector, and arrays ``low`` and ``high``, the ends of the windows.
    Returns anchor_id, ``slot`` (the window's number), rank, match_id and score.
    """
    shared = rows.sparkSession.sparkContext.broadcast(index)
    searched = "vec_id bigint, label bigint, vector array<double>, low array<double>, high array<double>"

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            floors, cells = [], []
            for vec_id, label, vector, low, high in batch.itertuples(index=False):
                vector = np.pad(vector, (0, index.width - len(vector)))
                scores = index.sample @ vector
                scores = scores[((index.sample_labels == label) == same_label) & (index.sample_ids != vec_id)]
                floor = []
                for a, b in zip(low, high):  # the sample holds rows of the table, so the best ones reach at least its best
                    inside = scores[(scores >= a) & (scores <= b)]
                    floor.append(np.partition(inside, -top)[-top] if len(inside) >= top else a)
                floors.append(floor)
                cells.append([{"cell": c, "part": p} for c in index.cells(vector, min(floor)) for p in range(index.blocks[c])])
            yield batch.assign(low=floors, blocks=cells)

    asked = (anchors.select("vec_id", "label", "vector", "low", "high")
             .mapInPandas(visits, f"{searched}, blocks array<struct<cell:int,part:int>>")
             .select("vec_id", "label", "vector", "low", "high", F.explode("blocks").alias("block")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive block by block, in each the table's rows before the anchors."""
        width, current, held = shared.value.width, None, []
        for batch in batches:
            key = np.column_stack([batch["cell"].to_numpy(), batch["part"].to_numpy(), batch["low"].is_valid().to_numpy(False)])
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(key)]
            for start, end in zip(cuts, cuts[1:]):
                block, is_anchor = tuple(key[start, :2]), key[start, 2]
                if block != current:
                    current, held = block, []
                part = batch.slice(start, end - start)
                columns = (part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], width))
                if not is_anchor:
                    held.append(columns)
                    continue
                if not held:
                    continue
                if len(held) > 1:
                    held = [tuple(map(np.concatenate, zip(*held)))]
                yield from compare(*held[0], *columns, part["low"], part["high"])

    def compare(ids, labels, vectors, anchor_ids, anchor_labels, anchor_vectors, low, high) -> Iterator[pa.RecordBatch]:
        n_windows = np.diff(low.offsets.to_numpy())
        low, high = (_matrix(x, int(n_windows.max())) for x in (low, high))
        low[np.arange(low.shape[1]) >= n_windows[:, None]] = np.inf  # anchors with fewer windows
        for at in range(0, len(anchor_ids), ANCHOR_ROWS):
            some = slice(at, at + ANCHOR_ROWS)
            scores = anchor_vectors[some] @ vectors.T
            fits = ((anchor_labels[some, None] == labels) == same_label) & (anchor_ids[some, None] != ids)
            for slot in range(low.shape[1]):
                inside = fits & (scores >= low[some, slot, None]) & (scores <= high[some, slot, None])
                for a, r in _best(np.where(inside, scores, -np.inf), top):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor_ids[some][a]), pa.array(np.full(len(a), slot, dtype=np.int32)), pa.array(ids[r]),
                         pa.array(scores[a, r].astype(np.int64))], ["anchor_id", "slot", "match_id", "score"])

    place = [F.col("block.cell").alias("cell"), F.col("block.part").alias("part")]
    both = rows.select("vec_id", "label", "vector", *place).unionByName(
        asked.select("vec_id", "label", "vector", "low", "high", *place), allowMissingColumns=True)
    found = (both.repartition("cell", "part").sortWithinPartitions("cell", "part", F.col("low").isNotNull(), "vec_id")
             .mapInArrow(score, "anchor_id bigint, slot int, match_id bigint, score bigint"))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                        window: tuple[int, int] = (80, 100), scale: float = 256.0) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` chooses anchors by
    vec_id.  Components are multiplied by ``scale`` and rounded down, and a
    score is the inner product of two such vectors, exact up to 2^53.  Higher
    scores come first, ties by smaller vec_id.  An anchor's positives are its
    best ``n_positives`` other rows with its label; each is returned with the
    best ``n_negatives`` rows of other labels whose score lies within
    ``window``, in percent of the positive's.  Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part.  Of rows that share an id, the one with the smallest label and
    vector counts.  Shorter vectors are filled up with zeros.  Other columns are
    not read; an empty table gives no rows.
    """
    vectors = stored(clean_vectors(rows, scale), "vectors")
    built = build_index(vectors)
    if built is None:
        none = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        return rows.sparkSession.createDataFrame([], none)
    index, placed = built
    anchors = vectors.where(is_anchor)
    everything = anchors.select("*", *(F.array(F.lit(x)).alias(c) for c, x in (("low", -math.inf), ("high", math.inf))))
    positives = stored(best_matches(index, placed, everything, True, n_positives), "positives")
    # negative scores have no window: 80 percent of them is more than all of them
    ranked = positives.where(F.col("score") * window[0] <= F.col("score") * window[1])
    low, high = (F.expr(f"(score * {window[0]} + 99) div 100"), F.expr(f"score * {window[1]} div 100"))
    windows = ranked.select("anchor_id", F.struct("rank", low.cast("double").alias("low"), high.cast("double").alias("high"),
                                                  "match_id", "score").alias("w"))
    windows = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    asked = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select(
        "vec_id", "label", "vector", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    negatives = best_matches(index, placed, asked, False, n_negatives)
    slots = windows.select("anchor_id", F.posexplode("w").alias("slot", "w"))
    return negatives.join(slots, ["anchor_id", "slot"]).select(
        "anchor_id", F.col("w.match_id").alias("positive_id"), "rank", F.col("match_id").alias("negative_id"),
        F.col("w.score").alias("positive_score"), F.col("score").alias("negative_score"))
