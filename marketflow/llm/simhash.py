"""Near-duplicate groups of texts by SimHash fingerprints.

A fingerprint has one bit per position that is set in more than half of the
text's shingle hashes.  Texts whose fingerprints differ in at most two bits are
linked, and linked texts form groups.

Links are found without comparing all pairs.  Each distinct fingerprint becomes
a point: the number of set bits in each of its segments.  The Manhattan distance
of two points is never larger than the number of differing bits, so fingerprints
two bits apart lie at most two steps apart on this grid, and some cell lies at
most one step from both.  Every point is therefore entered in its own cell and
those one step away, and only fingerprints that share a cell are compared.
Crowded cells are not paired: their fingerprints are entered again on the grid
of one-bit segments.  There the distance is exact, so all members of a cell are
linked and a star around one member keeps the group connected.

The joins are merge joins, so that no table is gathered in the driver's memory.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.graph import connected_components
from marketflow.llm.batches import small_batches
from marketflow.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENT_BITS = 4
#: Cells with more fingerprints than this are resolved on the one-bit grid.
PAIRED_CELL = 32


def text_fingerprint(raw: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 for a text without words (or null)."""
    words = (raw or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``texts`` without its text, with ``simhash`` (the fingerprint as a signed long) appended."""

    @F.pandas_udf("long")
    def simhash(raw: pd.Series) -> pd.Series:
        prints = np.array([text_fingerprint(x, shingle_words) for x in raw], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return small_batches(texts).withColumn("simhash", simhash(F.col(text_col).cast("binary"))).drop(text_col)


def _grid(points: DataFrame, segment_bits: int) -> DataFrame:
    """A row for each point and each cell at most one step from it."""
    width = segment_bits.bit_length()
    mask = (1 << segment_bits) - 1
    if segment_bits == 1:
        steps = [F.col("simhash").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)]
        return points.select("*", F.explode(F.array("simhash", *steps)).alias("cell"))
    counts = [F.bit_count(F.shiftrightunsigned("simhash", s).bitwiseAND(F.lit(mask))).cast("long")
              for s in range(0, 64, segment_bits)]
    here = sum((F.shiftleft(c, i * width) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    placed = points.withColumns({"_here": here, "_counts": F.array(*counts)})
    steps = []
    for i in range(len(counts)):
        one = F.lit(1 << (i * width)).cast("long")
        steps += [F.when(F.col("_counts")[i] < segment_bits, F.col("_here") + one),
                  F.when(F.col("_counts")[i] > 0, F.col("_here") - one)]
    return (placed.select(*points.columns, F.explode(F.array("_here", *steps)).alias("cell"))
            .where("cell IS NOT NULL"))


def links(points: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids that connect all fingerprints at most ``MAX_BITS`` bits apart.

    ``points`` has one row (id, simhash) for each distinct fingerprint.
    """
    near = F.bit_count(F.col("a.simhash").bitwiseXOR(F.col("b.simhash"))) <= MAX_BITS
    cells = _grid(points, SEGMENT_BITS)
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(cells.join(shared.hint("merge"), "cell"), "simhash-cells")
    paired = (members.where(F.col("n") <= PAIRED_CELL).groupBy("cell")
              .agg(F.collect_list(F.struct("simhash", "id")).alias("all"))
              .select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b"))
              .where((F.col("a.simhash") < F.col("b.simhash")) & near)
              .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    crowded = members.where(F.col("n") > PAIRED_CELL).select("id", "simhash").distinct()
    fine = _grid(crowded, 1)
    centres = fine.groupBy("cell").agg(F.min(F.struct("id", "simhash")).alias("b"), F.count("*").alias("n")).where("n > 1")
    starred = (fine.join(centres.hint("merge"), "cell").select(F.struct("id", "simhash").alias("a"), "b")
               .where((F.col("a.id") != F.col("b.id")) & near)
               .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    return paired.union(starred).distinct()


def near_duplicate_groups(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (id, fingerprint, component_id) for each row of ``texts``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id that links reach, the row's own included.  Null and empty texts have
    fingerprint zero and are linked like any other; repeated rows stay repeated;
    rows without an id form no links and have a null component; other columns
    are ignored; an empty table gives an empty result.
    """
    narrow = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(fingerprints(narrow, "text", shingle_words), "simhash-prints")
    points = stored(prints.where("id IS NOT NULL").groupBy("simhash").agg(F.min("id").alias("id")), "simhash-points")
    groups = connected_components(links(points), "a", "b", node="id").select("id", "component")
    named = points.join(groups.hint("merge"), "id", "left").select("simhash", F.coalesce("component", "id").alias("component"))
    return (prints.join(named.hint("merge"), "simhash", "left")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id")))


def keep_first(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``texts`` with only the smallest id of each near-duplicate group.

    Rows that repeat an id count as one text, of which one row stays; rows
    without an id are kept.
    """
    groups = near_duplicate_groups(texts, id_col, text_col)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = texts.join(first.hint("merge"), id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(texts.where(F.col(id_col).isNull()))
