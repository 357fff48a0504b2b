"""MinHash fingerprints of texts, and near-duplicate classes found through them.

A signature holds, for each of 128 universal hash functions, the smallest value
over the text's five-word shingles.  The share of equal places in two signatures
estimates the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.batches import small_batches
from marketflow.operators.graph import connected_components
from marketflow.session import stored

SHINGLE_WORDS = 5
PERMUTATIONS = 128
SIMILARITY = 0.8
#: A band is five places of a signature; 25 bands miss a pair of similarity 0.8 once in 20,000 times.
BAND_PLACES = 5
#: Texts compared with one centre text in a single task.
BLOCK_PAIRS = 256
#: Texts, and characters, in one of the two blocks that a task compares with each other.
BLOCK_TEXTS = 512
BLOCK_CHARS = 8_000_000
#: Shingles looked at together when blocks are compared.
SHINGLE_COLUMNS = 4096
#: Hash values by which the keys of a join are noted, one bit each; all of them take 8 MB.
NOTED_HASHES = 1 << 26

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)
_PLACES = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash per five-word shingle of a lower-cased text; shorter texts form one shingle."""
    words = np.array([xxhash.xxh64_intdigest(w) for w in raw.lower().split()], dtype=np.uint64)
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.array([np.bitwise_xor.reduce(words * _PLACES[: len(words)])]) if len(words) else words
    mixed = sum(words[j : j + n] * _PLACES[j] for j in range(SHINGLE_WORDS))
    return mixed ^ (mixed >> np.uint64(29))


def signature(raw: bytes) -> np.ndarray:
    """128 minima, each mixed down to two bytes: those of long texts are all small and differ in low bits only."""
    hashes = (shingle_hashes(raw) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    least = np.full(PERMUTATIONS, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(hashes), 2048):
        block = hashes[start : start + 2048]
        np.minimum(least, (_FACTORS[:, None] * block + _OFFSETS[:, None]).min(axis=1), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places, from 0 to 1."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _packed(raw: Column) -> Column:
    """Texts compressed one by one, for a shuffle; Spark's own compression leaves them half as large again."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(t, 1) for t in texts])

    return pack(raw)


def _noted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among the values of the only column of ``wanted``, and few others.

    A join that follows then shuffles little that finds no partner.  The values are
    noted by hash in bitmaps of bounded size that every task gets.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(NOTED_HASHES))
    value = place(wanted.columns[0])
    maps = (wanted.groupBy(F.bitmap_bucket_number(value).alias("_map"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("_bits")))
    bit = F.bitmap_bit_position(place(key)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place(key)) == F.col("_map")) & (F.getbit(byte, bit % 8) == 1)
    return rows.join(F.broadcast(maps), found, "left_semi")


def _compare(rows: Iterator[tuple[int | None, bytes, int | None]]) -> Iterator[tuple]:
    """Result rows for each text and the one after it, then the two ends of the partition."""
    previous, first = None, None
    for doc, raw, group in rows:
        current = (doc, raw, signature(raw), group)
        if previous is None:
            first = current
        else:
            yield _result(previous, current)
        previous = current
    if first:
        for edge, (doc, raw, _, group) in (("first", first), ("last", previous)):
            yield doc, None, None, None, None, None, None, None, group, raw, edge


def _result(this: tuple, following: tuple) -> tuple:
    doc, raw, own, group = this
    text, after = (x.decode("utf-8", "surrogateescape") for x in (raw, following[1]))
    changed = edited(text, after).encode("utf-8", "surrogateescape")
    other = signature(changed)
    return (doc, len(text), hashlib.sha256(changed).digest(), own.tobytes(), other.tobytes(),
            likeness(own, other), likeness(own, following[2]), hashlib.sha256(raw).digest(), group, None, None)


FIELDS = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double, text_sha256 binary, class_id long, raw binary, edge string")
_INTEGERS = {"doc_id": "Int64", "n_chars": "Int64", "class_id": "Int64"}


def _frames(rows: Iterator[tuple], size: int = 2000) -> Iterator[pd.DataFrame]:
    names = [f.split()[0] for f in FIELDS.split(", ")]
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=names, dtype=object).astype(_INTEGERS)
            held = []
    if held:
        yield pd.DataFrame(held, columns=names, dtype=object).astype(_INTEGERS)


def _with_classes(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, bytes, int | None]]:
    """Id, text and class of each text; a row without text comes before the texts of its id and names their class."""
    known, group = None, None
    for frame in frames:
        for doc, raw, named in zip(frame["doc_id"], frame["raw"], frame["class_id"]):
            doc = None if pd.isna(doc) else int(doc)
            if raw is None:
                known, group = doc, int(named)
            else:
                yield doc, zlib.decompress(raw), group if known == doc else None


def edit_sensitivity(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     classes: DataFrame | None = None) -> DataFrame:
    """Fingerprint each text and show how the fingerprint follows an edit.

    The edit replaces the last half of the text by the start of the next text,
    in descending order of id; the first text follows the last.  Returns id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next and text_sha256, one row for each row of ``texts``.  Null texts count as empty,
    rows that repeat an id follow each other, rows without an id come last, and
    a single text follows itself.  With ``classes``, as ``near_duplicate_classes``
    gives them, each row also has its class_id.

    Texts are sorted into ranges of ids and each range is read once in order.
    The texts at the two ends of a range meet their neighbours in a small
    second step.  Classes are sorted in among the texts, which spares a join of
    the fingerprints.
    """
    doc = F.col(id_col).cast("long").alias("doc_id")
    rows = small_batches(texts).select(doc, _packed(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("raw"),
                                       F.lit(0).cast("long").alias("class_id"))
    if classes is not None:
        rows = rows.union(classes.select(doc, F.lit(None).cast("binary"), F.col("class_id").cast("long")))
    ordered = (rows.repartitionByRange(F.desc_nulls_last("doc_id"))
               .sortWithinPartitions(F.desc_nulls_last("doc_id"), F.asc_nulls_first("raw")))

    def ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames(_compare(_with_classes(frames)))

    done = stored(ordered.mapInPandas(ranges, FIELDS).withColumn("part", F.spark_partition_id()), "minhash")
    ends = done.where("edge IS NOT NULL").select("part", "edge", "doc_id", "class_id", "raw")
    parts = ends.select("part").distinct()
    every = Window.orderBy("part")
    chain = parts.select("part", F.coalesce(F.lead("part").over(every), F.first("part").over(every)).alias("next"))
    last = ends.where("edge = 'last'").join(chain, "part")
    first = ends.where("edge = 'first'").select(F.col("part").alias("next"), F.col("raw").alias("next_raw"))

    def seams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((*(None if pd.isna(i) else int(i) for i in (d, c)), a, b) for f in frames
                for d, c, a, b in zip(f["doc_id"], f["class_id"], f["raw"], f["next_raw"]))
        yield from _frames(_result((d, a, signature(a), c), (None, b, signature(b))) for d, c, a, b in rows)

    closed = last.join(first, "next").select("doc_id", "class_id", "raw", "next_raw").mapInPandas(seams, FIELDS)
    whole = done.where("edge IS NULL").drop("part").unionByName(closed)
    return whole.select(
        F.col("doc_id").alias(id_col), "n_chars", _digits("edited_sha256"), _digits("fingerprint"),
        _digits("edited_fingerprint"), "near_edited", "near_next", _digits("text_sha256"),
        *([] if classes is None else ["class_id"]))


def _digits(name: str) -> Column:
    return F.lower(F.hex(name)).alias(name)


def _compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The similar pairs (a, b); each centre text is followed by the texts to compare it with."""
    centre = np.array([], dtype=np.uint64)
    for frame in frames:
        pairs = []
        for a, b, raw in zip(frame["a"], frame["b"], frame["raw"]):
            hashes = np.unique(shingle_hashes(zlib.decompress(raw)))
            if a == b:
                centre = hashes
                continue
            shared = len(np.intersect1d(centre, hashes, assume_unique=True))
            if shared >= SIMILARITY * (len(centre) + len(hashes) - shared):
                pairs.append((a, b))
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of at least ``SIMILARITY``.

    Texts travel to the task of their ``a`` once, not once for each pair.  An
    ``a`` with many partners is spread over blocks of about ``BLOCK_PAIRS``.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_PAIRS).alias("blocks"))
    block = F.pmod(F.xxhash64("b"), F.col("blocks"))
    placed = stored(pairs.join(blocks, "a").select("a", "b", block.alias("block")), "minhash-candidates")
    texts = _noted(texts, "id", placed.select("a").union(placed.select("b"))).select("id", _packed(F.col("raw")).alias("raw"))
    partners = placed.join(texts.withColumnRenamed("id", "b"), "b").select("a", "block", "b", "raw")
    centres = placed.select("a", "block").distinct().join(texts.withColumnRenamed("id", "a"), "a")
    both = partners.unionByName(centres.select("a", "block", F.col("a").alias("b"), "raw"))
    ordered = both.repartition("a", "block").sortWithinPartitions("a", "block", F.col("a") != F.col("b"))
    return ordered.select("a", "b", "raw").mapInPandas(_compared, "a long, b long")


def _links(ids: np.ndarray, groups: np.ndarray, hashes: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all groups which similar texts lead to; fewer pairs than texts.

    Shared shingles are counted for all pairs at once, as the product of the
    text-by-shingle matrix with itself, some thousand shingles at a time.
    """
    sizes = np.array([len(h) for h in hashes])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, code, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    owner, code = owner[count[code] > 1], code[count[code] > 1]
    code = np.unique(code, return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(ids), len(ids)))
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, SHINGLE_COLUMNS):
        low, high = np.searchsorted(code, [start, start + SHINGLE_COLUMNS])
        holds = np.zeros((len(ids), SHINGLE_COLUMNS), dtype=np.float32)
        holds[owner[low:high], code[low:high] - start] = 1
        shared += holds @ holds.T
    similar = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared)
    label, links = groups.copy(), []
    for x in range(1, len(ids)):
        near = np.flatnonzero(similar[x, :x] & (label[:x] != label[x]))
        if len(near):
            met, first = np.unique(label[near], return_index=True)
            links += [(int(ids[near[f]]), int(ids[x])) for f in first]
            label[np.isin(label, met)] = label[x]
    return links


def _links_of_blocks(frame: pd.DataFrame) -> pd.DataFrame:
    hashes = [np.unique(shingle_hashes(zlib.decompress(raw))) for raw in frame["raw"]]
    links = _links(frame["b"].to_numpy(), frame["component"].to_numpy(), hashes)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _similar_within(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) that link the components which similar texts of one bucket belong to.

    ``members`` holds bucket, b, n_chars and component.  A bucket is cut into
    blocks of bounded size, and each task compares two blocks, so rows grow with
    the number of blocks and not with the number of pairs.  Buckets with the
    same members are compared once.
    """
    size = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_chars") / BLOCK_CHARS))
    mixed = (members.groupBy("bucket")
             .agg(size.alias("blocks"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("b")).alias("digest"),
                  F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").groupBy("n", "digest").agg(F.min(F.struct("bucket", "blocks")).alias("one"))
             .select("one.*"))
    block = F.pmod(F.xxhash64("b"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    placed = (members.join(mixed, "bucket").withColumn("block", block).withColumn("other", F.explode(others))
              .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "b", "component"))
    placed = stored(placed, "minhash-blocks")
    texts = _noted(texts, "id", placed.select("b")).select("id", _packed(F.col("raw")).alias("raw"))
    return (placed.join(texts.withColumnRenamed("id", "b"), "b").groupBy("bucket", "i", "j")
            .applyInPandas(_links_of_blocks, "a long, b long"))


def fingerprints(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_chars, fingerprint and text_sha256 of each text, as ``edit_sensitivity`` gives them."""

    @F.pandas_udf("binary")
    def prints(raw: pd.Series) -> pd.Series:
        return pd.Series([signature(r).tobytes() for r in raw])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = small_batches(texts).select(F.col(id_col), F.char_length(text).cast("long").alias("n_chars"),
                                       prints(text.cast("binary")).alias("fingerprint"),
                                       F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    return rows.withColumn("fingerprint", _digits("fingerprint"))


def near_duplicate_classes(texts: DataFrame, prints: DataFrame | None = None,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id) for each distinct id; the class is the smallest id that similar texts lead to.

    Texts are similar when their five-word shingles have a Jaccard similarity of
    0.8 or more.  Candidates share a band of their signatures, which ``prints``
    holds if they were computed before (see ``fingerprints``).  Equal texts are
    compared once.  In each bucket all texts are first compared with the one of
    smallest id; buckets whose texts are not all linked by then are compared in
    blocks.  Null texts count as empty, and texts without words are similar to
    each other.  Rows that repeat an id should repeat its text and count once;
    an id with different texts takes the smallest of their classes.  Rows without
    an id are left out.
    """
    rows = small_batches(texts).where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("raw"))
    if prints is None:
        prints = stored(fingerprints(texts, id_col, text_col), "minhash-prints")
    prints = prints.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), "n_chars", "fingerprint", F.unhex("text_sha256").alias("content"))

    firsts = stored(prints.groupBy("content").agg(F.min("id").alias("id")), "minhash-distinct")
    digits = 4 * BAND_PLACES
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("fingerprint", k * digits + 1, digits))
                      for k in range(PERMUTATIONS // BAND_PLACES)])
    keys = (prints.join(firsts, ["content", "id"], "left_semi")
            .select(F.col("id").alias("b"), "n_chars", F.explode(bands).alias("bucket")))
    centres = keys.groupBy("bucket").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a != last")
    centres = stored(centres.select("bucket", "a"), "minhash-centres")
    members = stored(_noted(keys, "bucket", centres.select("bucket")).join(centres, "bucket").where("a != b"), "minhash-buckets")
    linked = stored(_similar(members.select("a", "b").distinct(), rows), "minhash-links")

    joined = connected_components(linked, "a", "b", node="b").select("b", "component")
    known = members.join(joined, "b", "left").withColumn("component", F.coalesce("component", "b"))
    known = stored(known.select("bucket", "b", "n_chars", "component"), "minhash-known")
    classes = connected_components(linked.union(_similar_within(known, rows)), "a", "b", node="id")
    named = firsts.join(classes, "id", "left").select("content", F.coalesce("component", "id").alias("class_id"))
    return prints.join(named, "content").groupBy(F.col("id").alias(id_col)).agg(F.min("class_id").alias("class_id"))
