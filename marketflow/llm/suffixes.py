"""Removing passages that repeat across texts, found by sorting suffixes.

Every byte is removed that lies in a string of 100 bytes which also starts
earlier: in a text with a smaller id, or further left in the same text.

Such strings are found with suffix arrays built by the difference-cover
algorithm: sort the triples that start at two of three positions, recurse on
their names, merge the remaining suffixes, then compare the first 100 bytes of
neighbours.  One array over a whole corpus would need many exchanges of all its
bytes.  Instead the work is dealt out so that equal strings always meet: each
100-byte string has an anchor, the smallest hash of its 16-byte substrings, and
goes with its neighbours of equal anchor (a fragment) to the task that owns the
anchor.  Fragments travel as hashes first.  Of equal fragments all but the first
are repeats.  Text is fetched and sorted only where different fragments share an
anchor, or where a fragment holds its anchor twice and so may repeat in itself.

An anchor inside a very common passage has a different fragment at each edge of
each copy.  Such crowded anchors would outgrow a task, so their fragments are
taken apart: every 100-byte string is dealt out by its own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import small_batches
from marketflow.session import stored

MATCH = 100
GRAM = 16
#: Groups of anchors per partition whose texts are sorted together; more groups take less memory each.
GROUPS = 8
#: Fragments gathered before they are sent.
SLICE = 180_000
#: Different fragments of one anchor in a slice, and bytes of them in all, from which the anchor is crowded.
SLICE_CROWD = 64
CROWD_BYTES = 1_000_000
#: Marks a text that is the only one with its id.
ONLY = -1

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES, _OTHER_BYTES = np.random.default_rng(11).integers(0, 2**63, (2, 256), dtype=np.uint64)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; symbols are positive integers."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int32)
    s = np.append(symbols, [0, 0, 0]).astype(np.int32)
    # a dummy suffix closes the first class when the length leaves it open
    sampled = np.append(np.arange(1, n + (n % 3 == 1), 3, dtype=np.int32), np.arange(2, n, 3, dtype=np.int32))
    order = np.lexsort((s[sampled + 2], s[sampled + 1], s[sampled])).astype(np.int32)
    new = np.ones(len(order), dtype=bool)
    new[1:] = False
    for i in range(3):
        column = s[sampled[order] + i]
        new[1:] |= column[1:] != column[:-1]
    names = np.empty(len(sampled), dtype=np.int32)
    names[order] = np.cumsum(new, dtype=np.int32)
    if not new.all():
        order = suffix_array(names)
        names[order] = np.arange(1, len(order) + 1, dtype=np.int32)
    rank = np.zeros(n + 3, dtype=np.int32)
    rank[sampled] = names
    known = sampled[order]
    known = known[known < n]
    del sampled, order, names, new
    rest = np.arange(0, n, 3, dtype=np.int32)
    rest = rest[np.lexsort((rank[rest + 1], s[rest]))]
    first = known % 3 == 1  # next, how many sampled suffixes are smaller than each remaining one
    before = _smaller(known[first], rest, lambda i: (rank[i + 1], s[i]))
    before += _smaller(known[~first], rest, lambda i: (rank[i + 2], s[i + 1], s[i]))
    merged = np.empty(n, dtype=np.int32)
    places = before + np.arange(len(rest))
    free = np.ones(n, dtype=bool)
    free[places] = False
    merged[places] = rest
    merged[free] = known
    return merged


def _smaller(some: np.ndarray, rest: np.ndarray, key) -> np.ndarray:
    """How many of the sorted suffixes ``some`` are smaller than each of the sorted ``rest``."""
    order = np.lexsort(key(np.append(some, rest)))
    of_rest = order >= len(some)
    return np.cumsum(~of_rest)[of_rest]


def repeated_starts(text: np.ndarray, valid: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Whether the 100 bytes from each of the ``valid`` positions also start at one of smaller ``age``."""
    order = suffix_array(text.astype(np.int32) + 1)
    place = np.full(len(text), -1, dtype=np.int32)
    place[valid] = np.arange(len(valid))
    order = place[order]
    order = order[order >= 0]
    starts = valid[order]
    equal = np.zeros(len(order), dtype=bool)
    for at in range(1, len(order), 10_000):
        here = starts[at : at + 10_000]
        previous = starts[at - 1 : at - 1 + len(here)]
        same = text[here + MATCH - 1] == text[previous + MATCH - 1]
        span = np.arange(MATCH)
        same[same] = (text[here[same][:, None] + span] == text[previous[same][:, None] + span]).all(axis=1)
        equal[at : at + len(here)] = same
    if not len(order):
        return equal
    heads = np.flatnonzero(~equal)
    oldest = np.repeat(np.minimum.reduceat(age[order], heads), np.diff(np.append(heads, len(order))))
    repeated = np.empty(len(order), dtype=bool)
    repeated[order] = age[order] > oldest
    return repeated


def _repeated_strings(text: np.ndarray, valid: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each string also starts further left, for ``valid`` positions in order of age.

    Most strings of a fragment are new.  Only runs of strings whose hash occurs
    again are sorted, and of equal runs only the oldest.
    """
    powers, undo = _powers(_BASE, len(text)), _powers(_INVERSE, len(text))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[text] * powers[:-1]))
    strings = (sums[valid + MATCH] - sums[valid]) * undo[valid]
    order = np.argsort(strings)
    same = strings[order[1:]] == strings[order[:-1]]
    again = np.zeros(len(valid), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    heads = np.flatnonzero(np.append(True, (again[1:] != again[:-1]) | (owner[1:] != owner[:-1])))
    sizes = np.diff(np.append(heads, len(valid)))
    heads, sizes = heads[again[heads]], sizes[again[heads]]
    begins, ends = valid[heads], valid[heads] + sizes + MATCH - 1
    oldest = np.zeros(len(heads), dtype=bool)
    oldest[np.unique((sums[ends] - sums[begins]) * undo[begins], return_index=True)[1]] = True
    repeated = np.zeros(len(valid), dtype=bool)
    repeated[_ranges(heads[~oldest], sizes[~oldest])] = True
    heads, sizes, begins = heads[oldest], sizes[oldest], begins[oldest]
    lengths = sizes + MATCH - 1
    sorted_text = text[_ranges(begins, lengths)]
    age = _ranges(heads, sizes)
    repeated[age] = repeated_starts(sorted_text, _ranges(np.cumsum(lengths) - lengths, sizes), age)
    return repeated


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def fragments(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start and number of 100-byte strings of each fragment of a text.

    The last array tells which fragments may hold a string twice.
    """
    n = len(raw)
    powers, undo = _powers(_BASE, n), _powers(_INVERSE, n)
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[raw] * powers[:n]))
    least = (sums[GRAM:] - sums[:-GRAM]) * undo[: n - GRAM + 1]
    least = (least ^ (least >> np.uint64(32))) * np.uint64(_BASE)
    least ^= least >> np.uint64(29)
    grams = least
    width, wide = 1, MATCH - GRAM + 1
    while width < wide:
        step = min(width, wide - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(np.append(starts, len(least)))
    content = (sums[starts + counts + MATCH - 1] - sums[starts]) * undo[starts]
    anchors = least[starts]
    # smallest hashes are small numbers; multiplied, they spread evenly over tasks
    return (anchors * np.uint64(_BASE), content ^ (content >> np.uint64(32)), starts, counts,
            np.isin(anchors, _recurring(grams, anchors.max(), wide)).astype(np.uint8))


def single_strings(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every 100-byte string as a fragment of its own; a second hash of it takes the anchor's place."""
    n = len(raw)
    powers, undo = _powers(_BASE, n), _powers(_INVERSE, n)
    hashes = []
    for values in (_OTHER_BYTES, _BYTES):
        sums = np.append(np.uint64(0), np.cumsum(values[raw] * powers[:n]))
        mixed = (sums[MATCH:] - sums[:-MATCH]) * undo[: n - MATCH + 1]
        hashes.append((mixed ^ (mixed >> np.uint64(32))) * np.uint64(_BASE))
    starts = np.arange(n - MATCH + 1)
    return *hashes, starts, np.ones_like(starts), np.zeros(len(starts), dtype=np.uint8)


def _recurring(grams: np.ndarray, largest: np.uint64, reach: int) -> np.ndarray:
    """Hashes up to ``largest`` that occur again at most ``reach`` positions later."""
    places = np.flatnonzero(grams <= largest)
    order = np.argsort(grams[places], kind="stable")
    places = places[order]
    again = (grams[places[1:]] == grams[places[:-1]]) & (np.diff(places) <= reach)
    return grams[places[1:][again]]


#: anchor, content hash, document, text of the document, start, number of strings, marks
_KINDS = (np.uint64, np.uint64, np.int64, np.int64, np.uint32, np.uint32, np.uint8)
#: Marks: strings may recur inside the fragment; its anchor is crowded.
RECURS, CROWDED = 1, 2


def _pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays as planes of bytes, which compress well where upper bytes are alike."""
    return b"".join(np.ascontiguousarray(a.astype(k)).view(np.uint8).reshape(len(a), -1).T.tobytes()
                    for a, k in zip(arrays, _KINDS))


def _unpack(packed: bytes) -> list[np.ndarray]:
    n, at, arrays = len(packed) // sum(np.dtype(k).itemsize for k in _KINDS), 0, []
    for kind in _KINDS:
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(packed, np.uint8, n * width, at).reshape(width, n)
        arrays.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += n * width
    return arrays


def _first_of_equal(found: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Fragments in order of anchor, content and age, and which is the oldest with its content."""
    anchor, content, doc, nth, start = found[:5]
    order = np.lexsort((start, *([nth] if (nth != ONLY).any() else []), doc, content, anchor))
    found = [a[order] for a in found]
    anchor, content = found[:2]
    return found, np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))[: len(order)]


def _crowded(found: list[np.ndarray], weight: np.ndarray, limit: int) -> np.ndarray:
    """Which fragments, in order of anchor, have an anchor that is marked or outweighs the limit."""
    anchor, marks = found[0], found[-1]
    heads = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    crowded = (np.add.reduceat(weight.astype(np.int64), heads) > limit) | (np.maximum.reduceat(marks, heads) >= CROWDED)
    return np.repeat(crowded, np.diff(np.append(heads, len(anchor))))


def _joined(found: list[np.ndarray]) -> list[np.ndarray]:
    """Repeated fragments with neighbours joined; their hashes are no longer needed."""
    _, _, doc, nth, start, strings, _ = found
    order = np.lexsort((start, nth, doc))
    doc, nth, start, strings = (a[order].astype(np.int64) for a in (doc, nth, start, strings))
    apart = (doc[1:] != doc[:-1]) | (nth[1:] != nth[:-1]) | (start[1:] != start[:-1] + strings[:-1])
    heads = np.flatnonzero(np.append(True, apart))
    none = np.zeros(len(heads), dtype=np.uint64)
    return [none, none, doc[heads], nth[heads], start[heads], np.add.reduceat(strings, heads), none]


SPANS = "doc long, nth long, start int, strings int, anchor long, crowded boolean"


def _spans(found: list[np.ndarray], ask: bool, crowded: bool = False) -> pd.DataFrame:
    anchor, _, doc, nth, start, strings, _ = found
    return pd.DataFrame({"doc": doc, "nth": nth, "start": start.astype(np.int32), "strings": strings.astype(np.int32),
                         "anchor": pd.array(anchor.view(np.int64) if ask else [None] * len(doc), dtype="Int64"),
                         "crowded": crowded})


def _compare_hashes(texts: DataFrame, parts: int, split: Callable = fragments, step: int | None = None) -> DataFrame:
    """Repeated spans (null anchor), and fragments that must be compared more closely (with their anchor).

    ``texts`` are split as a whole, or in chunks of ``step`` strings; they begin
    at byte ``at`` of their document.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for doc, nth, at, raw in zip(frame["doc"], frame["nth"], frame["at"], frame["raw"]):
                for i in range(0, len(raw) - MATCH + 1, step or len(raw) or 1):
                    chunk = np.frombuffer(raw, np.uint8)[i : i + step + MATCH - 1 if step else None]
                    anchor, content, starts, *rest = split(chunk)
                    held.append([anchor, content, *(np.full(len(anchor), x) for x in (doc, nth)), starts + (at + i), *rest])
                    size += len(anchor)
                    if size >= SLICE:
                        yield deal(held)
                        held, size = [], 0
        if held:
            yield deal(held)

    def deal(held: list[list[np.ndarray]]) -> pd.DataFrame:
        found, oldest = _first_of_equal([np.concatenate(a) for a in zip(*held)])
        crowded = _crowded(found, oldest, SLICE_CROWD)
        found[-1] = found[-1] | crowded * np.uint8(CROWDED)
        # of a crowded anchor, one fragment tells its owner; the others need not meet there
        leads = np.append(True, found[0][1:] != found[0][:-1])
        sent = [a[oldest & (leads | ~crowded)] for a in found]
        owner = ((sent[0] >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
        bounds = np.searchsorted(owner, np.arange(parts + 1))
        rows = [(p, "compare", _pack([a[i:j] for a in sent])) for p, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]
        anywhere = int(found[1][0] % np.uint64(parts))
        if not oldest.all():
            rows.append((anywhere, "repeated", _pack(_joined([a[~oldest] for a in found]))))
        apart = oldest & crowded & ~leads
        if apart.any():
            rows.append((anywhere, "crowded", _pack([a[apart] for a in found])))
        return pd.DataFrame(rows, columns=["part", "kind", "packed"])

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = [_spans(_unpack(p), ask=kind == "crowded", crowded=kind == "crowded")
               for kind, p in zip(rows["kind"], rows["packed"]) if kind != "compare"]
        blocks = [_unpack(p) for p in rows["packed"][rows["kind"] == "compare"]]
        if blocks:
            found, oldest = _first_of_equal([np.concatenate(a) for a in zip(*blocks)])
            crowded = _crowded(found, oldest * (found[5].astype(np.int64) + MATCH - 1), CROWD_BYTES)[oldest]
            out.append(_spans([a[~oldest] for a in found], ask=False))
            found = [a[oldest] for a in found]
            same = found[0][1:] == found[0][:-1]
            unsure = np.append(same, False) | np.append(False, same) | (found[6] == RECURS)
            out.append(_spans([a[unsure & ~crowded] for a in found], ask=True))
            out.append(_spans([a[crowded] for a in found], ask=True, crowded=True))
        return pd.concat(out)

    return (texts.mapInPandas(cut, "part long, kind string, packed binary")
            .groupBy("part").applyInPandas(meet, SPANS))


def _pieces(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """The asked fragments with their text, ``piece``."""
    wanted = asked.groupBy("doc", "nth").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("wanted"))
    pieces = F.transform("wanted", lambda w: F.struct(
        w["anchor"].alias("anchor"), w["start"].alias("start"), w["strings"].alias("strings"),
        F.substring("raw", w["start"] + 1, w["strings"] + MATCH - 1).alias("piece")))
    return texts.join(wanted, ["doc", "nth"]).select("doc", "nth", pieces.alias("pieces")).select("doc", "nth", F.inline("pieces"))


def _compare_strings(texts: DataFrame, asked: DataFrame, parts: int) -> DataFrame:
    """Repeated spans within and among fragments of crowded anchors."""
    pieces = _pieces(texts, asked).select("doc", "nth", F.col("start").alias("at"), F.col("piece").alias("raw"))
    return _compare_hashes(pieces, parts, single_strings, SLICE).where("anchor IS NULL")


def _compare_texts(texts: DataFrame, asked: DataFrame, parts: int) -> DataFrame:
    """Repeated spans within and among the fragments of equal anchor."""

    def sort(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc", "nth", "start"], ignore_index=True)
        strings = rows["strings"].to_numpy().astype(np.int64)
        begins = np.cumsum([0, *(strings[:-1] + MATCH - 1)])
        text = np.frombuffer(b"".join(rows["piece"]), np.uint8)
        owner = np.repeat(np.arange(len(rows)), strings)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        repeated = _repeated_strings(text, begins[owner] + within, owner)
        # join neighbours of one fragment to spans
        edge = np.append(True, (repeated[1:] != repeated[:-1]) | (owner[1:] != owner[:-1]))
        heads = np.flatnonzero(edge)
        sizes = np.diff(np.append(heads, len(owner)))
        heads, sizes = heads[repeated[heads]], sizes[repeated[heads]]
        return pd.DataFrame({"doc": rows["doc"].to_numpy()[owner[heads]],
                             "nth": rows["nth"].to_numpy()[owner[heads]],
                             "start": rows["start"].to_numpy()[owner[heads]] + within[heads],
                             "strings": sizes, "anchor": pd.array([None] * len(heads), dtype="Int64"), "crowded": False})

    return (_pieces(texts, asked).groupBy(F.pmod("anchor", F.lit(parts * GROUPS)).alias("part")).applyInPandas(sort, SPANS))


def _numbered(texts: DataFrame, doc: Column, raw: Column) -> tuple[DataFrame, DataFrame]:
    """``texts`` with ``_doc`` and ``_nth``, which name a text and order it, and each text once (doc, nth, raw).

    Texts that share an id are told apart by their hash, made negative.  Rows
    without an id are numbered from 0, behind a greatest possible id.
    """
    texts = texts.withColumn("_doc", doc)
    again = stored(texts.groupBy("_doc").count().where("count > 1 OR _doc IS NULL").select("_doc"), "repeat-ids")
    plain = [F.col("_doc").alias("doc"), F.col("_nth").alias("nth"), raw.alias("raw")]
    if again.isEmpty():
        texts = texts.withColumn("_nth", F.lit(ONLY))
        return texts, texts.select(*plain)
    again = again.where("_doc IS NOT NULL").withColumn("_again", F.lit(True))
    named = texts.where("_doc IS NOT NULL").join(again, "_doc", "left")
    named = named.withColumn("_nth", F.when(F.col("_again"), F.xxhash64(raw).bitwiseOR(F.lit(-2**63))).otherwise(F.lit(ONLY)))
    # written once, since the numbers depend on how rows are read
    unnamed = stored(texts.where("_doc IS NULL").withColumn("_doc", F.lit(2**63 - 1))
                     .withColumn("_nth", F.monotonically_increasing_id()), "repeat-unnamed")
    once = (named.where("_again IS NULL").select(*plain)
            .union(named.where("_again").select(*plain).dropDuplicates(["doc", "nth"]))
            .union(unnamed.select(*plain)))
    return named.drop("_again").unionByName(unnamed), once


def remove_repeats(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """``texts`` with ``repeats`` appended: n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    With ``whole_characters`` the rests of characters that a cut fell into are
    dropped from ``kept``.

    Strings are judged on the texts as given, not on what is left of them.
    Null texts count as empty.  Rows that repeat both id and text count as one
    text and get the same result.  Different texts of one id are texts of their
    own, and so is each row without an id; those come after all others.  Other columns
    pass through, and a column ``repeats`` is replaced.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts, narrow = _numbered(small_batches(texts).drop("repeats"), F.col(id_col).cast("long"), raw)
    spans = stored(_compare_hashes(narrow.withColumn("at", F.lit(0)), parts), "repeat-hashes")
    asked = spans.where("anchor IS NOT NULL")
    more = stored(_compare_texts(narrow, asked.where("NOT crowded"), parts), "repeat-texts")
    crowd = stored(_compare_strings(narrow, asked.where("crowded"), parts), "repeat-strings")
    found = (spans.where("anchor IS NULL").union(more).union(crowd).groupBy(F.col("doc").alias("_doc"), F.col("nth").alias("_nth"))
             .agg(F.collect_list("start").alias("starts"), F.collect_list("strings").alias("strings")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(raw: pd.Series, starts: pd.Series, strings: pd.Series) -> pd.DataFrame:
        done = pd.DataFrame([_cut(*x) for x in zip(raw, starts, strings)], columns=["n_bytes", "n_removed", "n_spans", "kept"])
        if whole_characters:
            done["kept"] = [k.decode("utf-8", "ignore").encode() if n else k for k, n in zip(done["kept"], done["n_removed"])]
        return done

    joined = texts.join(found, ["_doc", "_nth"], "left")
    return joined.withColumn("repeats", cut(raw, "starts", "strings")).drop("_doc", "_nth", "starts", "strings")


def _cut(raw: bytes, starts: np.ndarray | None, strings: np.ndarray | None) -> tuple[int, int, int, bytes]:
    if starts is None:
        return len(raw), 0, 0, raw
    steps = np.zeros(len(raw) + MATCH + 1, dtype=np.int64)
    np.add.at(steps, np.minimum(starts, len(raw)), 1)
    np.add.at(steps, np.minimum(starts + strings + MATCH - 1, len(raw)), -1)
    gone = np.cumsum(steps)[: len(raw)] > 0
    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    return len(raw), len(raw) - len(kept), int(np.count_nonzero(np.diff(np.append(0, gone.astype(np.int8))) == 1)), kept
