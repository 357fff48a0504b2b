"""Encoding texts with a SentencePiece vocabulary, and decoding them.

The encoding is the sequence of pieces with the greatest total log-probability.
A byte-pair vocabulary file orders its pieces by frequency but holds no
probabilities, so these follow Zipf's law: one over the piece's rank.  Ordinary
texts are encoded whole.  A giant text is cut into chunks that are encoded side
by side, with the same result.  A piece may cross a cut, so each cut has a few
boundary states: how far a crossing piece reaches into the next chunk.  For each
pair of states at its two ends a chunk has a best score.  These transfer
matrices combine associatively (addition along a path, maximum over paths).
The best path through them fixes each chunk's ends, and with its ends fixed
every chunk is encoded alone.
"""

from __future__ import annotations

import math
import os
import re
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import small_batches
from marketflow.session import stored

MODEL_FILE = "piece_bpe_32k.model"
#: Characters of a chunk; longer texts are cut.
CHUNK_CHARS = 32_768
#: Characters after a cut in which a word start is looked for, and characters that a chunk sees beyond its cuts.
WORD_SEARCH = 160
MARGIN = 256
#: Scores are multiples of this, so that their sums over a chunk are exact in single precision.
SCORE_STEP = 1 / 64

# Fields appended to a serialized model override earlier ones: use scores as
# log-probabilities (trainer_spec.model_type = unigram), and leave the leading
# space to this module (normalizer_spec.add_dummy_prefix = false).
_OVERRIDES = b"\x12\x02\x18\x01" + b"\x1a\x02\x18\x00"


def default_model() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _varint(data: bytes, at: int) -> tuple[int, int]:
    """The number that starts at ``at``, and where it ends."""
    value = shift = 0
    while data[at] & 0x80:
        value |= (data[at] & 0x7F) << shift
        at, shift = at + 1, shift + 7
    return value | data[at] << shift, at + 1


def _varint_bytes(value: int) -> bytes:
    return bytes([value]) if value < 0x80 else bytes([value & 0x7F | 0x80]) + _varint_bytes(value >> 7)


def with_scores(model: bytes, scores: dict[int, float]) -> bytes:
    """A serialized model whose pieces have the given scores; pieces without one keep theirs."""
    out, at, piece = [], 0, 0
    while at < len(model):
        start = at
        tag, at = _varint(model, at)
        if tag & 7 != 2:  # a model's own fields are all messages
            raise ValueError("not a SentencePiece model")
        size, at = _varint(model, at)
        body, at = model[at : at + size], at + size
        if tag >> 3 == 1:
            if piece in scores:
                body += b"\x15" + struct.pack("<f", scores[piece])  # field 2, a float
                out += [b"\x0a", _varint_bytes(len(body)), body]
            else:
                out.append(model[start:at])
            piece += 1
        else:
            out.append(model[start:at])
    return b"".join(out)


_WORD_START = re.compile(r"(?<=[^ ▁]) ")


class Vocabulary:
    """Pieces and scores of one model file."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model + _OVERRIDES)
        every = range(self.pieces.get_piece_size())
        ranked = [i for i in every if not (self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i))]
        ranked.sort(key=lambda i: -self.pieces.get_score(i))
        if ranked and self.pieces.get_score(ranked[0]) - self.pieces.get_score(ranked[-1]) >= len(ranked) - 1:
            # scores that fall by one from piece to piece are ranks
            total = sum(1 / n for n in range(1, len(ranked) + 1))
            zipf = {i: round(-math.log(n * total) / SCORE_STEP) * SCORE_STEP for n, i in enumerate(ranked, 1)}
            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=with_scores(model, zipf) + _OVERRIDES)
        self.plain = {self.pieces.id_to_piece(i).replace("▁", " "): i for i in every
                      if not (self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i))}
        self.longest = max(map(len, self.plain))
        self.words_apart = not any(" " in piece.lstrip(" ") for piece in self.plain)
        self.bytes = [b""] * len(every)
        for piece, i in self.plain.items():
            self.bytes[i] = piece.encode()
        scores = np.array([self.pieces.get_score(i) for i in every])
        # a character outside the vocabulary costs more than any piece; its bytes cost nothing more
        self.unknown = scores[list(self.plain.values())].min() - 10
        self.costs = scores
        for i in every:
            if self.pieces.is_byte(i):
                value = int(self.pieces.id_to_piece(i)[3:-1], 16)
                self.bytes[i] = bytes([value])
                self.costs[i] = 0 if 0x80 <= value < 0xC0 else self.unknown
        self.block = [self.pieces.piece_to_id(f"<0x{value:02X}>") for value in "▁".encode()]

    def encode(self, text: str) -> np.ndarray:
        parts = text.split("▁")  # stands for a space in the vocabulary, so the character itself becomes bytes
        ids = self.pieces.encode(parts[0])
        for part in parts[1:]:
            ids += self.block + self.pieces.encode(part)
        return np.array(ids, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def states(self, text: str, cut: int) -> list[int]:
        """How far pieces that cross ``cut`` reach beyond it; 0 for a piece that ends there.

        No piece crosses the start of a word, so if one follows soon, the left chunk reaches to it.
        """
        if cut <= 0 or cut >= len(text):
            return [0]
        word = _WORD_START.search(text, cut, cut + WORD_SEARCH) if self.words_apart else None
        if word:
            return [word.start() - cut]
        reach = range(1, min(self.longest, len(text) - cut) + 1)
        back = range(1, min(self.longest, cut) + 1)
        return [0] + [s for s in reach if any(text[cut - b : cut + s] in self.plain for b in back)]

    def transfer(self, text: str, start: int, end: int) -> list[tuple[int, int, float]]:
        """(state at start, state at end, best score) of the chunk between two cuts."""
        return [(a, b, float(self.costs[self.encode(text[start + a : end + b])].sum()))
                for a in self.states(text, start) for b in self.states(text, end) if start + a <= end + b]


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), "rb") as file:
        return Vocabulary(file.read())


def combine(left: dict[tuple[int, int], tuple[float, tuple]], right: dict) -> dict:
    """The max-plus product of two transfer matrices; each entry keeps the states that its best path passes."""
    joined: dict[tuple[int, int], tuple[float, tuple]] = {}
    for (a, b), (score, path) in left.items():
        for (c, d), (more, onward) in right.items():
            if b == c and ((a, d) not in joined or score + more > joined[a, d][0]):
                joined[a, d] = (score + more, (*path, b, *onward))
    return joined


def best_states(matrices: list[dict]) -> list[int]:
    """The boundary state at every cut of a text, both ends included, combining neighbours pairwise."""
    while len(matrices) > 1:
        paired = [combine(a, b) for a, b in zip(matrices[::2], matrices[1::2])]
        matrices = paired + matrices[len(paired) * 2 :]
    return [0, *matrices[0][0, 0][1], 0]


def encode(texts: DataFrame, model_path: str | None = None, text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``texts`` without its text, with ``tokens`` (piece ids) appended.

    Characters outside the vocabulary become byte pieces.  Null texts give null
    tokens and empty texts an empty list.  Cut texts get the same tokens as whole
    ones; only where no word starts near a cut, another encoding of equal score
    may be chosen.  Rows are encoded alone; repeated rows
    stay repeated and other columns pass through (a column ``tokens`` is replaced).
    """
    path = model_path or default_model()
    texts.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    @F.pandas_udf("array<int>")
    def whole(raw: pd.Series) -> pd.Series:
        v = _vocabulary(name)
        return pd.Series([None if t is None else v.encode(" " + t) if t else np.array([], dtype=np.int32) for t in raw])

    texts = small_batches(texts).drop(*({"tokens"} - {text_col}))
    long = F.coalesce(F.char_length(text_col) > chunk_chars, F.lit(False))
    short = texts.where(~long).withColumn("tokens", whole(text_col)).drop(text_col)
    giants = texts.where(long)
    rest = [c for c in texts.columns if c != text_col]
    return short.select(*rest, "tokens").unionByName(_encode_giants(giants, rest, name, text_col, chunk_chars))


def _encode_giants(giants: DataFrame, rest: list[str], name: str, text_col: str, chunk_chars: int) -> DataFrame:
    margin = MARGIN
    prefixed = giants.select(F.struct(*rest).alias("row") if rest else F.lit(None).cast("string").alias("row"),
                             F.concat(F.lit(" "), text_col).alias("text"))
    cuts = F.sequence(F.lit(0), F.char_length("text") - 1, F.lit(chunk_chars))
    chunks = (prefixed.withColumn("key", F.monotonically_increasing_id())
              .select("row", "key", F.char_length("text").alias("size"), F.explode(cuts).alias("start"), "text")
              .withColumn("before", F.least("start", F.lit(margin)))
              .withColumn("text", F.substring("text", F.col("start") - F.col("before") + 1, F.lit(chunk_chars + 2 * margin))))
    chunks = stored(chunks, "encode-chunks")

    def bounds(before: int, start: int, size: int) -> tuple[int, int]:
        return before, before + min(chunk_chars, size - start)

    @F.pandas_udf("array<struct<a:int,b:int,score:double>>")
    def transfer(text: pd.Series, before: pd.Series, start: pd.Series, size: pd.Series) -> pd.Series:
        v = _vocabulary(name)
        return pd.Series([[{"a": a, "b": b, "score": s} for a, b, s in v.transfer(t, *bounds(*x))]
                          for t, *x in zip(text, before, start, size)])

    @F.pandas_udf("array<int>")
    def states(matrices: pd.Series) -> pd.Series:
        return pd.Series([best_states([{(e["a"], e["b"]): (e["score"], ()) for e in m["matrix"]} for m in row])
                          for row in matrices])

    @F.pandas_udf("array<int>")
    def between(text: pd.Series, before: pd.Series, start: pd.Series, size: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        v = _vocabulary(name)
        ends = (bounds(*x) for x in zip(before, start, size))
        return pd.Series([v.encode(t[i + p : j + q]) for t, (i, j), p, q in zip(text, ends, a, b)])

    place = ("text", "before", "start", "size")
    paths = (chunks.select("key", "start", transfer(*place).alias("matrix")).groupBy("key")
             .agg(F.array_sort(F.collect_list(F.struct("start", "matrix"))).alias("matrices"))
             .select("key", states("matrices").alias("states")))
    index = (F.col("start") / chunk_chars).cast("int")
    fixed = (chunks.join(paths, "key")
             .select("key", "row", "start", between(*place, F.get("states", index), F.get("states", index + 1)).alias("part")))
    joined = fixed.groupBy("key").agg(F.first("row").alias("row"), F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts"))
    return joined.select(*(["row.*"] if rest else []), F.flatten("parts.part").alias("tokens"))


def decode(encoded: DataFrame, model_path: str | None = None, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with ``text`` restored from its tokens; null tokens give a null text."""
    path = model_path or default_model()
    encoded.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    @F.pandas_udf("string")
    def restored(tokens: pd.Series) -> pd.Series:
        v = _vocabulary(name)
        return pd.Series([None if t is None else v.decode(t)[1:] for t in tokens], dtype=object)

    return small_batches(encoded).withColumn("text", restored(tokens_col))
