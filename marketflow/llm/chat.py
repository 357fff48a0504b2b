"""Logged conversations, collapsed to the longest and rendered as training text.

Chat logs often store a snapshot after every turn, so one conversation appears
many times, each a prefix of the next.  Every turn gets a hash of all turns up
to it.  A conversation whose last hash also occurs inside a longer one is a
prefix of it and is dropped; of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.session import stored


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row (conv_id, position, prefix, last) per turn; ``prefix`` identifies the turns up to it.

    The running hash combines one hash per (position, role, text) by exclusive
    or, twice with different seeds, which makes 128 bits.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    digest = F.xxhash64(F.coalesce(F.col("text"), F.lit("")), F.col("text").isNull())
    placed = turns.select("conv_id", "turn", "role", digest.alias("digest"),
                          F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("check"))
    placed = placed.withColumn("position", F.row_number().over(order))
    role = F.coalesce(F.col("role"), F.lit(""))
    # positions are unique, so that equal turns enter the running hash one by one
    order = Window.partitionBy("conv_id").orderBy("position")
    return (placed
            .withColumn("a", F.bit_xor(F.xxhash64("position", role, "digest", "check")).over(order))
            .withColumn("b", F.bit_xor(F.xxhash64("check", "digest", role, "position")).over(order))
            .withColumn("last", F.lead("position").over(order).isNull())
            .select("conv_id", "position", F.struct("position", "a", "b").alias("prefix"), "last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids (conv_id, n_turns) of the conversations that are no prefix of a longer one.

    Turns are taken in the order of turn, role and text; repeated rows are
    repeated turns.  Turns without a conversation id are ignored.
    """
    prefixes = stored(_prefixes(turns.where("conv_id IS NOT NULL")), "chat-prefixes")
    inner = prefixes.where("NOT last").select("prefix").distinct()
    ends = prefixes.where("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    return (ends.join(inner, "prefix", "left_anti")
            .select("conv_id", F.col("prefix.position").cast("long").alias("n_turns")))


def render_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of each maximal conversation.

    The text has a block ``<|role|>``, newline, turn text, newline for each turn.
    Null roles render as ``unknown`` and null texts as empty.  Extra columns of
    ``turns`` are ignored; an empty table gives an empty result.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns)
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.xxhash64(text, F.col("text").isNull())
    block = F.concat(F.lit("<|"), F.coalesce(F.col("role"), F.lit("unknown")), F.lit("|>\n"), text, F.lit("\n"))
    blocks = F.array_sort(F.collect_list(F.struct("turn", "role", digest.alias("digest"), block.alias("block"))))
    joined = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(blocks.alias("blocks"))
    return joined.select("conv_id", "n_turns", F.array_join(F.col("blocks.block"), "").alias("text"))
