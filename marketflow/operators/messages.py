"""The ticker-request message stream: decoding, watchlist filtering and demand analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions import computed_once
from marketflow.functions.json_fields import parse_json_object, string_member
from marketflow.functions.text import WHITE, strip_edges, utf8_text

MESSAGE_KEY = ["topic", "partition", "offset"]


def decode_ticker(messages: DataFrame) -> DataFrame:
    """Add ``ticker``: the ``ticker`` string of a JSON-object value, else the whole text.

    The value is read as UTF-8 (invalid bytes become U+FFFD).  Text that isn't a
    JSON object with a string ``ticker`` member is kept unchanged: no trimming or
    case change.  A null value gives a null ticker.
    """
    text = utf8_text(F.col("value"))
    member = string_member(parse_json_object(text), "$.ticker")
    base = messages.drop("ticker") if "ticker" in messages.columns else messages
    return computed_once(base, ticker=F.coalesce(member, text))


def decoded_tickers(messages: DataFrame) -> DataFrame:
    return decode_ticker(messages).select("topic", "partition", "offset", "timestamp", "ticker")


def watched(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Messages whose ticker equals a watchlist ticker exactly (left semi join).

    Repeated watchlist entries don't multiply messages; null tickers never
    match.  Spark broadcasts the distinct watchlist if its bytes allow.
    """
    tickers = watchlist.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return messages.join(tickers, "ticker", "left_semi")


def utc_hour(ts):
    """An instant truncated to its UTC hour, whatever the session time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour)) * F.lit(hour))


def hourly_counts(decoded: DataFrame) -> DataFrame:
    """Messages per (ticker, UTC hour); partial aggregation absorbs hot tickers."""
    return (decoded.where(F.col("ticker").isNotNull())
            .groupBy("ticker", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count("*").alias("messages")))


def minute_counts(decoded: DataFrame) -> DataFrame:
    """Messages per (ticker, one-minute event-time window)."""
    return (decoded.groupBy("ticker", F.window("timestamp", "1 minute").start.alias("window_start"))
            .agg(F.count("*").alias("messages")))


def late_messages(messages: DataFrame, lateness_seconds: int = 600,
                  block_offsets: int = 100_000) -> DataFrame:
    """Messages more than ``lateness_seconds`` behind the latest time their partition had shown.

    ``max_before`` is the greatest timestamp among earlier offsets of the same
    (topic, partition).  Offsets are cut into blocks so no task holds a whole
    partition: the latest time of all earlier blocks comes from a running max
    over one small row per block, and the rest from a running max inside the block.
    """
    m = messages.select("topic", "partition", "offset", "timestamp").withColumn(
        "block", F.floor(F.col("offset") / F.lit(block_offsets)))
    per_block = m.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    before_block = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_block.withColumn("carry", F.max("block_max").over(before_block)).drop("block_max")
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    with_max = (m.withColumn("inside", F.max("timestamp").over(in_block))
                .join(carry, ["topic", "partition", "block"])
                .withColumn("max_before", F.greatest("inside", "carry")))
    lag = (F.unix_micros("max_before") - F.unix_micros("timestamp")) / F.lit(1e6)
    return (with_max.where(F.col("max_before").isNotNull()
                           & (F.col("timestamp") < F.col("max_before") - F.expr(f"INTERVAL {lateness_seconds} SECONDS")))
            .select("topic", "partition", "offset", "timestamp", "max_before",
                    lag.cast("double").alias("lag_seconds")))


def client_sessions(messages: DataFrame, gap_seconds: int = 1800,
                    block_seconds: int = 3600) -> DataFrame:
    """Bursts of requests per client key; a session ends after ``gap_seconds`` of silence.

    A busy client could hold a large share of all messages, so its messages are
    never sorted in one task.  Sessions are first found inside (client, hour
    block) and summarised there (first, last, count, and the distinct
    tickers); the summaries, a few rows per client and hour, are stitched in
    time order wherever the silence between them is at most the gap, and only
    summaries are joined back, never the messages.
    """
    gap_us = gap_seconds * 1_000_000
    d = (decode_ticker(messages).where(F.col("key").isNotNull())
         .withColumn("client", utf8_text(F.col("key")))
         .withColumn("block", F.floor(F.unix_micros("timestamp") / F.lit(block_seconds * 1_000_000)))
         .select("client", "block", "timestamp", "partition", "offset", "ticker"))
    in_block = Window.partitionBy("client", "block").orderBy("timestamp", "partition", "offset")
    step = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(in_block))
    local = (d.withColumn("new", F.when(step.isNull() | (step > gap_us), 1).otherwise(0))
             .withColumn("local", F.sum("new").over(
                 in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    keys = ["client", "block", "local"]
    summary = local.groupBy(*keys).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count("*").alias("n"))
    tickers = local.where(F.col("ticker").isNotNull()).select(*keys, "ticker").distinct()
    in_client = Window.partitionBy("client").orderBy("start", "block", "local")
    silence = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_client))
    stitched = (summary.withColumn("new", F.when(silence.isNull() | (silence > gap_us), 1).otherwise(0))
                .withColumn("session", F.sum("new").over(
                    in_client.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    sessions = stitched.groupBy("client", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n").alias("messages"))
    distinct_tickers = (tickers.join(stitched.select(*keys, "session"), keys)
                        .select("client", "session", "ticker").distinct()
                        .groupBy("client", "session").agg(F.count("*").alias("tickers")))
    return (sessions.join(distinct_tickers, ["client", "session"], "left")
            .select("client", "session_start", "session_end", F.col("messages").cast("bigint"),
                    F.coalesce("tickers", F.lit(0)).cast("bigint").alias("tickers")))


def approx_top_tickers(decoded: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """The most requested tickers with their counts.

    Counting is a partial (map-side) aggregation, so a hot ticker costs one row
    per task before the shuffle, and the top k is taken per partition before
    the final merge.  Tickers below ``min_share`` of all messages are left out.
    Counts are exact, which meets any error bound.
    """
    from marketflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(decoded.sparkSession)
    # one pass over the messages: per-ticker counts are stored, the total is summed from them
    counts = (decoded.where(F.col("ticker").isNotNull())
              .groupBy("ticker").agg(F.count("*").alias("n")).checkpoint())
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("n") >= F.lit(total * min_share))
            .orderBy(F.desc("n"), "ticker").limit(k)
            .select("ticker", F.col("n").cast("double").alias("messages_est")))


def faulty_messages(messages: DataFrame) -> DataFrame:
    """Messages that name no usable ticker, with the first reason that applies and their bytes as received.

    ``null``: no value; ``not_text``: bytes that are not UTF-8; ``no_ticker``: an
    opening brace, but no JSON object with a string ``ticker``; ``blank``: a ticker
    of white space only.
    """
    text = F.col("value").cast("string")
    opens = text.rlike(rf"(?U)^{WHITE}*\{{")
    member = string_member(parse_json_object(text), "$.ticker")
    reason = (F.when(F.col("value").isNull(), "null").when(~F.is_valid_utf8(text), "not_text")
              .when(opens & member.isNull(), "no_ticker").when(strip_edges(F.coalesce(member, text)) == "", "blank"))
    judged = computed_once(messages, reason=reason)
    return judged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "timestamp", "reason", "value")
