"""Minute polls of one-minute bars: failure policy, poll health and final bar tables.

Each poll fetches the latest bars of every watched ticker; consecutive polls
repeat most bars and revise the still-forming newest one.  A poll with any
failed call is void.  The final version of a bar comes from the latest kept
poll that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.bars import BAR_CELLS, parse_intraday_bars

BAR_HEADER = "timestamp,open,high,low,close,volume"
SESSION_OPEN_MINUTE = 9 * 60 + 31
SESSION_MINUTES = 390


def unique_responses(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["request_id"])


def void_polls(responses: DataFrame) -> DataFrame:
    """poll_ids with a failed call: a status other than 200, or none because no answer came."""
    return responses.where(~F.col("status").eqNullSafe(200)).select("poll_id").distinct()


def without_void_polls(responses: DataFrame) -> DataFrame:
    """Rows of polls in which every call succeeded (a 200 note doesn't void)."""
    # one id for each minute of polling, so a year of them is a few megabytes
    return responses.join(F.broadcast(void_polls(responses)), "poll_id", "left_anti")


def kept_responses(responses: DataFrame) -> DataFrame:
    """Each response of the polls in which every call succeeded."""
    return unique_responses(without_void_polls(responses))


def poll_bars(responses: DataFrame, collapse: bool = True) -> DataFrame:
    """Bars of kept polls: poll_id, ticker, timestamp, open, high, low, close, volume.

    Without ``collapse``, bars of a copied response come twice.
    """
    return parse_intraday_bars(without_void_polls(responses), collapse).select("poll_id", "ticker", *BAR_CELLS)


def poll_health(responses: DataFrame) -> DataFrame:
    """Per poll: calls, failures, notes, void flag and time span."""
    header_first = F.col("body").rlike("^" + BAR_HEADER + "(\\r?\\n|$)")
    noted = (F.col("status") == 200) & (F.col("body").isNull() | ~header_first)
    # bodies are judged where they are read, so that only the flag is shuffled
    u = unique_responses(responses.select("request_id", "poll_id", "polled_at", "status", noted.alias("noted")))
    span = (F.unix_micros(F.max("polled_at")) - F.unix_micros(F.min("polled_at"))) / F.lit(1e6)
    return (u.groupBy("poll_id").agg(
        F.count("*").alias("responses"),
        F.count_if(~F.col("status").eqNullSafe(200)).alias("failed"),
        F.count_if("noted").alias("noted"),
        F.min("polled_at").alias("first_at"),
        F.max("polled_at").alias("last_at"),
        span.cast("double").alias("span_seconds"))
        .withColumn("void", F.col("failed") > 0)
        .withColumn("late", F.col("span_seconds") > 60)
        .select("poll_id", "responses", "failed", "noted", "void", "first_at", "last_at",
                "span_seconds", "late"))


def final_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, timestamp): the values of the greatest poll holding the bar."""
    vals = ["open", "high", "low", "close", "volume"]
    return (bars.groupBy("ticker", "timestamp")
            .agg(*[F.max_by(c, "poll_id").alias(c) for c in vals], F.max("poll_id").alias("poll_id")))


def first_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, timestamp): the values of the smallest poll holding the bar."""
    vals = ["open", "high", "low", "close", "volume"]
    return (bars.groupBy("ticker", "timestamp")
            .agg(*[F.min_by(c, "poll_id").alias(c) for c in vals], F.min("poll_id").alias("poll_id")))


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Bars delivered with more than one distinct (open, high, low, close, volume)."""
    tup = F.struct("open", "high", "low", "close", "volume")
    return (bars.groupBy("ticker", "timestamp").agg(
        F.count_distinct(tup).alias("versions"),
        F.min("poll_id").alias("first_poll"), F.max("poll_id").alias("last_poll"),
        F.min_by("volume", "poll_id").alias("first_volume"),
        F.max_by("volume", "poll_id").alias("last_volume"))
        .where(F.col("versions") > 1))


def daily_vwap(final: DataFrame) -> DataFrame:
    """Volume-weighted average price and volume per ticker and session day."""
    pv = F.sum(F.col("close").cast("double") * F.col("volume"))
    vol = F.sum("volume")
    return (final.groupBy("ticker", F.to_date("timestamp").alias("session_date"))
            .agg(F.count("*").alias("bars"), vol.alias("volume"),
                 F.when(vol != 0, pv / vol).alias("vwap")))


def resample(final: DataFrame, minutes: int = 5) -> DataFrame:
    """Bars of ``minutes`` minutes per ticker from one-minute bars.

    Buckets are tumbling event-time windows; on zone-less timestamps they
    start at multiples of ``minutes`` within each day.
    """
    b = final.withColumn("bucket", F.window("timestamp", f"{minutes} minutes").start)
    return b.groupBy("ticker", "bucket").agg(
        F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"), F.count("*").alias("bars"))


def latest_quotes(final: DataFrame) -> DataFrame:
    """Per ticker the bar with the greatest timestamp."""
    order = F.col("timestamp")
    return final.groupBy("ticker").agg(
        F.max("timestamp").alias("timestamp"), F.max_by("close", order).alias("close"),
        F.max_by("volume", order).alias("volume"), F.max_by("poll_id", order).alias("poll_id"))


def missing_minutes(final: DataFrame) -> DataFrame:
    """Session minutes 09:31..16:00 without a bar, per ticker and session date with bars."""
    days = final.select("ticker", F.to_date("timestamp").alias("d")).distinct()
    minutes = F.sequence(F.lit(0), F.lit(SESSION_MINUTES - 1))
    grid = (days.select("ticker", "d", F.explode(minutes).alias("k"))
            .select("ticker", F.timestamp_add(
                "MINUTE", F.col("k") + F.lit(SESSION_OPEN_MINUTE),
                F.col("d").cast("timestamp_ntz")).alias("timestamp")))
    return grid.join(final.select("ticker", "timestamp"), ["ticker", "timestamp"], "left_anti")


def session_gaps(missing: DataFrame) -> DataFrame:
    """Runs of consecutive missing session minutes per ticker and day.

    Gaps and islands: within a (ticker, day), minute number minus row number
    is constant along a run of consecutive minutes.  A ticker-day holds at most
    390 minutes, so each window partition is small.
    """
    day = F.to_date("timestamp")
    minute = F.hour("timestamp") * 60 + F.minute("timestamp")
    w = Window.partitionBy("ticker", "session_date").orderBy("timestamp")
    runs = (missing.withColumn("session_date", day)
            .withColumn("run", minute - F.row_number().over(w)))
    return (runs.groupBy("ticker", "session_date", "run").agg(
        F.min("timestamp").alias("gap_start"), F.max("timestamp").alias("gap_end"),
        F.count("*").alias("minutes"))
        .drop("run"))
