"""Recorded web responses: one unified table, failure policies and failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSES_COLUMNS = ["endpoint", "request_id", "market", "ticker", "requested_at", "status",
                     "body", "attempt"]


def unify(listing: DataFrame, daily: DataFrame, intraday: DataFrame, movers: DataFrame,
          news: DataFrame) -> DataFrame:
    """The five response tables as one (endpoint, request_id, market, ticker, requested_at, status, body, attempt)."""
    null_s = F.lit(None).cast("string")
    parts = [
        listing.select(F.lit("listing").alias("endpoint"), F.col("page_id").alias("request_id"),
                       "market", null_s.alias("ticker"), F.col("fetched_at").alias("requested_at"),
                       "status", F.col("html").alias("body"), F.lit(1).alias("attempt")),
        daily.select(F.lit("daily").alias("endpoint"), "request_id", "market", "ticker",
                     "requested_at", "status", "body", "attempt"),
        intraday.dropDuplicates(["request_id"]).select(
            F.lit("intraday").alias("endpoint"), "request_id", null_s.alias("market"), "ticker",
            F.col("polled_at").alias("requested_at"), "status", "body", F.lit(1).alias("attempt")),
        movers.select(F.lit("movers").alias("endpoint"), "request_id", "market",
                      null_s.alias("ticker"), F.col("fetched_at").alias("requested_at"), "status",
                      "body", F.lit(1).alias("attempt")),
        news.dropDuplicates(["request_id"]).select(
            F.lit("news").alias("endpoint"), "request_id", null_s.alias("market"), "ticker",
            F.col("fetched_at").alias("requested_at"), "status", "body", F.lit(1).alias("attempt")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("attempt", F.col("attempt").cast("int"))


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def failure_rates(unified: DataFrame) -> DataFrame:
    """Calls, failures and 429s per endpoint and UTC day of the call."""
    day = utc_date(F.col("requested_at"))
    return (unified.groupBy("endpoint", day.alias("day")).agg(
        F.count("*").alias("calls"),
        F.count_if(~F.col("status").eqNullSafe(200)).alias("failed"),
        F.count_if(F.col("status") == 429).alias("rate_limited"))
        .withColumn("failed_share", F.col("failed") / F.col("calls")))


def fetch_latency(calls: DataFrame) -> DataFrame:
    """Per endpoint and day: how far apart the calls of a run lie, and how many were repeated.

    ``calls`` has endpoint, request_id, ``run`` (what was fetched together),
    ``asked`` (what a call asked for) and requested_at.  A run belongs to the day of its first call.
    """
    once = calls.groupBy("endpoint", "request_id").agg(*(F.first(c).alias(c) for c in ("run", "asked", "requested_at")))
    asked = once.groupBy("endpoint", "run", "asked").agg(
        F.count("*").alias("calls"), F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
    runs = asked.groupBy("endpoint", "run").agg(
        F.sum("calls").alias("calls"), (F.sum("calls") - F.count("*")).alias("retried"), utc_date(F.min("first")).alias("day"),
        ((F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / 1e6).alias("span"))
    return (runs.groupBy("endpoint", "day").agg(
        F.count("*").alias("runs"), F.sum("calls").alias("calls"), F.avg("span").alias("mean_span_seconds"),
        F.max("span").alias("max_span_seconds"), F.sum("retried").alias("retried"))
        .withColumn("retried_share", F.col("retried") / F.col("calls")))


def skip_failed(responses: DataFrame, columns: list[str]) -> DataFrame:
    """Skip policy: keep successful responses only (a 200 note stays; parsing yields nothing)."""
    return responses.where(F.col("status") == 200).dropDuplicates(["request_id"]).select(*columns)


def fail_on_error(status: DataFrame, name_cols: list[str]) -> None:
    """Fail policy: raise naming every group whose final attempt failed."""
    bad = status.where("fails").select(*name_cols).distinct().collect()
    if bad:
        names = ", ".join("/".join(str(r[c]) for c in name_cols) for r in bad)
        raise RuntimeError(f"daily fetch failed for: {names}")
