"""Fetching the daily load: ranking pages and movers first, then the daily series of the tickers listed.

Every try is stored with its body before anything is parsed, and the daily load
runs from what was stored.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.urls import endpoint_url
from marketflow.operators.listing import CODE_CELL_PATTERN, TOP_N, listing_tickers, top_n_per_page
from marketflow.plans.daily import DailyLanding, land_responses
from marketflow.session import run_folder
from marketflow.sources.fetch import TRY_SCHEMA, Transport, call_service, replay_calls
from marketflow.sources.recorded import load_table

BASE_URL = "https://api.example.com/query"
#: Stored responses in a file.  Their bodies compress so well that files cut by size would be parsed by a few tasks.
RESPONSES_PER_FILE = 500

#: Answers requests (REQUEST_SCHEMA) with one row for each try (TRY_SCHEMA).
Fetch = Callable[[DataFrame], DataFrame]


def holds_answer(endpoint: str, body: str | None) -> bool:
    """A ranking page without code cells is no answer; other endpoints are judged by their status."""
    return endpoint != "listing" or re.search(CODE_CELL_PATTERN, body or "") is not None


def from_web(transport: Transport, pause_seconds: float = 5.0, partitions: int | None = None) -> Fetch:
    """Requests go to the service; ``partitions`` caps how many run at once."""
    return lambda requests: call_service(requests, transport, holds_answer, pause_seconds=pause_seconds, partitions=partitions)


def from_recorded(pages: DataFrame, daily: DataFrame, movers: DataFrame) -> Fetch:
    """Recorded calls answer in the service's place."""
    none = F.lit(None).cast("string").alias("ticker")
    cells = F.coalesce(F.col("html").rlike(CODE_CELL_PATTERN), F.lit(False))
    recorded = (
        pages.select(F.lit("listing").alias("endpoint"), "market", "run_date", none, F.col("page_id").alias("request_id"),
                     F.col("fetched_at").alias("requested_at"), "status", cells.alias("usable"), F.col("html").alias("body"))
        .unionByName(daily.select(F.lit("daily").alias("endpoint"), "market", "run_date", "ticker", "request_id", "requested_at",
                                  "status", F.lit(True).alias("usable"), "body"))
        .unionByName(movers.select(F.lit("movers").alias("endpoint"), "market", "run_date", none, "request_id",
                                   F.col("fetched_at").alias("requested_at"), "status", F.lit(True).alias("usable"), "body")))
    return lambda requests: replay_calls(requests, recorded)


def fetch_daily(runs: DataFrame, fetch: Fetch, store: str, base_url: str = BASE_URL) -> DataFrame:
    """Fetch what the daily load of ``runs`` (market, run_date) needs; every try, read back from ``store``.

    Daily series are asked for once per distinct ticker among the first 50 code
    cells of a run's page, so a page that fails twice brings none.
    """
    spark = runs.sparkSession
    runs = runs.select("market", "run_date").distinct()

    def ask(requests: DataFrame, folder: str) -> DataFrame:
        answers = fetch(requests.withColumn("url", endpoint_url(base_url)))
        answers.write.option("maxRecordsPerFile", RESPONSES_PER_FILE).parquet(f"{store}/{folder}")
        return spark.read.schema(TRY_SCHEMA).parquet(f"{store}/{folder}")

    endpoints = F.explode(F.array(F.lit("listing"), F.lit("movers"))).alias("endpoint")
    first = ask(runs.select(endpoints, "market", "run_date", F.lit(None).cast("string").alias("ticker")), "pages")
    listed = top_n_per_page(listing_tickers(listing_pages(first.where("is_last"))), TOP_N)
    daily = listed.select(F.lit("daily").alias("endpoint"), "market", "run_date", "ticker").distinct()
    return first.unionByName(ask(daily, "series"))


def listing_pages(tries: DataFrame) -> DataFrame:
    """The stored ranking pages, as the parsers take them."""
    return tries.where("endpoint = 'listing'").select(
        F.col("request_id").alias("page_id"), "market", "run_date", F.col("requested_at").alias("fetched_at"), "url", "status",
        F.col("body").alias("html"))


def land_fetched(tries: DataFrame, dates: list, out: DailyLanding, on_failure: str = "report") -> None:
    """The daily load of the run ``dates``, from stored responses."""
    daily = tries.where("endpoint = 'daily'").select(
        "request_id", "market", "run_date", "ticker", "requested_at", "attempt", "status", "body")
    movers = tries.where("endpoint = 'movers'").select(
        "request_id", "market", "run_date", F.col("requested_at").alias("fetched_at"), "status", "body")
    land_responses(listing_pages(tries), daily, movers, dates, out, on_failure)


def daily_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily load over recorded calls, from fetching to landing; how each request ended."""
    root = run_folder(spark, "daily_fetch")
    pages, daily, movers = (load_table(spark, data_dir, t) for t in ("listing_pages", "daily_responses", "movers_responses"))
    tries = fetch_daily(pages, from_recorded(pages, daily, movers), f"{root}/responses")
    dates = sorted(r[0] for r in pages.select("run_date").distinct().collect())
    land_fetched(tries, dates, DailyLanding(f"{root}/landed"))
    return tries.where("is_last").select(
        "endpoint", "market", "run_date", "ticker", F.col("attempt").alias("attempts"), "status", "request_id")
