"""Live streams with a fake transport (responses are made up for the test)."""

import json

from marketflow.sources.fetch import fetch_responses
from marketflow.streaming.intraday import read_poll_bars
from marketflow.streaming.live import start_live_intraday_poll


class FlakyTransport:
    """Fails the first call for each URL with a connection error, then answers."""

    def __init__(self):
        self.seen = set()

    def __call__(self, url):
        if url not in self.seen and "FAIL1" in url:
            self.seen.add(url)
            raise ConnectionError("reset by peer")
        if "BAD" in url:
            return 503, None
        ticker = url.split("symbol=")[-1].split("&")[0] if "symbol=" in url else url.split("tickers=")[-1]
        if "NEWS_SENTIMENT" in url:
            feed = [{"time_published": "20260312T093000", "url": f"u/{ticker}",
                     "ticker_sentiment": [{"ticker": ticker, "ticker_sentiment_label": "Neutral"},
                                          {"ticker": "ZZZ", "ticker_sentiment_label": "Bullish"}]}]
            return 200, json.dumps({"feed": feed})
        return 200, "timestamp,open,high,low,close,volume\r\n2026-03-12 09:31:00,1,2,0.5,1.5,10\r\n"


def test_fetch_retries_transport_errors(spark):
    reqs = spark.createDataFrame([(1, "daily", "FAIL1", "https://h/q?symbol=FAIL1"),
                                  (2, "daily", "BAD", "https://h/q?symbol=BAD"),
                                  (3, "daily", "OK", "https://h/q?symbol=OK")],
                                 "request_id bigint, endpoint string, ticker string, url string")
    got = {r.ticker: (r.status, r.attempts, r.error) for r in
           fetch_responses(reqs, FlakyTransport(), max_attempts=2, pause_seconds=0, partitions=1).collect()}
    assert got["FAIL1"][:2] == (200, 2)
    assert got["BAD"][:2] == (503, 2)
    assert got["OK"] == (200, 1, None)


def test_live_poll_lands_complete_polls(spark, scratch):
    wl = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    q = start_live_intraday_poll(spark, wl, FlakyTransport(), "https://h/q", scratch + "/bars",
                                 scratch + "/cp", pause=0, trigger={"processingTime": "0 seconds"})
    while len(q.recentProgress) < 2 and q.isActive:
        q.awaitTermination(0.5)
    q.stop()
    bars = read_poll_bars(spark, scratch + "/bars")
    assert bars.count() >= 4
    assert {r.ticker for r in bars.collect()} == {"AAA", "BBB"}
    assert bars.groupBy("poll_id").count().where("count != 2").count() == 0


def test_live_poll_voids_failed_poll(spark, scratch):
    wl = spark.createDataFrame([("AAA",), ("BAD",)], "ticker string")
    q = start_live_intraday_poll(spark, wl, FlakyTransport(), "https://h/q", scratch + "/bars",
                                 scratch + "/cp", pause=0, trigger={"processingTime": "0 seconds"})
    while len(q.recentProgress) < 1 and q.isActive:
        q.awaitTermination(0.5)
    q.stop()
    assert read_poll_bars(spark, scratch + "/bars").count() == 0
