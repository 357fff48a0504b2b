"""Live variants of the two streams, calling the market-data service instead of replaying.

Minute poll: a ``rate-micro-batch`` source gives one micro-batch per trigger;
each batch is one poll, which requests every watched ticker through the
executor-side fetcher, stores the raw responses, then lands them with the
same handler as the replayed stream (void rule, parsing, quarantine).

News: each micro-batch of watched messages asks for news once per distinct
ticker, stores the raw responses, and joins every message to its ticker's
fresh response (the lookup is at processing time, as the service is asked
when the message is handled).

Responses are written before they are parsed so that task retries or a
second action never repeat the calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.urls import request_url
from marketflow.operators.messages import decode_ticker, watched
from marketflow.operators.news import parse_news_sentiment
from marketflow.sources.fetch import Transport, fetch_responses
from marketflow.streaming.intraday import PollTable
from marketflow.streaming.news import NEWS_ROW_COLUMNS, watchlist_tickers


def _fetched(tickers: DataFrame, endpoint: str, base_url: str, transport: Transport, batch_id: int,
             store: str, partitions: int | None, pause: float) -> DataFrame:
    spark = tickers.sparkSession
    requests = tickers.select(
        F.xxhash64(F.lit(batch_id), F.lit(endpoint), "ticker").alias("request_id"),
        F.lit(endpoint).alias("endpoint"), "ticker",
        request_url(base_url, endpoint, F.col("ticker")).alias("url"))
    got = fetch_responses(requests, transport, pause_seconds=pause, partitions=partitions).withColumn(
        "fetched_at", F.current_timestamp())
    got.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
    return spark.read.parquet(f"{store}/batch_id={batch_id}")


def start_live_intraday_poll(spark, watchlist: DataFrame, transport: Transport, base_url: str,
                             path: str, checkpoint: str, period: str = "1 minute",
                             partitions: int | None = None, pause: float = 5.0, dedupe: bool = False,
                             trigger: dict | None = None):
    """Poll every watched ticker once per ``period`` and land the bars of complete polls."""
    tickers = watchlist_tickers(watchlist)
    table = PollTable(path, f"{path}_rejected", dedupe, hold=0)  # a batch is one whole poll

    def poll(ticks: DataFrame, batch_id: int) -> None:
        got = _fetched(tickers, "intraday", base_url, transport, batch_id, f"{path}_responses",
                       partitions, pause)
        table.land_batch(got.select("request_id", F.lit(batch_id + 1).cast("bigint").alias("poll_id"),
                                    F.col("fetched_at").alias("polled_at"), "ticker", "status", "body"), batch_id)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return (ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": period})).start())


def start_live_news_stream(messages: DataFrame, watchlist: DataFrame, transport: Transport,
                           base_url: str, path: str, checkpoint: str, partitions: int | None = None,
                           pause: float = 5.0, trigger: dict | None = None):
    """For each micro-batch, fetch news once per distinct watched ticker and land every mention."""
    tickers = watchlist_tickers(watchlist)
    kept = watched(decode_ticker(messages), tickers).select("topic", "partition", "offset", "ticker")

    def handle(batch: DataFrame, batch_id: int) -> None:
        asked = batch.select("ticker").distinct()
        got = _fetched(asked, "news", base_url, transport, batch_id, f"{path}_responses", partitions, pause)
        mentions = parse_news_sentiment(got.select("request_id", "ticker", "fetched_at", "status", "body"))
        per_ticker = got.select("request_id", F.col("ticker").alias("asked")).join(mentions, "request_id")
        rows = batch.join(per_ticker.withColumnRenamed("ticker", "mentioned"),
                          batch["ticker"] == per_ticker["asked"])
        (rows.select(F.col("mentioned").alias("ticker"), "timestamp", "sentiment")
         .select(*NEWS_ROW_COLUMNS).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))

    writer = kept.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
