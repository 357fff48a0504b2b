"""Named batch queries over a data folder of recorded tables.

Every function takes ``(spark, data_dir)``: it reads the tables it needs from
``data_dir`` and returns a lazy DataFrame, so callers decide when to act and
Catalyst prunes columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import bars as B
from marketflow.operators import graph as G
from marketflow.operators import index as X
from marketflow.operators import intraday as I
from marketflow.operators import listing as L
from marketflow.operators import messages as M
from marketflow.operators import movers as V
from marketflow.operators import news as N
from marketflow.operators import responses as R
from marketflow.session import run_folder
from marketflow.sinks.versions import VersionedTable
from marketflow.sources.recorded import load_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


# --- messages and watchlists -------------------------------------------------

def decode_message_ticker(spark, data_dir):
    """The requested ticker of every message: a JSON object's ticker string, else the text."""
    return M.decoded_tickers(_t(spark, data_dir, "ticker_messages"))


def message_ticker_hourly_counts(spark, data_dir):
    """Requests per ticker and UTC hour."""
    return M.hourly_counts(decode_message_ticker(spark, data_dir))


def late_message_report(spark, data_dir):
    """Messages more than ten minutes behind their partition's latest time so far."""
    return M.late_messages(_t(spark, data_dir, "ticker_messages"))


def client_request_sessions(spark, data_dir):
    """Request bursts per client, ending after thirty quiet minutes."""
    return M.client_sessions(_t(spark, data_dir, "ticker_messages"))


def approx_top_requested_tickers(spark, data_dir):
    """The most requested tickers with their counts."""
    return M.approx_top_tickers(decode_message_ticker(spark, data_dir))


# --- news --------------------------------------------------------------------

def parse_news_sentiment(spark, data_dir):
    """Mentions of successful news responses; the first bad element ends a response."""
    return N.parse_news_sentiment(_t(spark, data_dir, "news_responses"), N.STRICT)


def parse_news_sentiment_lenient(spark, data_dir):
    """Mentions of successful news responses; bad elements are skipped alone."""
    return N.parse_news_sentiment(_t(spark, data_dir, "news_responses"), N.LENIENT)


def published_date_parse(spark, data_dir):
    """Publication time text and date of every feed article."""
    return N.published_dates(_t(spark, data_dir, "news_responses"))


def skip_failed_responses(spark, data_dir):
    """Successful news responses only."""
    return R.skip_failed(_t(spark, data_dir, "news_responses"),
                         ["request_id", "ticker", "fetched_at", "body"])


def news_sentiment_deduped(spark, data_dir):
    """One sentiment row per article url and mentioned ticker."""
    return N.sentiment_deduped(_t(spark, data_dir, "news_responses"))


def news_sentiment_daily_counts(spark, data_dir):
    """Distinct articles per ticker, publication date and label."""
    return N.sentiment_daily_counts(news_sentiment_deduped(spark, data_dir))


def news_sentiment_score_daily(spark, data_dir):
    """Relevance-weighted mean sentiment score per ticker and publication date."""
    return N.sentiment_score_daily(_t(spark, data_dir, "news_responses"))


def news_ticker_daily_mentions(spark, data_dir):
    """Distinct articles and mean relevance per mentioned ticker and publication date."""
    return N.ticker_daily_mentions(N.scored_mentions(_t(spark, data_dir, "news_responses"))).select(
        "ticker", "timestamp", "articles", "mean_relevance")


def news_articles_distinct(spark, data_dir):
    """Distinct articles with first sighting and number of responses holding them."""
    return N.distinct_articles(_t(spark, data_dir, "news_responses"))


def news_source_daily_counts(spark, data_dir):
    """Articles per source and publication date."""
    return N.source_daily_counts(news_articles_distinct(spark, data_dir))


def ticker_comention_pairs(spark, data_dir):
    """Ticker pairs named by the same article, with article counts."""
    return N.comention_pairs(news_sentiment_deduped(spark, data_dir))


def comention_components(spark, data_dir):
    """Connected clusters of the co-mention graph."""
    pairs = ticker_comention_pairs(spark, data_dir)
    return G.connected_components(pairs, "ticker_a", "ticker_b", node="ticker")


def approx_distinct_mentioned_tickers(spark, data_dir):
    """Estimated distinct mentioned tickers per publication date (HyperLogLog++)."""
    rows = parse_news_sentiment(spark, data_dir)
    return (rows.where(F.col("timestamp").isNotNull()).groupBy("timestamp")
            .agg(F.approx_count_distinct("ticker", 0.01).cast("double").alias("tickers_est")))


# --- listing pages -----------------------------------------------------------

def parse_listing_tickers(spark, data_dir):
    """Every read ticker code cell of every ranking page, in page order."""
    return L.listing_tickers(_t(spark, data_dir, "listing_pages"))


def top_n_tickers_per_page(spark, data_dir, n: int = L.TOP_N):
    """The first n cells of each page by position."""
    return L.top_n_per_page(parse_listing_tickers(spark, data_dir), n).select(
        "page_id", "position", "ticker")


def ticker_list_job(spark, data_dir):
    """Per market and run date, the first 50 tickers of the chosen ranking page."""
    return L.daily_lists(_t(spark, data_dir, "listing_pages"))


def ticker_rank_history(spark, data_dir):
    """Rank per market and run date with the previous run date's rank."""
    return L.rank_history(_t(spark, data_dir, "listing_pages"))


def watchlist_churn(spark, data_dir):
    """Tickers entering or leaving each market's top list between run dates."""
    return L.list_churn(ticker_list_job(spark, data_dir))


# --- daily bars --------------------------------------------------------------

def parse_daily_bars(spark, data_dir):
    """Typed daily bars of every successful daily response."""
    return B.parse_daily_bars(_t(spark, data_dir, "daily_responses"))


def rejected_csv_lines(spark, data_dir):
    """Body lines of daily and minute series that don't fit the bar schema."""
    daily = B.rejected_lines(_t(spark, data_dir, "daily_responses"), B.DAILY)
    intraday = B.rejected_lines(_t(spark, data_dir, "intraday_responses"), B.INTRADAY)
    return daily.unionByName(intraday)


def daily_bars_job(spark, data_dir):
    """Daily bars of every ticker on each market's daily list."""
    lists = ticker_list_job(spark, data_dir)
    return B.listed_daily_bars(lists, _t(spark, data_dir, "daily_responses"))


def daily_bars_merge(spark, data_dir):
    """All runs' daily bars upserted into one history keyed by ticker and date."""
    bars = B.parse_daily_bars(_t(spark, data_dir, "daily_responses"), extra=("requested_at",))
    return B.merge_history(bars).select(
        "ticker", "timestamp", "open", "high", "low", "close", "volume", "run_date", "request_id")


def daily_returns(spark, data_dir):
    """Close-to-close returns per ticker from the merged history."""
    return B.daily_returns(daily_bars_merge(spark, data_dir))


def daily_moving_average(spark, data_dir):
    """Twenty-bar simple moving average of the close per ticker."""
    return B.moving_average(daily_bars_merge(spark, data_dir), 20)


def market_index_daily(spark, data_dir):
    """Equal-weight index of each market's top list, day by day."""
    index = X.market_index(ticker_list_job(spark, data_dir), daily_returns(spark, data_dir))
    return index.select("market", "timestamp", "list_date", "members", "priced", "ret", "level")


def market_return_correlations(spark, data_dir):
    """Correlation of daily returns for every two tickers on a market's latest list."""
    return X.return_correlations(ticker_list_job(spark, data_dir), daily_returns(spark, data_dir))


def dashboard_rows(spark, data_dir):
    """Price, news sentiment and request demand of every listed ticker, day by day."""
    listed = ticker_list_job(spark, data_dir).select("ticker").distinct()
    history = daily_bars_merge(spark, data_dir).select("ticker", F.col("timestamp").alias("day"), "close", "volume")
    returns = daily_returns(spark, data_dir).select("ticker", F.col("timestamp").alias("day"), "ret")
    news = news_sentiment_score_daily(spark, data_dir).select(
        "ticker", F.col("timestamp").alias("day"), F.col("score").alias("sentiment"), "mentions")
    asked = (decode_message_ticker(spark, data_dir).groupBy("ticker", R.utc_date(F.col("timestamp")).alias("day"))
             .agg(F.count("*").alias("requests")))
    rows = history
    for part in (returns, news, asked):
        rows = rows.unionByName(part, allowMissingColumns=True)
    values = ["close", "volume", "ret", "sentiment", "mentions", "requests"]  # each comes from one part only
    merged = rows.join(listed, "ticker", "left_semi").groupBy("ticker", "day").agg(*(F.max(c).alias(c) for c in values))
    return merged.fillna(0, ["mentions", "requests"])


def dashboard_refresh_job(spark, data_dir, root: str | None = None):
    """Replace the dashboard table; readers see the old one until the new one is complete."""
    table = VersionedTable(spark, root or run_folder(spark, "dashboard"))
    table.replace(dashboard_rows(spark, data_dir))
    return table.current()


def approx_return_quantiles(spark, data_dir):
    """Approximate 5th, 50th and 95th percentile of daily returns per date."""
    return B.return_quantiles(daily_returns(spark, data_dir))


def daily_bar_validation(spark, data_dir):
    """Parsed daily bars with impossible values and the reason."""
    return B.validate_bars(parse_daily_bars(spark, data_dir))


def error_status_check(spark, data_dir):
    """Per market and run date: tickers asked, retried and failed on the final attempt."""
    return B.run_status(_t(spark, data_dir, "daily_responses")).select(
        "market", "run_date", "tickers", "retried", "failed", "fails")


def append_union(spark, data_dir, run_date: str | None = None):
    """Bars of run date D appended, by column name, to the bars of earlier run dates."""
    bars = parse_daily_bars(spark, data_dir)
    if run_date is None:
        run_date = bars.agg(F.max("run_date")).first()[0]
    d = F.lit(run_date).cast("date")
    existing = bars.where(F.col("run_date") < d)
    new = bars.where(F.col("run_date") == d)
    new = new.select(*reversed(new.columns))
    return existing.unionByName(new)


# --- movers ------------------------------------------------------------------

def parse_market_movers(spark, data_dir):
    """Typed mover rows of every complete successful document."""
    return V.parse_movers(_t(spark, data_dir, "movers_responses"))


def mover_percent_values(spark, data_dir):
    """Each mover's percentage text and value without the last character."""
    return V.percent_values(_t(spark, data_dir, "movers_responses"))


def movers_job(spark, data_dir):
    """Per market and run date, the chosen document's gainers, losers and most active."""
    return V.daily_movers(_t(spark, data_dir, "movers_responses"))


def movers_recomputed(spark, data_dir):
    """Gainers, losers and most active recomputed from listed tickers' latest bars."""
    return V.recomputed_movers(daily_bars_job(spark, data_dir))


def movers_unknown_tickers(spark, data_dir):
    """Mover items whose ticker no ranking page of that date lists."""
    return V.unknown_tickers(movers_job(spark, data_dir), parse_listing_tickers(spark, data_dir))


# --- minute polls ------------------------------------------------------------

def void_failed_polls(spark, data_dir):
    """Responses of polls in which every call succeeded."""
    return I.kept_responses(_t(spark, data_dir, "intraday_responses")).select(
        "request_id", "poll_id", "ticker", "body")


def poll_health_report(spark, data_dir):
    """Per poll: calls, failures, notes, void flag and time span."""
    return I.poll_health(_t(spark, data_dir, "intraday_responses"))


def parse_intraday_bars(spark, data_dir):
    """Typed one-minute bars of every successful minute-series response."""
    return B.parse_intraday_bars(_t(spark, data_dir, "intraday_responses"))


def intraday_poll_bars(spark, data_dir):
    """Bars of every kept poll (the intraday stream's landed rows, computed at once)."""
    return I.poll_bars(_t(spark, data_dir, "intraday_responses"))


def _bars_with_copies(spark, data_dir):
    """Bars of kept polls for aggregates that a copied response doesn't change."""
    return I.poll_bars(_t(spark, data_dir, "intraday_responses"), collapse=False)


def intraday_bars_deduped(spark, data_dir):
    """Final version of each one-minute bar, from the latest kept poll holding it."""
    return I.final_bars(_bars_with_copies(spark, data_dir)).select(
        "ticker", "timestamp", "open", "high", "low", "close", "volume", "poll_id")


def intraday_first_bars(spark, data_dir):
    """First delivered version of each one-minute bar (the dedupe stream's landed rows)."""
    return I.first_bars(_bars_with_copies(spark, data_dir)).select(
        "ticker", "timestamp", "open", "high", "low", "close", "volume", "poll_id")


def intraday_bar_revisions(spark, data_dir):
    """Bars whose values changed between kept polls."""
    return I.bar_revisions(_bars_with_copies(spark, data_dir)).select(
        "ticker", "timestamp", "versions", "first_poll", "last_poll", "first_volume", "last_volume")


def intraday_vwap_daily(spark, data_dir):
    """VWAP and volume per ticker and session day."""
    return I.daily_vwap(intraday_bars_deduped(spark, data_dir))


def intraday_resample_5min(spark, data_dir):
    """Five-minute bars per ticker from the final one-minute bars."""
    return I.resample(intraday_bars_deduped(spark, data_dir), 5)


def intraday_missing_minutes(spark, data_dir):
    """Session minutes with no delivered bar, per polled ticker and day."""
    return I.missing_minutes(intraday_bars_deduped(spark, data_dir))


def intraday_session_gaps(spark, data_dir):
    """Runs of consecutive session minutes without a delivered bar, per ticker and day."""
    return I.session_gaps(intraday_missing_minutes(spark, data_dir)).select(
        "ticker", "session_date", "gap_start", "gap_end", "minutes")


def latest_quote_per_ticker(spark, data_dir):
    """The most recent one-minute bar of each ticker."""
    return I.latest_quotes(intraday_bars_deduped(spark, data_dir)).select(
        "ticker", "timestamp", "close", "volume", "poll_id")


# --- responses ---------------------------------------------------------------

def unify_responses(spark, data_dir):
    """The five response tables gathered into one."""
    return R.unify(*[_t(spark, data_dir, n) for n in (
        "listing_pages", "daily_responses", "intraday_responses", "movers_responses",
        "news_responses")]).select(*R.RESPONSES_COLUMNS)


def fetch_failure_rates(spark, data_dir):
    """Calls and failures per endpoint and UTC day."""
    return R.failure_rates(unify_responses(spark, data_dir)).select(
        "endpoint", "day", "calls", "failed", "rate_limited", "failed_share")


def fetch_latency_report(spark, data_dir):
    """Per endpoint and day: the time between first and last call of a run or poll, and the share of repeated calls."""
    def calls(endpoint, table, number, time, run, asked):
        return _t(spark, data_dir, table).select(
            F.lit(endpoint).alias("endpoint"), F.col(number).alias("request_id"), F.struct(*run).cast("string").alias("run"),
            asked.alias("asked"), F.col(time).alias("requested_at"))

    run, anything = ("market", "run_date"), F.lit("")
    every = calls("listing", "listing_pages", "page_id", "fetched_at", run, anything)
    for part in (calls("daily", "daily_responses", "request_id", "requested_at", run, F.col("ticker")),
                 calls("movers", "movers_responses", "request_id", "fetched_at", run, anything),
                 calls("intraday", "intraday_responses", "request_id", "polled_at", ("poll_id",), F.col("ticker"))):
        every = every.unionByName(part)
    return R.fetch_latency(every)


def request_urls(spark, data_dir, base: str = "https://api.example.com/query"):
    """Request address per endpoint and distinct daily-response ticker."""
    from marketflow.functions.urls import request_url

    tickers = _t(spark, data_dir, "daily_responses").select("ticker").distinct()
    parts = [tickers.select(F.lit(e).alias("endpoint"), "ticker",
                            request_url(base, e, F.col("ticker")).alias("url"))
             for e in ("daily", "intraday", "news")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fetch_responses(spark, data_dir, base: str = "https://api.example.com/query"):
    """One request for everything that was ever asked of the five endpoints, answered from the recorded calls."""
    from marketflow.functions.urls import endpoint_url
    from marketflow.sources.fetch import REQUEST_KEYS, replay_calls

    recorded = unify_responses(spark, data_dir).select(
        "*", F.lit(None).cast("date").alias("run_date"), F.lit(True).alias("usable"))
    requests = recorded.select(*REQUEST_KEYS).distinct().withColumn("url", endpoint_url(base))
    return replay_calls(requests, recorded).where("is_last").select(
        "request_id", "endpoint", "market", "ticker", "url", "status", "body", "error", F.col("attempt").alias("attempts"))
