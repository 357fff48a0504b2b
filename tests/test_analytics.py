"""Analytic queries against row-by-row Python versions on the small tables."""

from collections import Counter

import pytest

from marketflow.plans import queries as Q
from tests import bruteforce as BF


def spark_bag(df, cols, rnd=None):
    def val(v):
        return round(v, rnd) if rnd is not None and isinstance(v, float) else v
    return Counter(tuple(val(r[c]) for c in cols) for r in df.select(*cols).collect())


def bf_bag(recs, cols, rnd=None):
    def val(v):
        return round(v, rnd) if rnd is not None and isinstance(v, float) else v
    return Counter(tuple(val(r[c]) for c in cols) for r in recs)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_daily_bars_merge(spark, tables):
    cols = ["ticker", "timestamp", "open", "high", "low", "close", "volume", "run_date", "request_id"]
    assert spark_bag(Q.daily_bars_merge(spark, tables), cols) == bf_bag(BF.merged_history(tables), cols)


def test_daily_returns_and_sma(spark, tables):
    cols = ["ticker", "timestamp", "close", "prev_close", "ret"]
    assert spark_bag(Q.daily_returns(spark, tables), cols, 9) == bf_bag(BF.returns(tables), cols, 9)
    cols = ["ticker", "timestamp", "sma20"]
    assert spark_bag(Q.daily_moving_average(spark, tables), cols, 6) == bf_bag(BF.sma20(tables), cols, 6)


def test_late_messages(spark, tables):
    cols = ["topic", "partition", "offset", "timestamp", "max_before", "lag_seconds"]
    assert spark_bag(Q.late_message_report(spark, tables), cols, 3) == bf_bag(BF.late_messages(tables), cols, 3)


def test_late_messages_small_blocks(spark, sf001):
    from marketflow.operators.messages import late_messages
    from marketflow.sources.recorded import load_table

    cols = ["topic", "partition", "offset", "timestamp", "max_before"]
    got = late_messages(load_table(spark, sf001, "ticker_messages"), block_offsets=37)
    assert spark_bag(got, cols) == bf_bag(BF.late_messages(sf001), cols)


def test_client_sessions(spark, tables):
    cols = ["client", "session_start", "session_end", "messages", "tickers"]
    assert spark_bag(Q.client_request_sessions(spark, tables), cols) == bf_bag(BF.sessions(tables), cols)


def test_news_dedup_pairs_components(spark, tables):
    cols = ["url", "ticker", "timestamp", "sentiment"]
    assert spark_bag(Q.news_sentiment_deduped(spark, tables), cols) == bf_bag(BF.news_deduped(tables), cols)
    cols = ["ticker_a", "ticker_b", "articles"]
    assert spark_bag(Q.ticker_comention_pairs(spark, tables), cols) == bf_bag(BF.comention_pairs(tables), cols)
    cols = ["ticker", "component", "size"]
    assert spark_bag(Q.comention_components(spark, tables), cols) == bf_bag(BF.components(tables), cols)


def test_intraday_final_and_first_bars(spark, tables):
    cols = ["ticker", "timestamp", "open", "high", "low", "close", "volume", "poll_id"]
    assert spark_bag(Q.intraday_bars_deduped(spark, tables), cols) == bf_bag(BF.final_bars(tables), cols)
    assert spark_bag(Q.intraday_first_bars(spark, tables), cols) == bf_bag(BF.final_bars(tables, True), cols)


def test_top_requested_tickers(spark, tables):
    exact = Counter(m["ticker"] for m in BF.decoded_messages(tables) if m["ticker"] is not None)
    n = sum(exact.values())
    got = {r.ticker: r.messages_est for r in Q.approx_top_requested_tickers(spark, tables).collect()}
    assert len(got) <= 20
    heavy = [t for t, c in exact.items() if c > 0.01 * n]
    if len(heavy) <= 20:
        assert set(heavy) <= set(got)
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * n and exact[t] >= 0.005 * n


def test_intraday_summaries(spark, tables):
    want = BF.intraday_summaries(tables)
    cols = ["ticker", "session_date", "bars", "volume", "vwap"]
    assert spark_bag(Q.intraday_vwap_daily(spark, tables), cols, 6) == bf_bag(want["vwap"], cols, 6)
    cols = ["ticker", "bucket", "open", "high", "low", "close", "volume", "bars"]
    assert spark_bag(Q.intraday_resample_5min(spark, tables), cols) == bf_bag(want["resample"], cols)
    cols = ["ticker", "timestamp", "close", "volume", "poll_id"]
    assert spark_bag(Q.latest_quote_per_ticker(spark, tables), cols) == bf_bag(want["latest"], cols)
    cols = ["ticker", "timestamp"]
    assert spark_bag(Q.intraday_missing_minutes(spark, tables), cols) == bf_bag(want["missing"], cols)


def test_rank_history_and_churn(spark, tables):
    cols = ["market", "run_date", "ticker", "rank", "prev_rank", "change"]
    assert spark_bag(Q.ticker_rank_history(spark, tables), cols) == bf_bag(BF.rank_history(tables), cols)
    cols = ["market", "run_date", "ticker", "change"]
    assert spark_bag(Q.watchlist_churn(spark, tables), cols) == bf_bag(BF.churn(tables), cols)


def test_daily_bars_job_and_recomputed_movers(spark, tables):
    cols = ["market", "run_date", "ticker", "timestamp", "open", "high", "low", "close", "volume"]
    assert spark_bag(Q.daily_bars_job(spark, tables), cols) == bf_bag(BF.listed_bars(tables), cols)
    cols = ["market", "run_date", "category", "rank", "ticker", "bp", "change_percentage", "volume"]
    assert spark_bag(Q.movers_recomputed(spark, tables), cols) == bf_bag(BF.recomputed_movers(tables), cols)


def test_validation_and_rejected_lines(spark, tables):
    cols = ["request_id", "timestamp", "reason"]
    assert spark_bag(Q.daily_bar_validation(spark, tables), cols) == bf_bag(BF.validation(tables), cols)
    cols = ["source", "request_id", "line_no", "line"]
    assert spark_bag(Q.rejected_csv_lines(spark, tables), cols) == bf_bag(BF.rejected(tables), cols)


def test_news_score_daily(spark, tables):
    cols = ["ticker", "timestamp", "mentions", "score"]
    assert spark_bag(Q.news_sentiment_score_daily(spark, tables), cols, 9) == bf_bag(BF.score_daily(tables), cols, 9)


def test_session_gaps(spark, tables):
    import datetime as dt

    missing = sorted((m["ticker"], m["timestamp"]) for m in BF.intraday_summaries(tables)["missing"])
    runs = []
    for t, ts in missing:
        if runs and runs[-1]["ticker"] == t and ts - runs[-1]["gap_end"] == dt.timedelta(minutes=1):
            runs[-1]["gap_end"] = ts
            runs[-1]["minutes"] += 1
        else:
            runs.append(dict(ticker=t, session_date=ts.date(), gap_start=ts, gap_end=ts, minutes=1))
    cols = ["ticker", "session_date", "gap_start", "gap_end", "minutes"]
    assert spark_bag(Q.intraday_session_gaps(spark, tables), cols) == bf_bag(runs, cols)


def test_session_gaps_on_built_rows(spark):
    import datetime as dt

    from marketflow.operators.intraday import session_gaps

    t0 = dt.datetime(2026, 3, 12, 9, 31)
    minutes = [0, 1, 2, 5, 7, 8]
    rows = [("A", t0 + dt.timedelta(minutes=m)) for m in minutes] + [("B", t0 + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "ticker string, timestamp timestamp_ntz")
    got = sorted((r.ticker, r.gap_start.minute, r.minutes) for r in session_gaps(df).collect())
    assert got == [("A", 31, 3), ("A", 36, 1), ("A", 38, 2), ("B", 31, 1)]


def test_news_ticker_daily_mentions(spark, tables):
    from collections import defaultdict

    best = {}
    for m in BF.news_mentions(tables, strict=False):
        if m["url"] is None:
            continue
        k = (m["url"], m["ticker"])
        order = (m["fetched_at"], m["request_id"], -m["article"], -m["mention"])
        if k not in best or order > best[k][0]:
            best[k] = (order, m)
    acc = defaultdict(lambda: [0, []])
    for _, m in best.values():
        a = acc[(m["ticker"], m["timestamp"])]
        a[0] += 1
        try:
            a[1].append(float(m["relevance"]))
        except (TypeError, ValueError):
            pass
    want = [dict(ticker=t, timestamp=d, articles=a[0], mean_relevance=sum(a[1]) / len(a[1]) if a[1] else None)
            for (t, d), a in acc.items()]
    cols = ["ticker", "timestamp", "articles", "mean_relevance"]
    assert spark_bag(Q.news_ticker_daily_mentions(spark, tables), cols, 9) == bf_bag(want, cols, 9)


def test_approx_distinct_within_bound(spark, tables):
    from collections import defaultdict

    exact = defaultdict(set)
    for m in BF.news_mentions(tables):
        exact[m["timestamp"]].add(m["ticker"])
    got = {r.timestamp: r.tickers_est for r in Q.approx_distinct_mentioned_tickers(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, ts in exact.items():
        n = len(ts)
        assert abs(got[d] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_within_rank_bound(spark, tables):
    import math
    from collections import defaultdict

    rets = defaultdict(list)
    for r in BF.returns(tables):
        if r["ret"] is not None:
            rets[r["timestamp"]].append(r["ret"])
    got = {r.timestamp: r for r in Q.approx_return_quantiles(spark, tables).collect()}
    assert set(got) == set(rets)
    for d, vals in rets.items():
        vals.sort()
        n = len(vals)
        row = got[d]
        assert row.n == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-12]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_news_daily_label_counts(spark, tables):
    from collections import Counter as C

    want = C((m["ticker"], m["timestamp"], m["sentiment"]) for m in BF.news_deduped(tables))
    got = {(r.ticker, r.timestamp, r.sentiment): r.articles
           for r in Q.news_sentiment_daily_counts(spark, tables).collect()}
    assert got == dict(want)
