"""Index, correlations, bar versions, dashboard, call times and dead letters against plain Python."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketflow.operators import bars as B
from marketflow.operators.messages import faulty_messages
from marketflow.plans import queries as Q
from marketflow.sinks.versions import VersionedTable


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def lists(spark, data):
    found = defaultdict(lambda: defaultdict(set))
    for r in Q.ticker_list_job(spark, data).collect():
        found[r.market][r.run_date].add(r.ticker)
    return found


@pytest.fixture(scope="module")
def returns(spark, data):
    return {(r.ticker, r.timestamp): r.ret for r in Q.daily_returns(spark, data).collect() if r.ret is not None}


def test_market_index(spark, data, lists, returns):
    want = {}
    for market, by_date in lists.items():
        level = 100.0
        for d in sorted({d for _, d in returns}):
            if (list_date := max((r for r in by_date if r <= d), default=None)) is None:
                continue
            rets = [returns[t, d] for t in by_date[list_date] if (t, d) in returns]
            if rets:
                ret = sum(rets) / len(rets)
                level *= 1 + ret
                want[market, d] = (list_date, len(by_date[list_date]), len(rets), pytest.approx(ret), pytest.approx(level))
    got = {(r.market, r.timestamp): (r.list_date, r.members, r.priced, r.ret, r.level) for r in Q.market_index_daily(spark, data).collect()}
    assert want and got == want


def test_return_correlations(spark, data, lists, returns):
    by_ticker = defaultdict(dict)
    for (t, d), ret in returns.items():
        by_ticker[t][d] = ret
    want = {}
    for market, by_date in lists.items():
        tickers = sorted(by_date[max(by_date)], key=str.encode)
        for i, a in enumerate(tickers):
            for b in tickers[i + 1:]:
                days = by_ticker[a].keys() & by_ticker[b].keys()
                if not days:
                    continue
                x, y = ([by_ticker[t][d] for d in sorted(days)] for t in (a, b))
                corr = None
                if len(set(x)) > 1 and len(set(y)) > 1:
                    mx, my = sum(x) / len(x), sum(y) / len(y)
                    cov = sum((p - mx) * (q - my) for p, q in zip(x, y))
                    corr = pytest.approx(cov / math.sqrt(sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y)), abs=1e-9)
                want[market, a, b] = (len(days), corr)
    got = {(r.market, r.ticker_a, r.ticker_b): (r.days, r.corr) for r in Q.market_return_correlations(spark, data).collect()}
    assert want and got == want


def test_correlation_of_unchanging_and_single_returns(spark):
    # made-up returns: B never changes, C and D share one date with A
    rows = [("A", 1, 0.1), ("A", 2, 0.3), ("A", 3, 0.2), ("B", 1, 0.5), ("B", 2, 0.5), ("C", 3, 0.1), ("D", 3, 0.4), ("A", 400, 0.2), ("B", 400, 0.5)]
    returns = spark.createDataFrame(rows, "ticker string, day int, ret double").selectExpr("ticker", "date_add('2026-01-01', day) AS timestamp", "ret")
    lists = spark.createDataFrame([("M", t) for t in "ABCDE"], "market string, ticker string").withColumn("run_date", F.lit("2026-01-09").cast("date"))
    from marketflow.operators.index import return_correlations

    got = {r.ticker_a + r.ticker_b: (r.days, r.corr) for r in return_correlations(lists, returns).collect()}
    assert got == {"AB": (3, None), "AC": (1, None), "AD": (1, None), "CD": (1, None)}


def test_values_that_come_back_are_a_new_version(spark):
    rows = [("2026-01-01", 1), ("2026-01-02", 1), ("2026-01-03", 2), ("2026-01-05", 1), ("2026-01-06", 1)]
    delivered = spark.createDataFrame(rows, "run_date string, v int").selectExpr(
        "'A' AS ticker", "date'2025-12-31' AS timestamp", *(f"v AS {c}" for c in ("open", "high", "low", "close", "volume")), "cast(run_date AS date) AS run_date")
    got = [(r.open, r.valid_from.day, r.valid_to and r.valid_to.day) for r in B.bar_versions(delivered).orderBy("valid_from").collect()]
    assert got == [(1, 1, 3), (2, 3, 5), (1, 5, None)]


def test_dashboard(spark, data, scratch):
    listed = {r.ticker for r in Q.ticker_list_job(spark, data).collect()}
    want = defaultdict(lambda: [None, None, None, None, 0, 0])
    for r in Q.daily_bars_merge(spark, data).collect():
        want[r.ticker, r.timestamp][:2] = r.close, r.volume
    for r in Q.daily_returns(spark, data).collect():
        want[r.ticker, r.timestamp][2] = r.ret
    for r in Q.news_sentiment_score_daily(spark, data).collect():
        want[r.ticker, r.timestamp][3:5] = pytest.approx(r.score), r.mentions
    for r in Q.decode_message_ticker(spark, data).selectExpr("ticker", "to_date(timestamp) AS day").collect():
        want[r.ticker, r.day][5] += 1
    want = {k: tuple(v) for k, v in want.items() if k[0] in listed}
    for _ in range(2):  # a refresh on the same input gives the same table
        table = Q.dashboard_refresh_job(spark, data, scratch)
    got = {(r.ticker, r.day): tuple(r)[2:] for r in table.collect()}
    assert table.count() == len(got) and got == want


def test_readers_see_whole_versions_only(spark, scratch):
    table = VersionedTable(spark, scratch + "/table")
    assert table.current() is None
    table.replace(spark.range(3))
    old = table.current()
    with pytest.raises(Exception):
        table.replace(spark.range(5).select(F.raise_error(F.lit("made to fail"))))
    assert table.current().count() == 3
    table.replace(table.current().union(spark.range(2)))
    assert (old.count(), table.current().count()) == (3, 5)


def test_call_times(spark, data):
    runs = defaultdict(lambda: defaultdict(dict))
    for endpoint, table, number, time in (("listing", "listing_pages", "page_id", "fetched_at"), ("daily", "daily_responses", "request_id", "requested_at"),
                                          ("movers", "movers_responses", "request_id", "fetched_at"), ("intraday", "intraday_responses", "request_id", "polled_at")):
        columns = ["poll_id"] if endpoint == "intraday" else ["market", "run_date"]
        asked = ["ticker"] if endpoint in ("daily", "intraday") else []
        for r in spark.read.parquet(f"{data}/{table}.parquet").select(number, time, *columns, *asked).collect():
            runs[endpoint][tuple(r[c] for c in columns)][r[number]] = (r[time], tuple(r[c] for c in asked))
    want = defaultdict(list)
    for endpoint, found in runs.items():
        for calls in found.values():
            times = [t for t, _ in calls.values()]
            span = (max(times) - min(times)).total_seconds()
            want[endpoint, min(times).date()].append((len(calls), span, len(calls) - len({a for _, a in calls.values()})))
    got = {(r.endpoint, r.day): tuple(r)[2:] for r in Q.fetch_latency_report(spark, data).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        calls, spans, retried = zip(*rows)
        assert got[key] == (len(rows), sum(calls), pytest.approx(sum(spans) / len(rows)), max(spans), sum(retried),
                            pytest.approx(sum(retried) / sum(calls)))


def test_reasons_in_their_order(spark):
    values = [None, b"\xff{", b" {", b'\xc2\xa0{"ticker": "A"}', b'{"ticker": 5}', b"[1]", b'{"ticker": " "}', b"\xe2\x80\x83\n", b"", b" abc "]
    df = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset long, value binary")
    got = {r.offset: r.reason for r in faulty_messages(df.withColumn("timestamp", F.current_timestamp())).collect()}
    assert got == {0: "null", 1: "not_text", 2: "no_ticker", 3: "no_ticker", 4: "no_ticker", 6: "blank", 7: "blank", 8: "blank"}
