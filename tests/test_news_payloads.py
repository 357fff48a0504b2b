"""News flattening on hand-written payloads (all made up for the test)."""

import datetime as dt
import json

from marketflow.operators import news as N

D1 = dt.date(2023, 8, 2)


def responses(spark, bodies, status=200):
    rows = [(i + 1, "AAA", dt.datetime(2023, 8, 3), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, ticker string, fetched_at timestamp, "
                                       "status int, body string")


def art(time="20230802T153000", mentions=None, url="u"):
    a = {"time_published": time, "url": url}
    if mentions is not None:
        a["ticker_sentiment"] = mentions
    return a


def m(ticker="AAA", label="Bullish", **extra):
    d = {"ticker": ticker, "ticker_sentiment_label": label}
    d.update(extra)
    return d


def parsed(spark, doc, mode=N.STRICT):
    body = doc if isinstance(doc, str) else json.dumps(doc)
    rows = N.parse_news_sentiment(responses(spark, [body]), mode).collect()
    return sorted((r.article, r.mention, r.ticker, r.timestamp, r.sentiment) for r in rows)


def test_every_mentioned_ticker_is_emitted(spark):
    doc = {"feed": [art(mentions=[m("AAA"), m("ZZZ", "Neutral")])]}
    assert parsed(spark, doc) == [(1, 1, "AAA", D1, "Bullish"), (1, 2, "ZZZ", D1, "Neutral")]


def test_bad_date_ends_the_response(spark):
    doc = {"feed": [art(mentions=[m()]), art(time="20230802T1530", mentions=[m("B")]), art(mentions=[m("C")])]}
    assert parsed(spark, doc) == [(1, 1, "AAA", D1, "Bullish")]
    assert parsed(spark, doc, N.LENIENT) == [(1, 1, "AAA", D1, "Bullish"), (3, 1, "C", D1, "Bullish")]


def test_missing_label_keeps_earlier_mentions_only(spark):
    doc = {"feed": [art(mentions=[m("A"), {"ticker": "B"}, m("C")]), art(mentions=[m("D")])]}
    assert parsed(spark, doc) == [(1, 1, "A", D1, "Bullish")]
    assert parsed(spark, doc, N.LENIENT) == [(1, 1, "A", D1, "Bullish"), (1, 3, "C", D1, "Bullish"),
                                             (2, 1, "D", D1, "Bullish")]


def test_null_or_non_string_label_or_ticker_stops(spark):
    doc = {"feed": [art(mentions=[m("A"), m("B", None)]), art(mentions=[m(7)])]}
    assert parsed(spark, doc) == [(1, 1, "A", D1, "Bullish")]
    assert parsed(spark, doc, N.LENIENT) == [(1, 1, "A", D1, "Bullish")]


def test_empty_mention_list_carries_on(spark):
    doc = {"feed": [art(mentions=[]), art(mentions=[m("aaa", "Somewhat-Bearish")])]}
    assert parsed(spark, doc) == [(2, 1, "aaa", D1, "Somewhat-Bearish")]


def test_notes_and_non_objects_give_nothing(spark):
    for body in ['{"Note": "limit"}', '{"feed": "x"}', "[1, 2]", "not json", '{"feed": []}']:
        assert parsed(spark, body) == []


def test_failed_status_gives_nothing(spark):
    body = json.dumps({"feed": [art(mentions=[m()])]})
    assert N.parse_news_sentiment(responses(spark, [body], status=503)).count() == 0


def test_non_ascii_text_kept(spark):
    doc = {"feed": [art(mentions=[m("ÅBC", "Neutral")])]}
    assert parsed(spark, doc) == [(1, 1, "ÅBC", D1, "Neutral")]
