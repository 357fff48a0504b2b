"""Payload details that are easily misread; all values are made up for the tests."""

import pytest

from marketflow.functions.dates import published_date
from marketflow.operators.intraday import kept_responses
from marketflow.operators.listing import listing_tickers
from marketflow.operators.news import sentiment_score_daily
from marketflow.operators.responses import fail_on_error


def test_time_with_trailing_newline_is_rejected(spark):
    df = spark.createDataFrame([("20260302T101500",), ("20260302T101500\n",)], "t string")
    assert [r[0] is None for r in df.select(published_date(df.t)).collect()] == [False, True]


def test_code_cells_with_entities_nested_divs_and_no_quotes(spark):
    html = ('<div class="company-code">1&nbsp;RTO</div><div class="company-code"><div>2</div> ABC<div>x</div></div>'
            "<div class=company-code>3 XYZ</div><div class=company-code-legend>4 NO</div>")
    pages = spark.createDataFrame([(1, "M", html)], "page_id long, market string, html string").selectExpr(
        "*", "date'2026-03-02' AS run_date", "timestamp'2026-03-02 10:00:00' AS fetched_at", "200 AS status")
    assert [r.ticker for r in listing_tickers(pages).orderBy("position").collect()] == ["RTO", "ABC", "XYZ"]


def test_call_without_an_answer_voids_its_poll(spark):
    rows = [(1, 1, 200), (2, 1, None), (3, 2, 200)]
    df = spark.createDataFrame(rows, "request_id long, poll_id long, status int")
    assert [r.request_id for r in kept_responses(df).collect()] == [3]


def test_numbers_that_are_not_finite_are_left_out(spark):
    mention = '{"ticker": "ABC", "ticker_sentiment_label": "Neutral", "relevance_score": "%s", "ticker_sentiment_score": "%s"}'
    article = '{"url": "u%d", "time_published": "20260302T101500", "ticker_sentiment": [%s]}'
    values = [("0.5", "0.2"), ("NaN", "0.9"), ("0.5", "Infinity")]
    body = '{"feed": [%s]}' % ", ".join(article % (i, mention % v) for i, v in enumerate(values))
    df = spark.createDataFrame([(1, "ABC", 200, body)], "request_id long, ticker string, status int, body string").selectExpr(
        "*", "timestamp'2026-03-02 10:00:00' AS fetched_at")
    row = sentiment_score_daily(df).first()
    assert (row.mentions, row.score) == (1, pytest.approx(0.2))


def test_every_failing_group_is_named(spark):
    status = spark.createDataFrame([(f"M{i:03d}", True) for i in range(30)], "market string, fails boolean")
    with pytest.raises(RuntimeError) as error:
        fail_on_error(status, ["market"])
    assert all(f"M{i:03d}" in str(error.value) for i in range(30))
