"""Bars, ranking pages, movers and watchlists on hand-written payloads (made up for the test)."""

import datetime as dt
import json
from decimal import Decimal

from marketflow.operators import bars as B
from marketflow.operators import listing as L
from marketflow.operators import movers as V


def daily(spark, bodies, status=200):
    rows = [(i + 1, "M1", dt.date(2026, 3, 2), "AAA", dt.datetime(2026, 3, 2, 4), 1, status, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, market string, run_date date, ticker string, "
                                       "requested_at timestamp, attempt int, status int, body string")


HEADER = "timestamp,open,high,low,close,volume"


def test_daily_lines_valid_and_rejected(spark):
    body = "\r\n".join([HEADER, "2026-02-27,10.5,11,10.25,10.75,1200", "2026-02-26,1.5",
                        '2026-02-25,1,2,0.5,1.5,"300"', "2026-02-24,1,2,0.5,1.5,3.5", "",
                        "2026-2-23,1,2,0.5,1.5,3", "2026-02-22,1,2,0.5,1.5,3,"]) + "\r\n"
    resp = daily(spark, [body, HEADER, None, '{"Information": "rate limit"}'])
    got = sorted((r.request_id, r.timestamp, r.open, r.volume) for r in B.parse_daily_bars(resp).collect())
    assert got == [(1, dt.date(2026, 2, 25), Decimal("1.0000"), 300),
                   (1, dt.date(2026, 2, 27), Decimal("10.5000"), 1200)]
    rej = sorted((r.request_id, r.line_no, r.line) for r in B.rejected_lines(resp, B.DAILY).collect())
    assert rej == [(1, 3, "2026-02-26,1.5"), (1, 5, "2026-02-24,1,2,0.5,1.5,3.5"),
                   (1, 7, "2026-2-23,1,2,0.5,1.5,3"), (1, 8, "2026-02-22,1,2,0.5,1.5,3,")]


def test_intraday_quoted_repeat_counts_twice(spark):
    body = "\n".join([HEADER, "2026-03-12 09:31:00,9.7964,9.8,9.7814,9.7885,9801",
                      '"2026-03-12 09:31:00","9.7964","9.8","9.7814","9.7885","9801"',
                      "2026-03-12 9:32:00,1,1,1,1,1"])
    rows = [(1, 1, dt.datetime(2026, 3, 12, 14, 31), "JQC", 200, body)] * 2
    resp = spark.createDataFrame(rows, "request_id bigint, poll_id bigint, polled_at timestamp, "
                                       "ticker string, status int, body string")
    got = B.parse_intraday_bars(resp).collect()
    assert [r.timestamp for r in got] == [dt.datetime(2026, 3, 12, 9, 31)] * 2


def page(spark, html, status=200, page_id=1, fetched=4):
    return spark.createDataFrame(
        [(page_id, "M1", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, fetched), "u", status, html)],
        "page_id bigint, market string, run_date date, fetched_at timestamp, url string, status int, html string")


def test_code_cells_whole_class_token(spark):
    html = ("<div class=\"company-code-legend\">Code Ticker</div>"
            "<div class=\"company-code\"><span>1</span>AAA</div>"
            "<div class='x company-code y'>\n<span>2</span>\n BBB.B\n</div>"
            "<div class=\"company-code\"><span>3</span></div>"
            "<DIV id=\"q\" class=\"company-code\"><span>4</span>ddd</DIV>")
    got = [(r.position, r.ticker) for r in L.code_cells(page(spark, html)).orderBy("position").collect()]
    assert got == [(1, "AAA"), (2, "BBB.B"), (3, None), (4, "ddd")]
    assert [r.position for r in L.rejected_cells(page(spark, html)).collect()] == [3]


def test_daily_list_picks_latest_page_with_cells_and_top_n(spark):
    cells = "".join(f"<div class=\"company-code\"><span>{i}</span>T{i:03d}</div>" for i in range(1, 61))
    pages = (page(spark, cells, page_id=1, fetched=4)
             .unionByName(page(spark, "<p>challenge</p>", page_id=2, fetched=5))
             .unionByName(page(spark, None, status=503, page_id=3, fetched=6)))
    got = L.daily_lists(pages).collect()
    assert len(got) == 50 and sorted(r["rank"] for r in got) == list(range(1, 51))


def movers_rows(spark, docs):
    rows = [(i + 1, "M1", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 4), 200, json.dumps(d))
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "request_id bigint, market string, run_date date, "
                                       "fetched_at timestamp, status int, body string")


def item(t, pct="12.5%"):
    return {"ticker": t, "price": "9.0", "change_amount": "1.0", "change_percentage": pct,
            "volume": "300", "extra": 1}


def test_movers_complete_documents_only(spark):
    full = {"top_gainers": [item("A"), item("B", "12.5")], "top_losers": [item("A", "-3.1234%")],
            "most_actively_traded": []}
    partial = {"top_gainers": [item("C")], "top_losers": []}
    got = sorted((r.request_id, r.category, r["rank"], r.ticker, r.change_percentage)
                 for r in V.parse_movers(movers_rows(spark, [full, partial])).collect())
    assert got == [(1, "top_gainers", 1, "A", Decimal("12.5000")), (1, "top_gainers", 2, "B", Decimal("12.0000")),
                   (1, "top_losers", 1, "A", Decimal("-3.1234"))]
    pct = V.percent_values(movers_rows(spark, [partial])).collect()
    assert [(r.category, r.change_percentage_text) for r in pct] == [("top_gainers", "12.5%")]
