"""Column functions on hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketflow.functions import (
    cell_ticker,
    published_date,
    strip_edges,
    strip_last_char,
    to_decimal4,
    utf8_text,
)
from marketflow.functions.urls import request_url


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_edges_unicode_white_space(spark):
    got = one_col(spark, [" AAA \r", "\tBBB", "CCC ", "　D D ", "", None], strip_edges)
    assert got == ["AAA", "BBB", "CCC", "D D", "", None]


def test_cell_ticker_second_token(spark):
    cells = ['<span class="rk">1</span>RTO', "<span>2</span>\n  ZWA.B ", "<span>3</span>", "  ",
             "<span>4</span>AB&amp;C extra"]
    assert one_col(spark, cells, cell_ticker) == ["RTO", "ZWA.B", None, None, "AB&C"]


def test_published_date_exact_layout_only(spark):
    texts = ["20260802T235959", "20230802T153000", "20260802T1530", "2026-08-02T10:00:00",
             "20260230T010101", "20261301T000000", None, ""]
    expected = [dt.date(2026, 8, 2), dt.date(2023, 8, 2), None, None, None, None, None, None]
    assert one_col(spark, texts, published_date) == expected


def test_strip_last_char_then_number(spark):
    got = one_col(spark, ["-3.1234%", "12.5", "12.5000%", "%", "", None, "abc%"],
                  lambda c: to_decimal4(strip_last_char(c)))
    assert got == [Decimal("-3.1234"), Decimal("12.0000"), Decimal("12.5000"), None, None, None, None]


def test_decimal_rounds_half_up(spark):
    got = one_col(spark, ["1.23455", "-1.23455", "2", "x"], to_decimal4)
    assert got == [Decimal("1.2346"), Decimal("-1.2346"), Decimal("2.0000"), None]


def test_utf8_repair(spark):
    raw = [bytes([0x41, 0xFF, 0x42]), b"ok", None]
    got = one_col(spark, raw, utf8_text, "binary")
    assert got == [b.decode("utf-8", "replace") if b is not None else None for b in raw]


def test_request_url_encodes_ticker(spark):
    got = one_col(spark, ["BRK.B", "a b~*"], lambda c: request_url("https://h/q", "intraday", c))
    assert got == [
        "https://h/q?function=TIME_SERIES_INTRADAY&symbol=BRK.B&interval=1min&outputsize=full&datatype=csv",
        "https://h/q?function=TIME_SERIES_INTRADAY&symbol=a%20b~%2A&interval=1min&outputsize=full&datatype=csv",
    ]
