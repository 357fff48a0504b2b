"""Streams equal their batch definitions, survive restarts and refuse bad mode and sink pairs."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketflow.operators import intraday as I
from marketflow.operators.bars import parse_intraday_bars
from marketflow.streaming.intraday import PollTable, read_poll_bars


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def split_files(spark, df, order_col, folder, n=4):
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) / n
    for i in range(n):
        a, b = lo + step * i, lo + step * (i + 1)
        part = df.where((F.col(order_col) >= a) & ((F.col(order_col) < b) if i < n - 1 else F.lit(True)))
        part.coalesce(1).write.parquet(f"{folder}/arrival={i}")


POLLS = "request_id bigint, poll_id bigint, polled_at timestamp, ticker string, status int, body string"


def poll_call(request, poll, ticker, *minutes, status=200, close=1.5):
    """A made-up response with one bar for each minute after half past nine."""
    lines = "".join(f"2026-03-12 09:{30 + m}:00,1,2,0.5,{close},10\n" for m in minutes)
    body = f"timestamp,open,high,low,close,volume\n{lines}" if status == 200 else None
    return request, poll, dt.datetime(2026, 3, 12, 14, poll), ticker, status, body


def test_repeated_batch_lands_the_same(spark, scratch):
    table = PollTable(scratch + "/out")
    first, second = (spark.createDataFrame(b, POLLS) for b in
                     ([poll_call(1, 1, "AAA", 1), poll_call(2, 2, "AAA", 1)], [poll_call(3, 2, "BBB", 1), poll_call(4, 3, "AAA", 1)]))
    table.land_batch(first, 0)
    for _ in range(2):  # as after a restart that found the batch uncommitted
        table.land_batch(second, 1)
    table.finish(spark)
    assert sorted((r.poll_id, r.ticker) for r in table.bars(spark).collect()) == [(1, "AAA"), (2, "AAA"), (2, "BBB"), (3, "AAA")]


def test_batch_that_a_stop_breaks_off_is_repeated(spark, scratch, monkeypatch):
    table = PollTable(scratch + "/out")
    first, second = (spark.createDataFrame(b, POLLS) for b in
                     ([poll_call(1, 1, "AAA", 1), poll_call(2, 2, "AAA", 1)], [poll_call(3, 2, "BBB", 1), poll_call(4, 3, "AAA", 1)]))
    table.land_batch(first, 0)
    with monkeypatch.context() as stop, pytest.raises(KeyboardInterrupt):
        stop.setattr(PollTable, "_hold", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        table.land_batch(second, 1)
    bars = lambda: sorted((r.poll_id, r.ticker) for r in table.bars(spark).collect())
    table.finish(spark)
    assert bars() == [(1, "AAA"), (2, "AAA"), (2, "BBB")]  # poll 2 stands there once
    table.land_batch(second, 1)
    table.finish(spark)
    assert bars() == [(1, "AAA"), (2, "AAA"), (2, "BBB"), (3, "AAA")]


@pytest.fixture(scope="module")
def some_polls(spark, sf001, tmp_path_factory):
    """A data folder with every 40th recorded poll."""
    folder = str(tmp_path_factory.mktemp("polls"))
    polls = spark.read.parquet(f"{sf001}/intraday_responses.parquet")
    polls.where("poll_id % 40 = 5").coalesce(1).write.parquet(f"{folder}/intraday_responses.parquet")
    return folder


def test_only_bars_of_copied_responses_are_compared(spark):
    calls = [poll_call(1, 1, "AAA", 1, 1), poll_call(2, 1, "BBB", 2)]
    for rows, compared in ((calls, False), ([*calls, calls[0]], True)):
        bars = parse_intraday_bars(spark.createDataFrame(rows, POLLS))
        assert bag(bars, ["ticker"]) == Counter({("AAA",): 2, ("BBB",): 1})
        bars.collect()
        final = bars._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert ("hashpartitioning(line_no" in final) == compared


def files_read(df):
    return df.select(F.input_file_name()).distinct().count()


def test_no_poll_bars_before_the_first_batch(spark, scratch):
    assert read_poll_bars(spark, scratch + "/none").count() == 0


def test_polls_stopped_during_the_first_write_are_not_landed(spark, scratch):
    Path(f"{scratch}/bars_held/state/slot=0").mkdir(parents=True)
    table = PollTable(f"{scratch}/bars")
    table.finish(spark)
    assert table.bars(spark).isEmpty()
