"""File sinks: format round trips, CSV options, dynamic date replacement and header-only files."""

import datetime as dt
import glob
import gzip
import os
from collections import Counter

import pytest

from marketflow.plans import queries as Q
from marketflow.sinks import files


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fmt", sorted(files.FORMATS))
def test_formats_round_trip_twice(spark, sf001, scratch, fmt):
    bars = Q.parse_daily_bars(spark, sf001)
    path = f"{scratch}/{fmt}"
    files.write_table(bars, path, fmt, mode="overwrite")
    files.write_table(bars, path, fmt, mode="append")
    back = files.read_table(spark, path, fmt, bars.schema)
    want = Counter({k: 2 * v for k, v in bag(bars).items()})
    assert bag(back) == want


def test_unknown_format_writes_nothing(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        files.write_table(df, f"{scratch}/orc", "orc")
    assert not os.path.exists(f"{scratch}/orc")


def test_csv_options_empty_value_dropped(spark, sf001, scratch):
    movers = Q.parse_market_movers(spark, sf001)
    opts = {"sep": ";", "header": "true", "nullValue": "NA", "compression": "gzip", "quote": ""}
    files.write_table(movers, scratch + "/csv", "csv", "overwrite", opts)
    part = sorted(glob.glob(f"{scratch}/csv/part-*.csv.gz"))[0]
    first = gzip.open(part, "rt").readline()
    assert first.startswith("request_id;market;run_date;category")
    assert bag(files.read_table(spark, scratch + "/csv", "csv", movers.schema, opts)) == bag(movers)
