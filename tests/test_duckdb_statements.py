"""Named queries against their DuckDB statements over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from marketflow.plans import queries as Q
from marketflow.plans.duckdb_sql import QUERY_SQL, query_sql
from marketflow.sources.recorded import RECORDED_TABLES


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_equals_sql(spark, tables, name):
    con = duckdb.connect()
    for t in RECORDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    rel = con.execute(query_sql(name))
    cols = [c[0] for c in rel.description]
    expected = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    df = getattr(Q, name)(spark, tables)
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    assert got == expected
