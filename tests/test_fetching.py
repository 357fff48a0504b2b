"""The daily fetch: its steps and retries, over recorded calls and with a made-up service."""

import datetime as dt
import re
from collections import defaultdict

from marketflow.operators.listing import CODE_CELL_PATTERN
from marketflow.plans import fetching, queries


def test_recorded_tries_equal_brute_force(spark, sf001):
    calls = defaultdict(list)
    for endpoint, table, time, number in (("listing", "listing_pages", "fetched_at", "page_id"),
                                          ("daily", "daily_responses", "requested_at", "request_id"),
                                          ("movers", "movers_responses", "fetched_at", "request_id")):
        for r in spark.read.parquet(f"{sf001}/{table}.parquet").collect():
            ok = r.status == 200 and (endpoint != "listing" or re.search(CODE_CELL_PATTERN, r.html or "") is not None)
            calls[endpoint, r.market, r.run_date, r["ticker"] if endpoint == "daily" else None].append((r[time], r[number], r.status, ok))
    cells = defaultdict(set)
    for r in queries.parse_listing_tickers(spark, sf001).collect():
        if r.position <= 50:
            cells[r.page_id].add(r.ticker)

    def asked(key):
        made = sorted(calls[key]) + [(None, None, None, False)] * 2
        attempts = 1 if made[0][3] else 2
        return *key, attempts, made[attempts - 1][2], made[attempts - 1][1]

    want = []
    for market, run_date in {key[1:3] for key in calls if key[0] == "listing"}:
        page = asked(("listing", market, run_date, None))
        want += [page, asked(("movers", market, run_date, None))]
        want += [asked(("daily", market, run_date, t)) for t in cells[page[-1]]]
    got = [tuple(r) for r in fetching.daily_fetch_job(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == set(want)
    assert {r[4] for r in got} == {1, 2}


def test_recorded_requests_of_all_endpoints(spark, sf001):
    rows = queries.fetch_responses(spark, sf001).select("endpoint", "market", "ticker", "url", "attempts", "status").collect()
    assert {r.endpoint for r in rows} == {"listing", "daily", "movers", "intraday", "news"}
    assert {r.attempts for r in rows} <= {1, 2} and all(r.url.startswith("https://") for r in rows)
    assert all(r.attempts == 2 for r in rows if r.status != 200)
