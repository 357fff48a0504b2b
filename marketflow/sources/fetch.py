"""Turn a table of requests into a table of web responses, on the executors.

Requests are spread over a fixed number of partitions (which caps how many
calls run at once against the service) and each partition calls the
transport for its rows in Arrow batches.  Transport errors and retryable
statuses (429, 5xx) get further attempts after a pause; the last status and
body are kept together with the attempt count.  The access key is appended
by the transport, never stored in a column.

Because a lazy plan may run more than once (task retries, several actions),
fetched responses should be written to storage once and parsed from there.

``call_service`` and ``replay_calls`` answer the same requests with the same
rows, one for each try: the first from the web, the second from recorded calls.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_SCHEMA = ("request_id bigint, endpoint string, ticker string, url string, status int, "
                   "body string, error string, attempts int")
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

Transport = Callable[[str], tuple[int, str | None]]


class HttpTransport:
    """GET a URL with an optional access key; returns (status, body)."""

    def __init__(self, api_key: str | None = None, key_param: str = "apikey", timeout: float = 30.0):
        self.api_key, self.key_param, self.timeout = api_key, key_param, timeout

    def __call__(self, url: str) -> tuple[int, str | None]:
        if self.api_key:
            url = f"{url}{'&' if '?' in url else '?'}{self.key_param}={self.api_key}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace") if err.fp else None


#: What identifies a request; market, run_date and ticker can be null.
REQUEST_KEYS = ["endpoint", "market", "run_date", "ticker"]
REQUEST_SCHEMA = "endpoint string, market string, run_date date, ticker string, url string"
#: One row per try.  ``is_last`` marks the try whose answer counts.
TRY_SCHEMA = (f"{REQUEST_SCHEMA}, attempt int, is_last boolean, request_id bigint, requested_at timestamp, "
              "status int, body string, error string")

#: Whether a 200 answer of an endpoint holds what was asked for.
Usable = Callable[[str, str | None], bool]


def _tries(transport: Transport, url: str, failed: Callable[[int | None, str | None], bool], max_attempts: int,
           pause: float) -> Iterator[tuple[int, float, int | None, str | None, str | None, bool]]:
    """(attempt, time, status, body, error, is_last) of each try, until one doesn't fail."""
    for attempt in range(1, max_attempts + 1):
        if attempt > 1 and pause:
            time.sleep(pause)
        at, status, body, error = time.time(), None, None, None
        try:
            status, body = transport(url)
        except Exception as err:  # transport failure: retried, then reported in the row
            error = f"{type(err).__name__}: {err}"
        last = attempt == max_attempts or not failed(status, body)
        yield attempt, at, status, body, error, last
        if last:
            return


def call_service(requests: DataFrame, transport: Transport, usable: Usable = lambda endpoint, body: True,
                 max_attempts: int = 2, pause_seconds: float = 5.0, partitions: int | None = None) -> DataFrame:
    """``requests`` (REQUEST_SCHEMA) asked for on the web: TRY_SCHEMA rows.

    A try fails on a transport error, a status other than 200 or a body that is
    not ``usable``, and is repeated after ``pause_seconds``.
    """
    if partitions:
        requests = requests.repartition(partitions)
    names = [f.name for f in T.StructType.fromDDL(TRY_SCHEMA)]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for request in batch.itertuples(index=False):
                failed = lambda status, body: status != 200 or not usable(request.endpoint, body)
                for attempt, at, status, body, error, last in _tries(transport, request.url, failed, max_attempts, pause_seconds):
                    rows.append((*request, attempt, last, None, pd.Timestamp(int(at * 1e6), unit="us", tz="UTC"), status, body, error))
            frame = pd.DataFrame(rows, columns=names)
            yield frame.astype({"status": "Int32", "request_id": "Int64"})

    tries = requests.select(*T.StructType.fromDDL(REQUEST_SCHEMA).names).mapInPandas(call, TRY_SCHEMA)
    return tries.withColumn("request_id", F.xxhash64(*REQUEST_KEYS, "attempt", "requested_at"))


def replay_calls(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """``requests`` answered from ``recorded`` calls, as TRY_SCHEMA rows.

    The first try gets the earliest recorded call of the same request, the
    second the next one (ties: smaller request_id).  A try without a recorded
    call is a transport error.  ``recorded`` has the request keys, request_id,
    requested_at, status, ``usable`` and body.
    """
    call = F.struct("request_id", "requested_at", "status", ((F.col("status") == 200) & F.col("usable")).alias("ok"))
    order = Window.partitionBy(*REQUEST_KEYS).orderBy("requested_at", "request_id")
    # calls are put in order without their bodies, which follow for the tries made
    numbered = recorded.select(*REQUEST_KEYS, call.alias("call"), F.row_number().over(order).alias("n")).where("n <= 2")
    calls = numbered.groupBy(*(F.col(k).alias(f"_{k}") for k in REQUEST_KEYS)).agg(
        *(F.max(F.when(F.col("n") == n, F.col("call"))).alias(f"call{n}") for n in (1, 2)))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in REQUEST_KEYS]
    first_ok = F.coalesce("call1.ok", F.lit(False))
    tries = F.array(F.struct(F.lit(1).alias("attempt"), first_ok.alias("is_last"), F.col("call1").alias("call")),
                    F.struct(F.lit(2).alias("attempt"), F.lit(True).alias("is_last"), F.col("call2").alias("call")))
    made = requests.join(calls, same, "left").select(
        *requests.columns, F.inline(F.when(first_ok, F.slice(tries, 1, 1)).otherwise(tries)))
    bodies = recorded.select(F.col("endpoint").alias("_endpoint"), F.col("request_id").alias("_id"), "body")
    answered = made.join(bodies, (F.col("endpoint") == F.col("_endpoint")) & (F.col("call.request_id") == F.col("_id")), "left")
    return answered.select(*requests.columns, "attempt", "is_last", "call.request_id", "call.requested_at", "call.status", "body",
                           F.when(F.col("call").isNull(), "no recorded call").alias("error"))


def fetch_responses(requests: DataFrame, transport: Transport, max_attempts: int = 2,
                    pause_seconds: float = 5.0, partitions: int | None = None) -> DataFrame:
    """``requests`` (request_id, endpoint, ticker, url) to RESPONSE_SCHEMA rows."""
    if partitions:
        requests = requests.repartition(partitions)
    cols = ["request_id", "endpoint", "ticker", "url"]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            failed = lambda status, body: status is None or status in RETRY_STATUSES
            out = [list(_tries(transport, u, failed, max_attempts, pause_seconds))[-1] for u in batch["url"]]
            frame = batch[cols].copy()
            frame["status"] = pd.array([o[2] for o in out], dtype="Int32")
            frame["body"] = [o[3] for o in out]
            frame["error"] = [o[4] for o in out]
            frame["attempts"] = pd.array([o[0] for o in out], dtype="Int32")
            yield frame

    return requests.select(*cols).mapInPandas(call, RESPONSE_SCHEMA)
