"""Price-series CSV bodies: typed daily and one-minute bars, rejected lines, history and returns.

A body is CSV text: a header and one bar per line, newest first.  Bodies are
split into lines and exploded with their line number, each line is read with
Spark's CSV reader (``from_csv``, quoted cells unquoted) and typed with
``try_cast``; a line that doesn't fit the six-cell bar schema is set aside
with its response id and line number instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE = "decimal(18,4)"
BAR_CELLS = ["timestamp", "open", "high", "low", "close", "volume"]
# Cells as text plus the column Spark fills when a line has the wrong number of cells.
_CELLS_SCHEMA = ", ".join(f"c_{c} string" for c in BAR_CELLS) + ", _bad string"
_CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "escape": '"'}
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

#: Hash values by which repeated request ids are noted; a table of all of them takes some tens of megabytes.
COPY_HASHES = 1 << 20

DAILY = "daily"
INTRADAY = "intraday"


def _bar_time(text: Column, kind: str) -> Column:
    if kind == DAILY:
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    return F.when(text.rlike(MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def body_lines(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Lines of each body after the first, non-empty, with 1-based ``line_no``."""
    lines = F.split(F.col("body"), "\\r?\\n")
    return (responses.where(F.col("body").isNotNull())
            .select(*keep, F.posexplode(lines).alias("pos", "line"))
            .where((F.col("pos") > 0) & (F.col("line") != ""))
            .withColumn("line_no", (F.col("pos") + 1).cast("int"))
            .drop("pos"))


def read_bar_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Type each line's cells; ``valid`` is true for exactly six readable cells.

    Lines with a double quote go through Spark's CSV reader; the rest, nearly
    all of them, are split on commas, which reads them the same way faster.
    The cells come out of a generator (``inline``), so filters on ``valid``
    cannot be pushed below it and re-run the parse once per condition.
    """
    line = F.col("line")
    with_parts = lines.select("*", F.inline(F.array(F.struct(F.split(line, ",").alias("_parts")))))
    parts = F.col("_parts")
    split_cells = F.struct(*[F.get(parts, i).alias(f"c_{c}") for i, c in enumerate(BAR_CELLS)],
                           F.when(F.size(parts) != len(BAR_CELLS), line).alias("_bad"))
    cells = F.when(line.contains('"'), F.from_csv(line, _CELLS_SCHEMA, _CSV_OPTIONS)).otherwise(split_cells)
    parsed = with_parts.select(*lines.columns, F.inline(F.array(cells)))
    typed = parsed.select(
        *lines.columns,
        _bar_time(F.col("c_timestamp"), kind).alias("timestamp"),
        *[F.col(f"c_{c}").try_cast(PRICE).alias(c) for c in ("open", "high", "low", "close")],
        F.col("c_volume").try_cast("bigint").alias("volume"),
        F.col("_bad"))
    valid = F.col("_bad").isNull()
    for name in BAR_CELLS:
        valid = valid & F.col(name).isNotNull()
    return typed.withColumn("valid", valid).drop("_bad")


def successful(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("status") == 200) & F.col("body").isNotNull())


def parse_daily_bars(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed daily bars of every successful daily response (``extra`` response columns kept)."""
    keep = ["request_id", "market", "run_date", "ticker", *extra]
    lines = body_lines(successful(responses), keep)
    return (read_bar_lines(lines, DAILY).where("valid")
            .select(*keep, *BAR_CELLS))


def without_copies(responses: DataFrame, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``read(responses)``, where equal rows that come from copies of a response count once.

    Copies share their ``request_id``.  Only rows of ids that occur more than once
    are compared; all others are neither shuffled nor held in memory.  Such ids are
    noted by hash, in a table of bounded size that every task gets.  An id that shares
    the hash of another is compared as well, which changes nothing but the cost.
    """
    noted = F.pmod(F.xxhash64("request_id"), F.lit(COPY_HASHES)).alias("_hash")
    copied = F.broadcast(responses.groupBy("request_id").agg(F.count("*").alias("n")).where("n > 1").select(noted).distinct())
    hashed = responses.select("*", noted)
    alone, repeated = (hashed.join(copied, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return read(alone).union(read(repeated).distinct())


def parse_intraday_bars(responses: DataFrame, collapse: bool = True) -> DataFrame:
    """Typed one-minute bars of every successful minute-series response.

    Copies of a response are collapsed as parsed bars, so that no body is
    shuffled; without ``collapse`` they stay, which spares the search for them where they do no harm.
    """
    keep = ["request_id", "poll_id", "ticker"]

    def read(some: DataFrame) -> DataFrame:
        return read_bar_lines(body_lines(some, keep), INTRADAY).where("valid").select("line_no", *keep, *BAR_CELLS)

    answers = successful(responses)
    return (without_copies(answers, read) if collapse else read(answers)).drop("line_no")


def rejected_lines(responses: DataFrame, kind: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines that don't fit the bar schema: (source, request_id, line_no, line, and ``extra`` response columns)."""
    lines = body_lines(successful(responses), ["request_id", *extra])
    return (read_bar_lines(lines, kind).where(~F.col("valid"))
            .select(F.lit(kind).alias("source"), "request_id", "line_no", "line", *extra).distinct())


def latest_success(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the request_id of the latest 200 response (ties: larger request_id)."""
    order = F.struct("requested_at", "request_id")
    return (responses.where(F.col("status") == 200)
            .groupBy(*keys).agg(F.max_by("request_id", order).alias("request_id")))


def listed_daily_bars(lists: DataFrame, responses: DataFrame) -> DataFrame:
    """Daily bars for every list entry from its market-date's latest successful response.

    Only the chosen responses are parsed.  A ticker listed twice gets its bars
    twice; list entries without a response give no rows.
    """
    keys = ["market", "run_date", "ticker"]
    chosen = latest_success(responses, keys).select("request_id")
    bars = parse_daily_bars(responses.join(chosen, "request_id", "left_semi"))
    return (lists.select(*keys).join(bars.drop("request_id"), keys)
            .select(*keys, *BAR_CELLS))


def unanswered_entries(lists: DataFrame, responses: DataFrame) -> DataFrame:
    """List entries with no successful daily response."""
    keys = ["market", "run_date", "ticker"]
    return lists.join(latest_success(responses, keys), keys, "left_anti")


def merge_history(bars: DataFrame) -> DataFrame:
    """Upsert bars run by run into one row per (ticker, timestamp).

    Later run dates replace earlier values; within a run the latest requested
    response wins (ties: larger request_id).  Folding the runs in order is the
    same as keeping, per key, the row with the greatest (run_date,
    requested_at, request_id), which one partial aggregation computes.
    """
    order = F.struct("run_date", "requested_at", "request_id")
    cols = ["open", "high", "low", "close", "volume", "run_date", "request_id"]
    return (bars.groupBy("ticker", "timestamp")
            .agg(*[F.max_by(c, order).alias(c) for c in cols]))


def upsert_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge one run's rows into a history table; a key keeps the row of its latest run date.

    Of two rows of the same run date the update wins.
    """
    keys = ["ticker", "timestamp"]
    both = history.withColumn("_new", F.lit(0)).unionByName(updates.select(*history.columns).withColumn("_new", F.lit(1)))
    row = F.struct(*[c for c in history.columns if c not in keys])
    latest = both.groupBy(*keys).agg(F.max_by(row, F.struct("run_date", "_new")).alias("_row"))
    return latest.select(*keys, "_row.*").select(*history.columns)


def run_bars(bars: DataFrame) -> DataFrame:
    """The bars that each run date delivered, one row per (run_date, ticker, timestamp)."""
    order = F.struct("requested_at", "request_id")
    return (bars.groupBy("run_date", "ticker", "timestamp")
            .agg(*[F.max_by(c, order).alias(c) for c in ("open", "high", "low", "close", "volume")]))


def bar_versions(delivered: DataFrame) -> DataFrame:
    """Every version of each bar, with the run dates that brought and that replaced it.

    ``delivered`` holds the bars of each run date (see ``run_bars``).  A run that
    repeats the values, or has no such bar, starts no version.
    """
    key = Window.partitionBy("ticker", "timestamp").orderBy("run_date")
    values = F.struct("open", "high", "low", "close", "volume")
    changed = delivered.withColumn("_before", F.lag(values).over(key)).where(~values.eqNullSafe(F.col("_before")))
    return changed.select("ticker", "timestamp", "open", "high", "low", "close", "volume", F.col("run_date").alias("valid_from"),
                          F.lead("run_date").over(key).alias("valid_to"))


def daily_returns(history: DataFrame) -> DataFrame:
    """Close-to-close returns per ticker; null when the previous close is 0."""
    w = Window.partitionBy("ticker").orderBy("timestamp")
    prev = F.lag("close").over(w)
    return (history.select("ticker", "timestamp", "close").withColumn("prev_close", prev)
            .where(F.col("prev_close").isNotNull())
            .withColumn("ret", F.when(F.col("prev_close") != 0,
                                      F.col("close").cast("double") / F.col("prev_close").cast("double") - 1)))


def moving_average(history: DataFrame, bars: int = 20) -> DataFrame:
    """Simple moving average of the close over ``bars`` bars, for bars with enough history."""
    w = Window.partitionBy("ticker").orderBy("timestamp").rowsBetween(-(bars - 1), 0)
    return (history.select("ticker", "timestamp",
                           F.avg(F.col("close").cast("double")).over(w).alias(f"sma{bars}"),
                           F.count("close").over(w).alias("_n"))
            .where(F.col("_n") == bars).drop("_n"))


def validate_bars(bars: DataFrame) -> DataFrame:
    """Bars with impossible values and the first reason found."""
    prices = ["open", "high", "low", "close"]
    negative = F.lit(False)
    for c in prices + ["volume"]:
        negative = negative | (F.col(c) < 0)
    reason = (F.when(negative, "negative")
              .when((F.col("open") == 0) & (F.col("volume") > 0), "halt")
              .when((F.col("open") > 0) & (F.col("low") > F.least("open", "close")), "low_above")
              .when((F.col("open") > 0) & (F.col("high") < F.greatest("open", "close")), "high_below"))
    return (bars.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("request_id", "timestamp", "reason"))


def run_status(responses: DataFrame) -> DataFrame:
    """Per (market, run_date): tickers asked, retried, failed on the final attempt, and whether it fails."""
    final = F.struct("attempt", "requested_at", "request_id")
    per_ticker = responses.groupBy("market", "run_date", "ticker").agg(
        F.max_by("status", final).alias("final_status"),
        F.count("*").alias("attempts"))
    return (per_ticker.groupBy("market", "run_date").agg(
        F.count("*").alias("tickers"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(~F.col("final_status").eqNullSafe(200)).alias("failed"))
        .withColumn("fails", F.col("failed") > 0))


def return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of returns per date, with exact counts."""
    r = returns.where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy)
    return (r.groupBy("timestamp").agg(F.count("*").alias("n"), q.alias("q"))
            .select("timestamp", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))
