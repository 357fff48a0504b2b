"""Minute-poll stream: a poll's one-minute bars are appended when all its calls are in, unless one failed.

The calls of a poll can arrive in several micro-batches.  Each is held back
until a later poll has begun; the poll is then landed whole or, after a failed
call, not at all.  What is held travels from batch to batch in one of two
folders beside the table, so a batch that is repeated after a restart finds what
it found before, and overwrites what it wrote.

With ``dedupe`` a bar that an earlier poll landed is not appended again.  The
table itself is the record of seen bars, so it survives restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.bars import BAR_CELLS, INTRADAY, parse_intraday_bars, rejected_lines
from marketflow.operators.intraday import first_bars, without_void_polls
from marketflow.operators.responses import utc_date
from marketflow.sinks.files import read_table, source_name, write_table
from marketflow.sinks.versions import VersionedTable

POLL_BAR_COLUMNS = ["poll_id", "ticker", *BAR_CELLS]
POLL_BAR_SCHEMA = ("poll_id bigint, ticker string, timestamp timestamp_ntz, open decimal(18,4), high decimal(18,4), "
                   "low decimal(18,4), close decimal(18,4), volume bigint, poll_date date, landing bigint")
ALERT_SCHEMA = ("ticker string, timestamp timestamp_ntz, close decimal(18,4), prev_close decimal(18,4), change double, "
                "poll_id bigint")
# Given to the reader, since a stop during the first write leaves a folder without files.
STATE_SCHEMA = "batch_id bigint, upto bigint, slot int"
CALL_COLUMNS = ["request_id", "poll_id", "polled_at", "ticker", "status", "body"]
ALERT_MINUTES = 5


def _written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns; None if nothing was ever written there."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class PollTable:
    """Bars at ``path`` in a folder for each poll date, appended by a stream of poll responses.

    A poll is complete once a call has come of the ``hold``-th poll after it; calls
    that come still later are only noted in ``<path>_late``.  Lines that are no bars go to
    ``quarantine``.  ``options`` are those of the writer; empty ones are dropped.
    """

    def __init__(self, path: str, quarantine: str | None = None, dedupe: bool = False, fmt: str = "parquet",
                 options: dict | None = None, hold: int = 1, alert_share: float | None = None):
        source_name(fmt)  # refuses an unknown format
        self.path, self.quarantine, self.dedupe, self.fmt, self.options, self.hold = path, quarantine, dedupe, fmt, options, hold
        self.alert_share = alert_share

    def bars(self, spark: SparkSession) -> DataFrame:
        """All landed bars with their poll_date and landing; no rows before the first one."""
        landed = _written(lambda: read_table(spark, self.path, self.fmt, POLL_BAR_SCHEMA, self.options))
        if landed is None:
            landed = spark.createDataFrame([], POLL_BAR_SCHEMA)
        merged = VersionedTable(spark, f"{self.path}_merged")
        if not (versions := merged.versions()):
            return landed
        return merged.current().select(*landed.columns).unionByName(landed.where(F.col("landing") > versions[-1]))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts raised so far."""
        raised = _written(lambda: spark.read.schema(ALERT_SCHEMA).parquet(f"{self.path}_alerts"))
        return spark.createDataFrame([], ALERT_SCHEMA) if raised is None else raised.drop("landing")

    def land_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch: land polls that are complete now, and hold the rest."""
        spark = batch.sparkSession
        upto, held = self._held(spark, batch_id - 1)
        calls = batch.select(*CALL_COLUMNS)
        fresh = calls if upto is None else calls.where(F.col("poll_id") > upto)
        if upto is not None:
            late = calls.where(F.col("poll_id") <= upto).drop("body")
            late.write.mode("overwrite").parquet(f"{self.path}_late/batch_id={batch_id}")
        waiting = fresh if held is None else held.unionByName(fresh)
        newest = waiting.agg(F.max("poll_id")).first()[0]
        complete = upto if newest is None else max(newest - self.hold, upto if upto is not None else newest - self.hold)
        if newest is not None:
            self._land(waiting.where(F.col("poll_id") <= complete), 2 * batch_id)
            waiting = waiting.where(F.col("poll_id") > complete)
        self._hold(waiting, complete, batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Land the polls still held, at the end of the input.

        If the stream was stopped after a batch had landed its polls but before it noted so, some of
        the held polls are in the table already.  Then nothing is done, and the restarted stream repeats that batch.
        """
        state = _written(lambda: spark.read.schema(STATE_SCHEMA).parquet(f"{self.path}_held/state"))
        last = state.agg(F.max("batch_id")).first()[0] if state is not None else None
        if last is None:
            return
        if not self.bars(spark).where(F.col("landing") > 2 * last + 1).isEmpty():
            return
        upto, held = self._held(spark, last)
        newest = held.agg(F.max("poll_id")).first()[0]
        if newest is not None:
            self._land(held, 2 * last + 1)
            self._hold(held.where("false"), newest, last)

    def _held(self, spark: SparkSession, batch_id: int) -> tuple[int | None, DataFrame | None]:
        """The last poll that was complete after a batch, and the calls held by then."""
        slot = batch_id % 2
        state = _written(lambda: spark.read.schema(STATE_SCHEMA).parquet(f"{self.path}_held/state"))
        found = state.where((F.col("slot") == slot) & (F.col("batch_id") == batch_id)).first() if state is not None else None
        if found is None:
            return None, None
        return found.upto, spark.read.parquet(f"{self.path}_held/calls/slot={slot}")

    def _hold(self, calls: DataFrame, upto: int | None, batch_id: int) -> None:
        slot = batch_id % 2
        calls.write.mode("overwrite").parquet(f"{self.path}_held/calls/slot={slot}")
        state = calls.sparkSession.createDataFrame([(batch_id, upto)], "batch_id bigint, upto bigint")
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.path}_held/state/slot={slot}")

    def _land(self, calls: DataFrame, landing: int) -> None:
        spark = calls.sparkSession
        # one id for each minute of polling, so a year of them is a few megabytes
        polls = calls.groupBy("poll_id").agg(utc_date(F.min("polled_at")).alias("poll_date"))
        kept = without_void_polls(calls)
        first = None
        if self.dedupe:  # copies of a response bring no other first bars
            first = first_bars(parse_intraday_bars(kept, collapse=False)).select(*POLL_BAR_COLUMNS).persist()
            bars = self._unseen(first, landing)
        else:
            bars = parse_intraday_bars(kept).select(*POLL_BAR_COLUMNS)
        try:
            bars = bars.join(F.broadcast(polls), "poll_id").withColumn("landing", F.lit(landing).cast("bigint"))
            write_table(bars, self.path, self.fmt, "overwrite", self.options, ["poll_date", "landing"])
        finally:
            if first is not None:
                first.unpersist()
        if self.quarantine:  # reading the lines again costs less than keeping all of them
            rejected_lines(kept, INTRADAY).write.mode("overwrite").parquet(f"{self.quarantine}/landing={landing}")
        if self.alert_share is not None:
            self._alert(spark, landing)

    def _near(self, spark: SparkSession, bars: DataFrame, landing: int, minutes: int = 0) -> DataFrame | None:
        """Bars of earlier landings within the time that ``bars`` span, give or take some minutes."""
        low, high = bars.agg(F.min("timestamp"), F.max("timestamp")).first()
        if low is None:
            return None
        reach = F.expr(f"INTERVAL {minutes} MINUTES")
        low, high = (F.lit(str(t)).cast("timestamp_ntz") for t in (low, high))
        return self.bars(spark).where((F.col("landing") < landing) & F.col("timestamp").between(low - reach, high + reach))

    def _unseen(self, bars: DataFrame, landing: int) -> DataFrame:
        seen = self._near(bars.sparkSession, bars, landing)
        return bars if seen is None else bars.join(seen.select("ticker", "timestamp"), ["ticker", "timestamp"], "left_anti")

    def _alert(self, spark: SparkSession, landing: int) -> None:
        """Raise the alerts that the bars of a landing complete, whichever bar of a pair came first."""
        new = self.bars(spark).where(F.col("landing") == landing)
        earlier = self._near(spark, new, landing, ALERT_MINUTES)
        if earlier is None:
            return
        both = new.unionByName(earlier)
        pairs = price_moves(both, self.alert_share).where(F.greatest("landing", "prev_landing") == landing)
        pairs.drop("landing", "prev_landing").write.mode("overwrite").parquet(f"{self.path}_alerts/landing={landing}")


def price_moves(bars: DataFrame, share: float, minutes: int = ALERT_MINUTES) -> DataFrame:
    """Bars whose close differs by ``share`` or more from the same ticker's close exactly some minutes before."""
    later = bars.select("ticker", "timestamp", "close", "poll_id", "landing")
    before = bars.where("close > 0").select(
        "ticker", (F.col("timestamp") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("timestamp"), F.col("close").alias("prev_close"),
        F.col("poll_id").alias("prev_poll_id"), F.col("landing").alias("prev_landing"))
    moved = F.abs(F.col("close") - F.col("prev_close")) >= F.lit(Decimal(str(share))) * F.col("prev_close")
    return later.join(before, ["ticker", "timestamp"]).where(moved).select(
        "ticker", "timestamp", "close", "prev_close",
        (F.col("close").cast("double") / F.col("prev_close").cast("double") - 1).alias("change"),
        F.greatest("poll_id", "prev_poll_id").alias("poll_id"), "landing", "prev_landing")


def merge_landings(spark: SparkSession, table: PollTable, rows_per_file: int = 5_000_000) -> int | None:
    """Merge the files of a poll table into few large ones; returns the last landing merged, None if there is none.

    The merged copy counts once it is complete, and readers then leave out the
    landings it holds, so a run that breaks off changes nothing.  Later landings are read
    beside it until the next run.  The stream may go on before and after, but
    not during the run.  Merged landings stay on disk for readers that have begun.
    """
    bars = table.bars(spark)
    last, rows = bars.agg(F.max("landing"), F.count("*")).first()
    if last is None:
        return None
    # each task reads many small files and writes one, without a shuffle
    return VersionedTable(spark, f"{table.path}_merged").replace(bars.coalesce(rows // rows_per_file + 1), last)


def start_intraday_poll_stream(responses: DataFrame, table: PollTable, checkpoint: str, trigger: dict | None = None,
                               query_name: str | None = "intraday_poll_stream"):
    """Start landing minute-poll bars from a stream of poll responses.

    The newest poll stays held until a later one begins or ``table.finish`` is called.
    """
    writer = responses.writeStream.foreachBatch(table.land_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_poll_bars(spark: SparkSession, path: str) -> DataFrame:
    """Landed minute-poll bars of a Parquet table."""
    return PollTable(path).bars(spark).select(*POLL_BAR_COLUMNS)
