"""Named queries that land datasets and read them back, each into a fresh shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import bars as B
from marketflow.plans import daily as D
from marketflow.plans import queries as Q
from marketflow.session import run_folder, stored
from marketflow.sinks import files, landing
from marketflow.sources.recorded import load_table


def write_ticker_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ticker lists landed as text files per run date and market, read back by line."""
    root = run_folder(spark, "ticker_lists")
    landing.write_ticker_lists(Q.ticker_list_job(spark, data_dir), root)
    return landing.read_ticker_lists(spark, root)


def write_daily_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars landed as CSV per run date and market (header-only when empty), read back."""
    root = run_folder(spark, "daily_snapshots")
    pages = load_table(spark, data_dir, "listing_pages")
    landing.write_bar_snapshots(Q.daily_bars_job(spark, data_dir),
                                pages.select("run_date", "market").distinct(), root)
    return landing.read_bar_snapshots(spark, root)


def archive_raw_movers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful movers document archived as one JSON line, read back."""
    root = run_folder(spark, "raw_movers")
    landing.write_raw_movers(load_table(spark, data_dir, "movers_responses"), root)
    return landing.read_raw_movers(spark, root)


def write_movers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movers landed as one CSV per run date, market and category, read back in rank order."""
    root = run_folder(spark, "movers_by_category")
    landing.write_movers_by_category(Q.movers_job(spark, data_dir), root)
    return landing.read_movers_by_category(spark, root)


def write_table_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed daily bars written in each format (overwrite, then append), read back."""
    root = run_folder(spark, "table_formats")
    bars = Q.parse_daily_bars(spark, data_dir)
    parts = []
    for fmt in files.FORMATS:
        path = f"{root}/{fmt}"
        files.write_table(bars, path, fmt, mode="overwrite", options=files.COMPACT[fmt])
        files.write_table(bars, path, fmt, mode="append", options=files.COMPACT[fmt])
        back = files.read_table(spark, path, fmt, bars.schema)
        parts.append(back.select(F.lit(fmt).alias("format"), *bars.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Options of the CSV options check; an empty value is dropped, so the default quote applies.
CSV_OPTIONS = {"sep": ";", "header": "true", "nullValue": "NA", "compression": "gzip", "quote": ""}


def write_csv_with_options(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Parsed movers written as CSV with caller options (empty ones dropped), read back with them."""
    options = CSV_OPTIONS if options is None else options
    root = run_folder(spark, "csv_options")
    movers = Q.parse_market_movers(spark, data_dir)
    files.write_table(movers, root, "csv", mode="overwrite", options=options)
    return files.read_table(spark, root, "csv", movers.schema, options)


def daily_ingest_job(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """One run date's daily load (the latest present by default); the bars it landed."""
    run_date = run_date or D.latest_run_date(spark, data_dir)
    out = D.daily_ingest(spark, data_dir, [run_date])
    return D.landed_bars(spark, out, [run_date])


def daily_ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily load for every run date present; the bars landed for all of them."""
    out = D.daily_ingest(spark, data_dir, D.all_run_dates(spark, data_dir))
    return D.landed_bars(spark, out)


def ingest_trigger_request(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """A manual request for one run date (the latest by default); the answer as one row."""
    run_date = run_date or D.latest_run_date(spark, data_dir)
    answer = D.trigger_ingestion(spark, data_dir, {"run_date": str(run_date)})
    return spark.createDataFrame(
        [(answer["run_date"], answer["status"], answer["message"], answer["bars"], answer["landed"])],
        "run_date string, status int, message string, bars bigint, landed string")


def ticker_list_job(spark: SparkSession, data_dir: str, out: D.DailyLanding | None = None) -> DataFrame:
    """Land every market's ticker lists and report rejected cells; the lists with their page ranks."""
    pages = load_table(spark, data_dir, "listing_pages")
    D.land_lists(pages, D.all_run_dates(spark, data_dir), out or D.DailyLanding(run_folder(spark, "ticker_list_job")))
    return Q.ticker_list_job(spark, data_dir)


def daily_bars_job(spark: SparkSession, data_dir: str, out: D.DailyLanding | None = None) -> DataFrame:
    """Land the daily bars of every list; rejected lines and unanswered entries are reported. The landed bars."""
    out = out or D.DailyLanding(run_folder(spark, "daily_bars_job"))
    market_dates = load_table(spark, data_dir, "listing_pages").select("run_date", "market").distinct()
    D.land_bars(Q.ticker_list_job(spark, data_dir), market_dates, load_table(spark, data_dir, "daily_responses"),
                D.all_run_dates(spark, data_dir), out)
    return D.landed_bars(spark, out)


def movers_job(spark: SparkSession, data_dir: str, out: D.DailyLanding | None = None) -> DataFrame:
    """Archive the raw movers documents and land complete ones by category; the landed rows."""
    out = out or D.DailyLanding(run_folder(spark, "movers_job"))
    D.land_movers(load_table(spark, data_dir, "movers_responses"), D.all_run_dates(spark, data_dir), out)
    return landing.read_movers_by_category(spark, out.movers)


def daily_bars_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs' daily bars merged into a persistent history; the table."""
    return D.merge_daily_history(spark, data_dir, run_folder(spark, "daily_bars_merge")).select(
        "ticker", "timestamp", "open", "high", "low", "close", "volume", "run_date", "request_id")


def daily_bar_validation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Set impossible bars apart: failing rows go to ``quarantine``, all others to ``bars``. The failing rows."""
    root = root or run_folder(spark, "daily_bar_validation")
    bars = stored(Q.parse_daily_bars(spark, data_dir), "daily-bars")
    failing = B.validate_bars(bars)
    failing.write.mode("overwrite").parquet(f"{root}/quarantine")
    failing = spark.read.schema(failing.schema).parquet(f"{root}/quarantine")
    passed = bars.join(failing, ["request_id", "timestamp"], "left_anti").select(*bars.columns)
    passed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{root}/bars")
    return failing
