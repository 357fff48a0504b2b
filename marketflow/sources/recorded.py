"""Recorded input tables, read as Parquet from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDED_TABLES = (
    "listing_pages",
    "watchlist_files",
    "daily_responses",
    "intraday_responses",
    "movers_responses",
    "news_responses",
    "ticker_messages",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Session setting: over how many tasks the rows of a table are dealt out after its scan.  Worth setting
#: where a table is one small file, which scans as one task; unset, the splits of the files decide.
READ_TASKS = "spark.marketflow.readTasks"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one recorded table."""
    table = spark.read.parquet(table_path(data_dir, name))
    tasks = spark.conf.get(READ_TASKS, None)
    return table.repartition(int(tasks)) if tasks else table


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern a file stream can watch for the table.

    A table stored as one Parquet file is matched by a one-file glob, so the
    file source treats its parent as the base folder; a table stored as a
    folder of files is watched as it is.
    """
    path = table_path(data_dir, name)
    return path[:-1] + "[t]"
