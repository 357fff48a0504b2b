"""Writing and reading tables as Parquet, Avro, CSV or JSON on any Hadoop-compatible path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Output formats and the data source each one is written with.  Avro ships
# with Spark as an external module; its class name resolves where the short
# name does not.
FORMATS = {
    "parquet": "parquet",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "csv": "csv",
    "json": "json",
}
#: Writer options that keep large tables small on disk; readers need none of them.
COMPACT = {
    "parquet": {"compression": "zstd"},
    "avro": {"compression": "zstandard"},
    "csv": {"compression": "gzip"},
    "json": {"compression": "gzip"},
}
#: Folders that a task of a partitioned write fills at the same time.  Only with more of them are its rows sorted.
OPEN_FOLDERS = 32
MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


def source_name(fmt: str) -> str:
    """The data source for ``fmt``; an unknown format raises before anything is written."""
    try:
        return FORMATS[fmt.lower()]
    except KeyError:
        raise ValueError(f"unsupported output format {fmt!r}; use one of {sorted(FORMATS)}") from None


def clean_options(options: dict | None) -> dict[str, str]:
    """Writer options without those given an empty value (None or '')."""
    return {k: str(v) for k, v in (options or {}).items() if v is not None and str(v) != ""}


def write_table(df: DataFrame, path: str, fmt: str, mode: str = "append",
                options: dict | None = None, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` as ``fmt``; partitioned writes replace only the partitions written."""
    source = source_name(fmt)
    if mode not in MODES:
        raise ValueError(f"unsupported save mode {mode!r}")
    writer = df.write.format(source).mode(mode).options(**clean_options(options))
    if fmt.lower() == "csv" and "header" not in (options or {}):
        writer = writer.option("header", "true")
    if partition_by:
        df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS))
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str, schema=None,
               options: dict | None = None) -> DataFrame:
    """Read a table written by :func:`write_table` back with an explicit schema."""
    source = source_name(fmt)
    reader = spark.read.format(source).options(**clean_options(options))
    if fmt.lower() == "csv" and "header" not in (options or {}):
        reader = reader.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
