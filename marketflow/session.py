"""Session construction and shared-folder helpers.

Jobs that land files or keep streaming checkpoints write below the folder the
cluster names in ``spark.checkpoint.dir``; every run takes a fresh sub-folder
so nothing has to be removed between runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the engine is tuned for.  Adaptive execution re-plans joins from
# runtime sizes (broadcast when a side turns out small, split skewed
# partitions), and the session clock is UTC so no zone shift touches dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # let Spark remove the checkpoint files of frames that are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "marketflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store prefix)")
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/marketflow/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder as the RDD checkpoint folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    This cuts the lineage: later steps read the files, so neither a second use
    nor a lost executor computes ``df`` again.  The files stay until the folder
    is cleared, because the returned frame reads them lazily.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
