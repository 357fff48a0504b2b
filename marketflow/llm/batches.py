"""Python batches sized for whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows handed to a Python worker at once. Texts hold kilobytes each, so Spark's
#: default of 10,000 rows would take hundreds of megabytes per worker.
ROWS = 200


def small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, with the session set to hand over at most ``ROWS`` rows at once."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(texts.sparkSession.conf.get(key)) <= ROWS:
        texts.sparkSession.conf.set(key, str(ROWS))
    return texts
