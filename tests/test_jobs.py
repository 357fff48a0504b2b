"""Jobs land, set aside and report what they should, and return the rows of their definitions."""

from collections import Counter

from pyspark.sql import functions as F

from marketflow.operators import bars as B
from marketflow.plans import landed
from marketflow.plans import queries as Q


def bag(df, *cols):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def report(spark, out, name, schema):
    """A report, which can be empty."""
    rows = spark.read.schema(schema).parquet(f"{out.reports}/{name}")
    return rows.select(*(field.split()[0] for field in schema.split(", ")))


def test_history_and_validation(spark, sf001, scratch):
    assert bag(landed.daily_bars_merge(spark, sf001)) == bag(Q.daily_bars_merge(spark, sf001))
    failing = landed.daily_bar_validation(spark, sf001, scratch)
    assert bag(failing) == bag(Q.daily_bar_validation(spark, sf001))
    kept = spark.read.parquet(f"{scratch}/bars")
    assert B.validate_bars(kept).count() == 0
    assert kept.count() == Q.parse_daily_bars(spark, sf001).join(failing, ["request_id", "timestamp"], "left_anti").count()
    assert kept.where(F.col("run_date").isNull()).count() == 0
