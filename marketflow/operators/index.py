"""Markets as a whole: an equal-weight index of each top list, and how its tickers' returns move together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_SUMS = ["days", "x", "y", "xx", "yy", "xy"]
PAIR_ENDS = ["low_x", "low_y", "high_x", "high_y"]


def market_index(lists: DataFrame, returns: DataFrame, start: float = 100.0) -> DataFrame:
    """Each market's index: on every date the mean return of the list then in force, and the level it leads to.

    ``lists`` has market, run_date and ticker; a list is in force from its run date
    until the next one's.  Members without a return on a date are left out of the mean.
    """
    lists = lists.select("market", F.col("run_date").alias("list_date"), "ticker").distinct()
    priced = returns.where(F.col("ret").isNotNull()).select("ticker", "timestamp", "ret")
    last_date = priced.agg(F.max("timestamp")).first()[0]
    sizes = lists.groupBy("market", "list_date").agg(F.count("*").alias("members"))
    following = F.lead("list_date").over(Window.partitionBy("market").orderBy("list_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_date).cast("date"))
    # a row for each day that a list is in force turns the search for it into an equality join
    days = (sizes.withColumn("until", until).where(F.col("list_date") <= F.col("until"))
            .select("market", "list_date", "members", F.explode(F.sequence("list_date", "until")).alias("timestamp")))
    daily = (days.join(lists, ["market", "list_date"]).join(priced, ["ticker", "timestamp"])
             .groupBy("market", "timestamp", "list_date", "members")
             .agg(F.count("*").alias("priced"), F.avg("ret").alias("ret")))
    so_far = Window.partitionBy("market").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("level", F.lit(start) * F.product(F.col("ret") + 1).over(so_far))


def _pair_sums(key: tuple, table: pa.Table) -> pa.Table:
    """Sums over one market and year for every two tickers, over the dates that both have a return on."""
    tickers, column = np.unique(table["ticker"].to_numpy(), return_inverse=True)
    _, row = np.unique(table["timestamp"].to_numpy(), return_inverse=True)
    ret = np.zeros((row.max() + 1, len(tickers)))
    has = np.zeros_like(ret)
    ret[row, column], has[row, column] = table["ret"].to_numpy(), 1
    a, b = np.triu_indices(len(tickers), 1)
    days, x, xx, xy = has.T @ has, ret.T @ has, (ret**2).T @ has, ret.T @ ret
    met = days[a, b] > 0
    a, b = a[met], b[met]
    low, high = np.full_like(days, np.inf), np.full_like(days, -np.inf)
    for r, h in zip(ret, has.astype(bool)):  # of each ticker (row) on the dates of each other (column)
        low[np.ix_(h, h)] = np.minimum(low[np.ix_(h, h)], r[h, None])
        high[np.ix_(h, h)] = np.maximum(high[np.ix_(h, h)], r[h, None])
    values = [days[a, b], x[a, b], x[b, a], xx[a, b], xx[b, a], xy[a, b], low[a, b], low[b, a], high[a, b], high[b, a]]
    names = [pa.array([key[0].as_py()] * len(a), pa.string()), pa.array(tickers[a], pa.string()), pa.array(tickers[b], pa.string())]
    return pa.table([*names, *map(pa.array, values)], ["market", "ticker_a", "ticker_b", *PAIR_SUMS, *PAIR_ENDS])


def return_correlations(lists: DataFrame, returns: DataFrame) -> DataFrame:
    """For every two tickers on a market's latest list, the correlation of their returns on common dates.

    Sums for all pairs are matrix products over one market and year at a time;
    Spark then adds up the years.  ``corr`` is null where one of the two never changes.
    """
    latest = lists.groupBy("market").agg(F.max("run_date").alias("run_date"))
    listed = lists.join(latest, ["market", "run_date"], "left_semi").select("market", "ticker").distinct()
    rows = listed.join(returns.where(F.col("ret").isNotNull()), "ticker").select("market", F.year("timestamp").alias("year"), "timestamp", "ticker", "ret")
    schema = "market string, ticker_a string, ticker_b string, " + ", ".join(f"{c} double" for c in PAIR_SUMS + PAIR_ENDS)
    years = rows.groupBy("market", "year").applyInArrow(_pair_sums, schema)
    total = years.groupBy("market", "ticker_a", "ticker_b").agg(
        *(F.sum(c).alias(c) for c in PAIR_SUMS), *((F.min if c.startswith("low") else F.max)(c).alias(c) for c in PAIR_ENDS))
    n, x, y, xx, yy, xy = map(F.col, PAIR_SUMS)
    varied = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    spread = F.sqrt((n * xx - x * x) * (n * yy - y * y))
    return total.select("market", "ticker_a", "ticker_b", n.cast("bigint").alias("days"),
                        F.when(varied, F.try_divide(n * xy - x * y, spread)).alias("corr"))
