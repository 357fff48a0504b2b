"""marketflow: a PySpark engine for market-data ingestion and analytics.

Raw web responses (ranking pages, price-series CSV, movers and news JSON) and a
ticker-request message stream are turned into typed tables with DataFrame
operations, landed as date-partitioned files, and analysed further.  Every
operator is a function from DataFrames to a DataFrame so the same logic serves
the daily batch job, backfills and the Structured Streaming jobs.
"""

__version__ = "0.1.0"
