"""Publication times of news articles, read without any time-zone shift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# News feeds stamp articles as yyyyMMdd'T'HHmmss, e.g. 20230802T153000.
PUBLISHED_PATTERN = r"^[0-9]{8}T[0-9]{6}\z"


def published_timestamp(text: Column) -> Column:
    """``yyyyMMdd'T'HHmmss`` text as a zone-less timestamp; null unless it reads exactly."""
    iso = F.concat_ws(
        "",
        F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"),
        F.substring(text, 7, 2), F.lit(" "), F.substring(text, 10, 2), F.lit(":"),
        F.substring(text, 12, 2), F.lit(":"), F.substring(text, 14, 2),
    )
    return F.when(text.rlike(PUBLISHED_PATTERN), iso.try_cast("timestamp_ntz"))


def published_date(text: Column) -> Column:
    """The calendar date of a publication time (20260802T235959 -> 2026-08-02)."""
    return published_timestamp(text).cast("date")
