"""Column functions built from Spark's built-in expressions (JVM side, codegen-friendly)."""

from marketflow.functions.dates import published_date, published_timestamp
from marketflow.functions.json_fields import string_member, is_json_string
from marketflow.functions.text import (
    cell_ticker,
    strip_edges,
    strip_last_char,
    to_decimal4,
    utf8_text,
)
from marketflow.functions.urls import request_url, url_encode_ticker


def computed_once(df, **columns):
    """``df`` plus ``columns`` evaluated once per row.

    The values come out of a generator (``inline`` of a one-element array),
    so the optimizer cannot copy the expensive expressions into filters
    pushed below them and evaluate them again per condition.
    """
    from pyspark.sql import functions as F

    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


__all__ = [
    "cell_ticker",
    "computed_once",
    "is_json_string",
    "published_date",
    "published_timestamp",
    "request_url",
    "string_member",
    "strip_edges",
    "strip_last_char",
    "to_decimal4",
    "url_encode_ticker",
    "utf8_text",
]
