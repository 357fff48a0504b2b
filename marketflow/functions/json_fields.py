"""Typed access to JSON members through Spark's VARIANT type.

``from_json`` turns any JSON token into text for a string field, so a number
would pass for a ticker.  Reading through VARIANT keeps the JSON type, so a
member counts as text only when it really is a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_string(v: Column, path: str) -> Column:
    """True when the member at ``path`` exists and is a JSON string."""
    member = F.try_variant_get(v, path, "variant")
    return F.coalesce(F.schema_of_variant(member) == F.lit("STRING"), F.lit(False))


def string_member(v: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON string, else null."""
    return F.when(is_json_string(v, path), F.try_variant_get(v, path, "string"))


def array_member(v: Column, path: str) -> Column:
    """The member at ``path`` as an array of VARIANT values; null if it isn't an array."""
    return F.try_variant_get(v, path, "array<variant>")


def parse_json_object(text: Column) -> Column:
    """VARIANT of text that looks like a JSON object, else null.

    Bare codes and other non-object text skip the parser (and its error path)
    altogether; broken objects still come back null.
    """
    return F.when(text.rlike(r"^[ \t\n\r]*\{"), F.try_parse_json(text))
