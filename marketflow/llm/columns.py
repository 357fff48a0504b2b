"""Keeping columns that an operator doesn't know apart from those that it makes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASIDE = "columns set aside"


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def with_others_aside(texts: DataFrame, used: Sequence[str], operator: Callable[[DataFrame], DataFrame],
                      added: Sequence[str] = ()) -> DataFrame:
    """``operator(texts)``, where the operator sees only the ``used`` columns and one that holds the others.

    So no column of ``texts`` can have the name of one that the operator makes.
    Returns the columns of ``texts`` in their order, then those ``added`` by the
    operator, which replace columns of the same name.
    """
    others = [c for c in texts.columns if c not in used]
    packed = F.struct(*map(_named, others)) if others else F.lit(None).cast("string")
    done = operator(texts.select(*map(_named, used), packed.alias(ASIDE)))
    return done.select(*(_named(c) if c in used else F.col(ASIDE).getField(c).alias(c)
                         for c in texts.columns if c not in added), *added)
