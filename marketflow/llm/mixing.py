"""A training mix in which domains, languages and sources get their target shares.

Weights form a tree: domains, languages within a domain, sources within a
language.  The token budget flows down the tree by weight.  A node takes no more
than its texts hold in the allowed number of epochs; what it can't take goes to
its siblings first, and to other branches only when all of them are full.

Each source then yields the first tokens of a seeded shuffle, repeated over
epochs.  The shuffle is never sorted as a whole: texts get a hash for the epoch,
token counts are summed by ranges of it, and only the range in which the budget
ends is put in order.  What remains is one threshold per source, so choosing
texts needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.session import stored

LEVELS = ("domain", "lang", "source")
#: A text is used at most this often; more repetition teaches a model little.
MAX_EPOCHS = 4
SEED = 20
RANGE_BITS = 12

Weights = dict[tuple[str, ...], float]


def words(text_col: str) -> Column:
    """Number of words, the tokens that budgets count."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(weights: Weights, depth: int) -> Column:
    """The weight of a row's node at ``depth``; 1 for nodes that ``weights`` doesn't name."""
    named = {"\x1f".join(path): w for path, w in weights.items() if len(path) == depth}
    if not named:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for pair in named.items() for x in pair))
    return F.coalesce(F.try_element_at(table, F.concat_ws("\x1f", *LEVELS[:depth])), F.lit(1.0)).cast("double")


def leaf_budgets(leaves: DataFrame, weights: Weights, budget: float, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves`` (levels and ``supply`` in tokens) with their ``budget`` in tokens.

    Nodes of one parent are ordered by capacity per weight.  Those that fill up
    come first, and the rest share what is left by weight.  Weight 0 gives no
    budget, even if siblings can't take all of theirs.
    """
    nodes = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(LEVELS) + 1):
        path, parent = LEVELS[:depth], LEVELS[: depth - 1]
        level = (nodes.groupBy(*path).agg(F.sum(F.col("supply") * F.lit(float(max_epochs))).alias("room"),
                                          F.first("budget").alias("given"))
                 .withColumn("weight", _weight(weights, depth)))
        group = Window.partitionBy(*(parent or [F.lit(0)]))
        order = group.orderBy(F.try_divide("room", "weight").asc_nulls_last(), *path)
        upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("given") - (F.sum("room").over(upto) - F.col("room"))
        fills = F.col("room") * F.sum("weight").over(onward) <= F.col("weight") * left
        level = level.withColumn("full", (F.col("weight") > 0) & fills)
        rest = F.col("given") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(group)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(group)
        share = F.coalesce(F.try_divide(F.col("weight") * rest, open_weight), F.lit(0.0))
        level = level.select(*path, F.when(F.col("full"), F.col("room")).otherwise(share).alias("budget"))
        nodes = nodes.drop("budget").join(level, list(path))
    return nodes


def _shuffled(id_col: str, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), F.col(id_col))


def leaf_thresholds(texts: DataFrame, weights: Weights, share: float, id_col: str = "doc_id",
                    max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """For each leaf: whole ``epochs``, and the hash up to which texts belong to one more epoch.

    ``texts`` has the levels, the id and ``n_tokens``; ``share`` is the budget as
    a share of all tokens.  The text in which a budget ends is included.
    """
    levels = list(LEVELS)
    leaves = stored(texts.groupBy(*levels).agg(F.sum("n_tokens").alias("supply")), "mix-leaves")
    total = leaves.agg(F.sum("supply")).first()[0] or 0
    given = leaf_budgets(leaves, weights, share * total, max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide(F.col("budget") + 0.5, F.col("supply"))), F.lit(0))
    given = stored(given.withColumn("epochs", F.least(epochs, F.lit(max_epochs)).cast("long"))
                   .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("supply"), F.lit(0.0))),
                   "mix-budgets")
    placed = texts.join(given, levels).withColumn("place", _shuffled(id_col, F.col("epochs"), seed))
    placed = placed.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    upto = Window.partitionBy(*levels).orderBy("range")
    ranges = placed.groupBy(*levels, "range", "rest").agg(F.sum("n_tokens").alias("held"))
    ranges = ranges.withColumn("before", F.sum("held").over(upto) - F.col("held"))
    ending = stored(ranges.where("before < rest AND before + held >= rest").select(*levels, "range", "before"), "mix-ends")
    inside = Window.partitionBy(*levels).orderBy("place")
    # rows of one place are chosen together, so they count as one text
    places = placed.join(ending, [*levels, "range"]).groupBy(*levels, "place", "rest", "before").agg(F.sum("n_tokens").alias("n_tokens"))
    last = (places
            .withColumn("sum_before", F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens"))
            .where("sum_before < rest").groupBy(*levels).agg(F.max("place").alias("threshold")))
    return stored(given.join(last, levels, "left").select(*levels, "supply", "budget", "epochs", "threshold"), "mix-thresholds")


def mix(texts: DataFrame, weights: Weights, domain: Column, share: float, id_col: str = "doc_id",
        text_col: str = "text", max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``texts`` with ``copies``, how often each belongs to the mix; rows outside it are left out.

    ``domain`` names the domain of a row.  Null domains, languages and sources
    form a node of their own, ``unknown``.  Texts without words use no budget
    and come with the others of their place in the shuffle; repeated rows share
    a place and are chosen together.  Columns of ``texts`` pass through.
    """
    key = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    key = {name: F.coalesce(column.cast("string"), F.lit("unknown")) for name, column in key.items()}
    narrow = stored(texts.select(F.col(id_col), *(c.alias(n) for n, c in key.items()), words(text_col).alias("n_tokens")),
                    "mix-tokens")
    leaves = leaf_thresholds(narrow, weights, share, id_col, max_epochs, seed)
    leaf = F.struct(*(c.alias(n) for n, c in key.items()))
    chosen = leaves.select(F.struct(*LEVELS).alias("_leaf"), F.col("epochs").alias("_epochs"), F.col("threshold").alias("_threshold"))
    placed = texts.drop("copies").withColumn("_leaf", leaf).join(chosen, "_leaf")
    more = F.coalesce(_shuffled(id_col, F.col("_epochs"), seed) <= F.col("_threshold"), F.lit(False)).cast("long")
    return (placed.withColumn("copies", F.col("_epochs") + more).where("copies > 0")
            .drop("_leaf", "_epochs", "_threshold"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy, without the ``copies`` column."""
    return mixed.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("copies", "_copy")
