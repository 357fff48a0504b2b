"""Top gainers, losers and most active documents, and rankings recomputed from bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.json_fields import array_member
from marketflow.functions.text import strip_last_char

# The three ranked arrays of a movers document, in the order they are landed.
CATEGORIES = ["top_gainers", "top_losers", "most_actively_traded"]
MOVER_FIELDS = ["ticker", "price", "change_amount", "change_percentage", "volume"]
TOP = 20


def _category_items(v) -> F.Column:
    """array<struct<category, items>> of the three arrays (null items when missing)."""
    return F.array(*[F.struct(F.lit(c).alias("category"), array_member(v, f"$.{c}").alias("items"))
                     for c in CATEGORIES])


def mover_items(responses: DataFrame, require_all: bool = True) -> DataFrame:
    """One row per element of each category array of successful documents.

    With ``require_all`` a document missing any of the three arrays gives no
    rows at all; otherwise only the missing array is absent.  Columns: the
    response columns, category, rank (1-based), the raw item and its text fields.
    """
    v = F.try_parse_json(F.col("body"))
    docs = responses.where(F.col("status") == 200).withColumn("_cats", _category_items(v))
    if require_all:
        docs = docs.where(F.forall("_cats", lambda c: c["items"].isNotNull()))
    exploded = (docs.select(*[c for c in responses.columns if c != "body"], F.explode("_cats").alias("_c"))
                .select(*[c for c in responses.columns if c != "body"], F.col("_c.category").alias("category"),
                        F.posexplode("_c.items").alias("pos", "item")))
    return (exploded.withColumn("rank", (F.col("pos") + 1).cast("int")).drop("pos")
            .select("*", *[F.try_variant_get("item", f"$.{f}", "string").alias(f"{f}_text")
                           for f in MOVER_FIELDS]))


def typed_movers(items: DataFrame) -> DataFrame:
    """Typed mover fields; the percentage drops its last character before reading."""
    return (items.withColumn("ticker", F.col("ticker_text"))
            .withColumn("price", F.col("price_text").try_cast("decimal(18,4)"))
            .withColumn("change_amount", F.col("change_amount_text").try_cast("decimal(18,4)"))
            .withColumn("change_percentage",
                        strip_last_char(F.col("change_percentage_text")).try_cast("decimal(18,4)"))
            .withColumn("volume", F.col("volume_text").try_cast("bigint")))


def parse_movers(responses: DataFrame) -> DataFrame:
    """Typed rows of every complete successful movers document."""
    return typed_movers(mover_items(responses)).select(
        "request_id", "market", "run_date", "category", "rank", *MOVER_FIELDS)


def percent_values(responses: DataFrame) -> DataFrame:
    """Each element's percentage text and its value without the last character."""
    items = mover_items(responses, require_all=False)
    return items.select("request_id", "category", "rank",
                        F.col("change_percentage_text"),
                        strip_last_char(F.col("change_percentage_text")).try_cast("decimal(18,4)")
                        .alias("change_percentage"))


def chosen_documents(responses: DataFrame) -> DataFrame:
    """Per (market, run_date), the latest 200 document (ties: larger request_id)."""
    order = F.struct("fetched_at", "request_id")
    ids = (responses.where(F.col("status") == 200).groupBy("market", "run_date")
           .agg(F.max_by("request_id", order).alias("request_id")))
    return responses.join(ids, "request_id", "left_semi")


def document_complete(responses: DataFrame) -> DataFrame:
    """(request_id, market, run_date, complete): whether a document holds all three arrays."""
    v = F.try_parse_json(F.col("body"))
    return responses.select("request_id", "market", "run_date",
                            F.forall(_category_items(v), lambda c: c["items"].isNotNull()).alias("complete"))


def daily_movers(responses: DataFrame) -> DataFrame:
    """Mover rows of each market-date's chosen document: market, run_date, category, rank, fields."""
    return parse_movers(chosen_documents(responses)).drop("request_id")


def recomputed_movers(bars: DataFrame, top: int = TOP) -> DataFrame:
    """Rank listed tickers of each market-date from their latest bar.

    ``bars`` are listed daily bars (market, run_date, ticker, timestamp, open,
    close, volume).  Moves are in basis points of whole cents; the first
    ``top`` per category, ties by ticker.
    """
    # one small row for each market-date; a window would sort and hold all bars instead
    newest = bars.groupBy(F.col("market").alias("_market"), F.col("run_date").alias("_run_date")).agg(F.max("timestamp").alias("_max"))
    same_run = F.col("market").eqNullSafe(F.col("_market")) & F.col("run_date").eqNullSafe(F.col("_run_date"))
    rows = (bars.join(F.broadcast(newest), same_run & (F.col("timestamp") == F.col("_max")), "left_semi")
            .select("market", "run_date", "ticker", "open", "close", "volume").distinct())
    o = F.floor(F.col("open") * 100).cast("bigint")
    c = F.floor(F.col("close") * 100).cast("bigint")
    # integer division truncating toward zero
    moves = (rows.withColumn("o", o).withColumn("c", c).where(F.col("o") > 0)
             .withColumn("bp", F.expr("cast((c - o) * 10000 div o as bigint)")))
    orders = {
        "top_gainers": [F.desc("bp"), F.asc("ticker")],
        "top_losers": [F.asc("bp"), F.asc("ticker")],
        "most_actively_traded": [F.desc("volume"), F.asc("ticker")],
    }
    parts = []
    for cat, order in orders.items():
        w = Window.partitionBy("market", "run_date").orderBy(*order)
        parts.append(moves.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
                     .withColumn("category", F.lit(cat)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("market", "run_date", "category", F.col("rank").cast("int"), "ticker", "bp",
                      (F.col("bp").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("change_percentage"),
                      "volume")


def unknown_tickers(movers: DataFrame, listed: DataFrame) -> DataFrame:
    """Mover items whose ticker no ranking page of that run date lists (null tickers kept)."""
    known = listed.select("run_date", "ticker").where(F.col("ticker").isNotNull()).distinct()
    return (movers.join(known, ["run_date", "ticker"], "left_anti")
            .select("market", "run_date", "category", "rank", "ticker"))
