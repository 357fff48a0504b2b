"""Market-cap ranking pages: ticker code cells, daily top lists, rank history and churn.

A ranking page lists companies in rank order; each code cell is a ``div`` whose
class attribute holds the token ``company-code`` and whose text is
``RANK TICKER``.  Cells are pulled out with one regular expression per page
(no DOM parser), exploded with their page position and read in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions import computed_once
from marketflow.functions.text import cell_ticker

# A div whose class attribute holds the whole token company-code (so
# company-code-legend does not match), in double, single or no quotes.  Group 1
# is the cell's inner HTML up to its own closing div, past divs nested in it.
_CLASS = (r"(?:\"(?:[^\"]*\s)?company-code(?:\s[^\"]*)?\"|'(?:[^']*\s)?company-code(?:\s[^']*)?'"
          r"|company-code(?=[\s>]))")
_INLINE = r"[^<]++|<(?!/?div\b)"
CODE_CELL_PATTERN = (rf"(?is)<div\b[^>]*\sclass\s*=\s*{_CLASS}[^>]*>"
                     rf"((?:{_INLINE}|<div\b[^>]*>(?:{_INLINE})*+</div>)*+)</div>")

TOP_N = 50


def code_cells(pages: DataFrame) -> DataFrame:
    """Every code cell of every 200 page: page columns, position (from 1), ticker or null."""
    cells = F.regexp_extract_all(F.col("html"), F.lit(CODE_CELL_PATTERN), 1)
    exploded = (pages.where(F.col("status") == 200)
                .select("page_id", "market", "run_date", "fetched_at",
                        F.posexplode(cells).alias("pos", "cell")))
    return computed_once(exploded, ticker=cell_ticker(F.col("cell"))).select(
        "page_id", "market", "run_date", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
        "ticker", "cell")


def listing_tickers(pages: DataFrame) -> DataFrame:
    """Read cells: (page_id, market, run_date, position, ticker)."""
    return (code_cells(pages).where(F.col("ticker").isNotNull())
            .select("page_id", "market", "run_date", "position", "ticker"))


def rejected_cells(pages: DataFrame) -> DataFrame:
    """Cells with fewer than two tokens: (page_id, market, run_date, position, cell)."""
    return (code_cells(pages).where(F.col("ticker").isNull())
            .select("page_id", "market", "run_date", "position", "cell"))


def top_n_per_page(tickers: DataFrame, n: int = TOP_N) -> DataFrame:
    """Cells at page positions 1..n; rejected cells use up their position."""
    return tickers.where(F.col("position") <= n)


def chosen_pages(pages: DataFrame) -> DataFrame:
    """Per (market, run_date), the latest 200 page that holds at least one code cell.

    Ties go to the larger page_id.  Challenge pages without cells and failed
    fetches are passed over.
    """
    has_cells = F.col("html").rlike(CODE_CELL_PATTERN)
    cand = pages.where((F.col("status") == 200) & has_cells).select(
        "market", "run_date", "fetched_at", "page_id")
    return cand.groupBy("market", "run_date").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def daily_lists(pages: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first n read cells of each market's chosen page: (market, run_date, rank, ticker)."""
    chosen = chosen_pages(pages).select("page_id")
    page_rows = pages.join(chosen, "page_id", "left_semi")
    return (top_n_per_page(listing_tickers(page_rows), n)
            .select("market", "run_date", F.col("position").alias("rank"), "ticker"))


def rank_history(pages: DataFrame) -> DataFrame:
    """Each listed ticker's rank per market and run date, with the previous run date's rank."""
    chosen = chosen_pages(pages)
    cells = listing_tickers(pages.join(chosen.select("page_id"), "page_id", "left_semi"))
    ranks = cells.groupBy("market", "run_date", "ticker").agg(F.min("position").alias("rank"))
    dates = chosen.select("market", "run_date")
    prev_date = dates.withColumn("prev_date", F.lag("run_date").over(
        Window.partitionBy("market").orderBy("run_date")))
    prev = ranks.select("market", F.col("run_date").alias("prev_date"), "ticker",
                        F.col("rank").alias("prev_rank"))
    return (ranks.join(prev_date, ["market", "run_date"])
            .join(prev, ["market", "prev_date", "ticker"], "left")
            .select("market", "run_date", "ticker", F.col("rank").cast("int").alias("rank"),
                    F.col("prev_rank").cast("int").alias("prev_rank"),
                    (F.col("prev_rank") - F.col("rank")).cast("int").alias("change")))


def list_churn(lists: DataFrame) -> DataFrame:
    """Tickers added to or removed from each market's list versus its previous list date."""
    sets = lists.select("market", "run_date", "ticker").distinct()
    dates = sets.select("market", "run_date").distinct()
    pairs = dates.withColumn("prev_date", F.lag("run_date").over(
        Window.partitionBy("market").orderBy("run_date"))).where(F.col("prev_date").isNotNull())
    later = pairs.join(sets, ["market", "run_date"]).select("market", "run_date", "prev_date", "ticker")
    earlier = pairs.join(sets.withColumnRenamed("run_date", "prev_date"), ["market", "prev_date"]) \
        .select("market", "run_date", "prev_date", "ticker")
    added = later.join(earlier, ["market", "run_date", "prev_date", "ticker"], "left_anti") \
        .withColumn("change", F.lit("added"))
    removed = earlier.join(later, ["market", "run_date", "prev_date", "ticker"], "left_anti") \
        .withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("market", "run_date", "ticker", "change")
