"""News-sentiment documents: flattening, publication dates and article tables.

A news response body is a JSON object whose ``feed`` array holds articles; each
article carries ``ticker_sentiment`` mentions.  Bodies are parsed once into
VARIANT and flattened with higher-order array functions inside each row, so
parsing needs no shuffle and stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.dates import published_timestamp
from marketflow.functions.json_fields import array_member, string_member

STRICT = "strict"
LENIENT = "lenient"


def successful_news(responses: DataFrame) -> DataFrame:
    """News responses with status 200, one row per request_id (copies collapse)."""
    return (responses.where(F.col("status") == 200)
            .dropDuplicates(["request_id"]))


def _article_fields(a: Column, i: Column) -> Column:
    """Raw members of one feed element, read once."""
    return F.struct(
        (i + 1).alias("article"),
        string_member(a, "$.time_published").alias("time_published"),
        string_member(a, "$.url").alias("url"),
        array_member(a, "$.ticker_sentiment").alias("raw_mentions"),
    )


def _typed_article(art: Column) -> Column:
    """Publication time and typed mentions of an article struct."""
    mentions = F.transform(art["raw_mentions"], lambda m, j: F.struct(
        (j + 1).alias("mention"),
        string_member(m, "$.ticker").alias("ticker"),
        string_member(m, "$.ticker_sentiment_label").alias("sentiment"),
        F.try_variant_get(m, "$.relevance_score", "string").alias("relevance_score"),
        F.try_variant_get(m, "$.ticker_sentiment_score", "string").alias("ticker_sentiment_score"),
    ))
    return F.struct(art["article"], published_timestamp(art["time_published"]).alias("published"),
                    art["url"], mentions.alias("mentions"))


def _flag_mentions(art: Column) -> Column:
    """Mark each mention ``ok`` when it has a string ticker and a string label."""
    mentions = F.transform(art["mentions"], lambda m: m.withField(
        "ok", m["ticker"].isNotNull() & m["sentiment"].isNotNull()))
    return art.withField("mentions", mentions)


def _with_cut(art: Column) -> Column:
    """Add ``breaks`` (this article ends its response under the strict rule) and
    ``keep`` (how many of its mentions stay if it does)."""
    first_bad = F.array_position(F.transform(art["mentions"], lambda m: ~m["ok"]), True)
    unreadable = art["published"].isNull() | art["mentions"].isNull()
    keep = F.when(unreadable, F.lit(0)).when(first_bad > 0, (first_bad - 1).cast("int")).otherwise(
        F.size(art["mentions"]))
    return art.withField("keep", keep).withField("breaks", unreadable | (first_bad > 0))


def _parsed_articles(body: Column) -> Column:
    """Feed articles as structs, each stage over the previous stage's elements so no
    JSON accessor is evaluated twice."""
    feed = array_member(F.try_parse_json(body), "$.feed")
    return F.transform(F.transform(F.transform(F.transform(feed, _article_fields), _typed_article),
                                   _flag_mentions), _with_cut)


def _kept_articles(responses: DataFrame, mode: str) -> tuple[DataFrame, Column]:
    """Successful responses with their parsed articles, and those articles as ``mode`` keeps them."""
    ok = responses.where(F.col("status") == 200)
    # Parse once into its own projection; the cut logic below refers to it
    # from inside lambdas and must not re-evaluate the parse per element.
    parsed = ok.select("request_id", F.col("ticker").alias("ticker_asked"), "fetched_at",
                       _parsed_articles(F.col("body")).alias("arts"))
    arts = F.col("arts")
    if mode == STRICT:
        parsed = parsed.withColumn("stop", F.array_position(F.transform(arts, lambda a: a["breaks"]), True))
        stop = F.col("stop")
        kept = F.transform(
            F.filter(arts, lambda a: (stop == 0) | (a["article"] <= stop)),
            lambda a: a.withField("mentions", F.filter(
                a["mentions"],
                lambda m: (a["article"] < stop) | (stop == 0) | (m["mention"] <= a["keep"]))))
    elif mode == LENIENT:
        kept = F.transform(
            F.filter(arts, lambda a: a["published"].isNotNull() & a["mentions"].isNotNull()),
            lambda a: a.withField("mentions", F.filter(a["mentions"], lambda m: m["ok"])))
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'strict' or 'lenient'")
    return parsed, kept


def article_mentions(responses: DataFrame, mode: str = STRICT) -> DataFrame:
    """One row per kept mention of each successful response.

    ``strict``: the first unreadable article (bad publication time) or mention
    (no string ticker or label) ends its response; earlier rows stay.
    ``lenient``: a bad article or mention is skipped alone.  Positions count
    every element either way.  Columns: request_id, ticker_asked, fetched_at,
    article, url, mention, ticker, timestamp, sentiment, relevance_score,
    ticker_sentiment_score.
    """
    parsed, kept = _kept_articles(responses, mode)
    return (parsed.select("request_id", "ticker_asked", "fetched_at", F.explode(kept).alias("a"))
            .select("request_id", "ticker_asked", "fetched_at", "a.article", "a.url",
                    F.col("a.published").cast("date").alias("timestamp"),
                    F.explode("a.mentions").alias("m"))
            .select("request_id", "ticker_asked", "fetched_at", "article", "url",
                    F.col("m.mention").alias("mention"), F.col("m.ticker").alias("ticker"),
                    "timestamp", F.col("m.sentiment").alias("sentiment"),
                    F.col("m.relevance_score").alias("relevance_score"),
                    F.col("m.ticker_sentiment_score").alias("ticker_sentiment_score"))
            # copies of a response collapse only here, so that no exchange carries its body
            .dropDuplicates(["request_id", "article", "mention"]))


def parse_news_sentiment(responses: DataFrame, mode: str = STRICT) -> DataFrame:
    """(request_id, article, mention, ticker, timestamp, sentiment) per kept mention."""
    return article_mentions(responses, mode).select(
        "request_id", "article", "mention", "ticker", "timestamp", "sentiment")


def response_mentions(responses: DataFrame) -> DataFrame:
    """request_id and the strictly parsed mentions of each response that has any, in one array.

    The array is built inside the response's row, so single mentions are neither shuffled nor gathered again.
    """
    parsed, kept = _kept_articles(responses, STRICT)
    mentions = F.transform(F.filter(kept, lambda a: a["mentions"].isNotNull()), lambda a: F.transform(
        a["mentions"], lambda m: F.struct(
            a["article"].alias("article"), m["mention"].alias("mention"), m["ticker"].alias("ticker"),
            a["published"].cast("date").alias("timestamp"), m["sentiment"].alias("sentiment"))))
    # the filter stays behind the aggregate, where it doesn't parse the bodies again
    return (parsed.select("request_id", F.flatten(mentions).alias("mentions"))
            .dropDuplicates(["request_id"]).where(F.size("mentions") > 0))


def published_dates(responses: DataFrame) -> DataFrame:
    """Every feed article of successful responses with its publication time text and date."""
    feed = array_member(F.try_parse_json(F.col("body")), "$.feed")
    return (responses.where(F.col("status") == 200)
            .select("request_id", F.posexplode(feed).alias("pos", "a"))
            .select("request_id", (F.col("pos") + 1).cast("int").alias("article"),
                    string_member(F.col("a"), "$.time_published").alias("time_published"))
            .dropDuplicates(["request_id", "article"])
            .withColumn("published_date", published_timestamp(F.col("time_published")).cast("date")))


def articles(responses: DataFrame) -> DataFrame:
    """Feed articles with a string url, read leniently, one row per occurrence."""
    feed = array_member(F.try_parse_json(F.col("body")), "$.feed")
    return (successful_news(responses)
            .select("request_id", "fetched_at", F.explode(feed).alias("a"))
            .select("request_id", "fetched_at",
                    string_member(F.col("a"), "$.url").alias("url"),
                    F.try_variant_get("a", "$.title", "string").alias("title"),
                    F.try_variant_get("a", "$.source", "string").alias("source"),
                    F.try_variant_get("a", "$.source_domain", "string").alias("source_domain"),
                    published_timestamp(string_member(F.col("a"), "$.time_published")).alias("published"),
                    F.try_variant_get("a", "$.overall_sentiment_score", "double")
                    .alias("overall_sentiment_score"))
            .where(F.col("url").isNotNull()))


def distinct_articles(responses: DataFrame) -> DataFrame:
    """One row per article url: its fields, when it was first seen and in how many responses."""
    occ = articles(responses)
    order = F.struct("fetched_at", "request_id")
    return occ.groupBy("url").agg(
        F.min_by("title", order).alias("title"),
        F.min_by("source", order).alias("source"),
        F.min_by("source_domain", order).alias("source_domain"),
        F.min_by("published", order).alias("published"),
        F.min_by("overall_sentiment_score", order).alias("overall_sentiment_score"),
        F.min("fetched_at").alias("first_seen"),
        F.count_distinct("request_id").alias("responses"),
    )


def source_daily_counts(distinct: DataFrame) -> DataFrame:
    """Distinct articles per source and publication date."""
    return (distinct.where(F.col("published").isNotNull())
            .groupBy("source", F.col("published").cast("date").alias("published_date"))
            .agg(F.count_distinct("url").alias("articles")))


def deduped_mentions(mentions: DataFrame, order_cols: list[Column] | None = None) -> DataFrame:
    """One mention per (url, ticker), from the latest fetched response.

    Ties: larger request_id, then smaller article, then smaller mention.
    """
    latest = F.struct(
        F.col("fetched_at"), F.col("request_id"), (-F.col("article")).alias("na"),
        (-F.col("mention")).alias("nm"))
    cols = ["timestamp", "sentiment", "relevance_score", "ticker_sentiment_score"]
    agg = [F.max_by(c, latest).alias(c) for c in cols]
    return (mentions.where(F.col("url").isNotNull())
            .groupBy("url", "ticker").agg(*agg))


def sentiment_deduped(responses: DataFrame) -> DataFrame:
    """Strictly parsed mentions, one per article url and ticker."""
    return deduped_mentions(article_mentions(responses, STRICT)).select(
        "url", "ticker", "timestamp", "sentiment")


def sentiment_daily_counts(deduped: DataFrame) -> DataFrame:
    """Articles per (ticker, publication date, label)."""
    return deduped.groupBy("ticker", "timestamp", "sentiment").agg(F.count("*").alias("articles"))


def scored_mentions(responses: DataFrame) -> DataFrame:
    """Leniently read mentions, one per (url, ticker), with numeric relevance and score."""
    d = deduped_mentions(article_mentions(responses, LENIENT))
    return (d.withColumn("relevance", _number("relevance_score"))
            .withColumn("score", _number("ticker_sentiment_score")))


def _number(name: str) -> Column:
    """Text as a finite number; null for anything else, NaN and infinity included."""
    value = F.col(name).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def sentiment_score_daily(responses: DataFrame) -> DataFrame:
    """Relevance-weighted mean sentiment score per ticker and publication date."""
    s = scored_mentions(responses).where(
        F.col("relevance").isNotNull() & F.col("score").isNotNull() & (F.col("relevance") > 0))
    return s.groupBy("ticker", "timestamp").agg(
        F.count("*").alias("mentions"),
        (F.sum(F.col("relevance") * F.col("score")) / F.sum("relevance")).alias("score"))


def comention_pairs(deduped: DataFrame) -> DataFrame:
    """Unordered pairs of different tickers named by the same article, with article counts.

    Pairs come from a self-join on url of the distinct (url, ticker) rows, so the
    work is the sum over articles of (tickers per article)^2; articles name a
    handful of tickers.
    """
    t = deduped.select("url", "ticker").where(F.col("ticker").isNotNull()).distinct()
    a = t.select("url", F.col("ticker").alias("ticker_a"))
    b = t.select("url", F.col("ticker").alias("ticker_b"))
    return (a.join(b, "url").where(F.col("ticker_a") < F.col("ticker_b"))
            .groupBy("ticker_a", "ticker_b").agg(F.count("*").alias("articles")))


def ticker_daily_mentions(scored: DataFrame) -> DataFrame:
    """Per ticker and publication date: distinct articles naming it and their mean relevance.

    ``scored`` holds one mention per (url, ticker); mentions whose relevance
    doesn't read as a number still count as articles but not in the mean.
    """
    return scored.groupBy("ticker", "timestamp").agg(
        F.count("*").alias("articles"), F.avg("relevance").alias("mean_relevance"))
