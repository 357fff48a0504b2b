"""Physical plans: broadcast lookups, no Python in the hot path, pruned and filtered scans."""

import re

from marketflow.operators.movers import recomputed_movers
from marketflow.plans import queries as Q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(Q.message_ticker_hourly_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas and all("key" not in s and "topic" not in s for s in schemas)


def test_status_filter_reaches_the_scan(spark, sf001):
    p = plan(Q.parse_news_sentiment(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status,200\)", p)


def test_parsing_runs_in_generated_code(spark, sf001):
    # adaptive plans add code generation per stage at run time; look at the static plan
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(Q.parse_daily_bars(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    body = [line for line in p.splitlines() if "Generate" in line or "Project" in line]
    assert body and all(line.lstrip(" :+-").startswith("*(") for line in body)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_news_bodies_are_parsed_before_any_exchange(spark, sf001):
    import re

    from marketflow.plans.queries import parse_news_sentiment

    plan = parse_news_sentiment(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above_copies = plan.split("Aggregate", 1)[1].splitlines()[0]
    assert not re.search(r"\bbody#", above_copies)


def test_poll_health_shuffles_no_bodies(spark, sf001):
    text = plan(Q.poll_health_report(spark, sf001))
    exchanged = text.split("Exchange hashpartitioning(request_id", 1)[1].splitlines()[1]
    assert "Aggregate" in exchanged and "body#" not in exchanged


def test_minute_bar_queries_shuffle_no_bodies(spark, sf001):
    for query in (Q.parse_intraday_bars, Q.intraday_poll_bars, Q.intraday_bars_deduped, Q.intraday_bar_revisions):
        explain = spark.sparkContext._jvm.PythonSQLUtils.explainString
        plan = explain(query(spark, sf001)._jdf.queryExecution(), "formatted")
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan)
        assert shuffled and not any("body" in columns for columns in shuffled)


def test_latest_bars_are_found_without_sorting_all_bars(spark):
    bars = spark.sql("SELECT * FROM VALUES (null, date'2026-03-02', 'A', date'2026-02-26', 1.0, 2.0, 5L), "
                     "(null, date'2026-03-02', 'A', date'2026-02-27', 1.0, 3.0, 6L), (null, date'2026-03-02', 'B', date'2026-02-26', 1.0, 9.0, 7L) "
                     "AS t(market, run_date, ticker, timestamp, open, close, volume)").selectExpr("* EXCEPT (market)", "cast(market as string) market")
    movers = recomputed_movers(bars)
    assert not re.search(r"Window \[max\(timestamp", plan(movers))
    assert {(r.category, r.ticker, r.bp) for r in movers.collect()} == {
        (c, "A", 20000) for c in ("top_gainers", "top_losers", "most_actively_traded")}
