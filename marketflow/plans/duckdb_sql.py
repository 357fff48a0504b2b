"""DuckDB SQL stating what some named queries return, over views named after the tables.

Each file in ``sql/`` is named for what it computes; ``QUERY_SQL`` maps the
named query it describes to it.  The test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

QUERY_SQL = {
    "error_status_check": "daily_run_status.sql",
    "poll_health_report": "poll_health.sql",
    "void_failed_polls": "kept_poll_responses.sql",
    "skip_failed_responses": "successful_news_responses.sql",
    "unify_responses": "unified_responses.sql",
    "fetch_failure_rates": "call_failure_rates.sql",
    "parse_listing_tickers": "listing_code_cells.sql",
    "ticker_list_job": "daily_ticker_lists.sql",
    "top_n_tickers_per_page": "first_cells_per_page.sql",
    "ticker_rank_history": "rank_history.sql",
    "watchlist_churn": "list_churn.sql",
    "movers_job": "daily_mover_rows.sql",
    "mover_percent_values": "mover_percentages.sql",
    "published_date_parse": "article_publication_dates.sql",
    "news_articles_distinct": "distinct_articles.sql",
    "request_urls": "request_addresses.sql",
}


def query_sql(name: str) -> str:
    return (SQL_DIR / QUERY_SQL[name]).read_text()


def all_query_sql() -> dict[str, str]:
    return {name: query_sql(name) for name in QUERY_SQL}
