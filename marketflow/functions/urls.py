"""Request addresses of the market-data service endpoints.

The access key is added by the transport at fetch time and never stored in a
column, so response tables and logs stay free of credentials.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query strings of the service endpoints; {T} is the URL-encoded ticker.
ENDPOINT_QUERIES = {
    "daily": "function=TIME_SERIES_DAILY&symbol={T}&datatype=csv",
    "intraday": "function=TIME_SERIES_INTRADAY&symbol={T}&interval=1min&outputsize=full&datatype=csv",
    "news": "function=NEWS_SENTIMENT&tickers={T}",
    "movers": "function=TOP_GAINERS_LOSERS",
}
# The page that ranks a market's companies; {M} is the market's code in small letters.
RANKING_URL = "https://caps-ranking.example/markets/{M}/by-market-cap/"


def url_encode_ticker(ticker: Column) -> Column:
    """Percent-encode a ticker; letters, digits, '.', '-', '_' and '~' stay.

    ``url_encode`` follows form encoding (space as '+', '~' escaped), so those
    two are put right afterwards.
    """
    encoded = F.url_encode(ticker)
    return F.replace(F.replace(F.replace(encoded, F.lit("+"), F.lit("%20")),
                               F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def request_url(base: str, endpoint: str, ticker: Column | None = None) -> Column:
    """``base?query`` for one endpoint, with the ticker filled in."""
    template = ENDPOINT_QUERIES[endpoint]
    head, sep, tail = template.partition("{T}")
    parts = [F.lit(f"{base}?{head}")]
    if sep:
        parts += [url_encode_ticker(ticker), F.lit(tail)]
    return F.concat(*parts)


def endpoint_url(base: str, ranking: str = RANKING_URL) -> Column:
    """The address of each row's request, from its ``endpoint``, ``ticker`` and ``market``."""
    url = F.when(F.col("endpoint") == "listing", F.replace(F.lit(ranking), F.lit("{M}"), F.lower("market")))
    for endpoint in ENDPOINT_QUERIES:
        url = url.when(F.col("endpoint") == endpoint, request_url(base, endpoint, F.col("ticker")))
    return url
