-- Request address of every distinct daily-response ticker for the daily, intraday and news
-- endpoints, with the ticker URL-encoded.
WITH t AS (SELECT DISTINCT ticker FROM daily_responses)
SELECT 'daily' AS endpoint, ticker,
       'https://api.example.com/query?function=TIME_SERIES_DAILY&symbol=' || url_encode(ticker) || '&datatype=csv' AS url
FROM t
UNION ALL
SELECT 'intraday', ticker,
       'https://api.example.com/query?function=TIME_SERIES_INTRADAY&symbol=' || url_encode(ticker)
       || '&interval=1min&outputsize=full&datatype=csv'
FROM t
UNION ALL
SELECT 'news', ticker, 'https://api.example.com/query?function=NEWS_SENTIMENT&tickers=' || url_encode(ticker)
FROM t
