-- The five response tables gathered into one.
SELECT 'listing' AS endpoint, page_id AS request_id, market, NULL::VARCHAR AS ticker,
       fetched_at AS requested_at, status, html AS body, 1 AS attempt
FROM listing_pages
UNION ALL
SELECT 'daily', request_id, market, ticker, requested_at, status, body, attempt FROM daily_responses
UNION ALL
SELECT 'intraday', request_id, NULL, ticker, polled_at, status, body, 1
FROM (SELECT DISTINCT ON (request_id) * FROM intraday_responses ORDER BY request_id)
UNION ALL
SELECT 'movers', request_id, market, NULL, fetched_at, status, body, 1 FROM movers_responses
UNION ALL
SELECT 'news', request_id, NULL, ticker, fetched_at, status, body, 1
FROM (SELECT DISTINCT ON (request_id) * FROM news_responses ORDER BY request_id)
