-- News responses with status 200, one per request id.
SELECT DISTINCT ON (request_id) request_id, ticker, fetched_at, body
FROM news_responses
WHERE status = 200
ORDER BY request_id
