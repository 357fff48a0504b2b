-- Responses of the polls in which every call returned 200.
WITH u AS (SELECT DISTINCT ON (request_id) * FROM intraday_responses ORDER BY request_id)
SELECT request_id, poll_id, ticker, body
FROM u
WHERE poll_id NOT IN (SELECT poll_id FROM u WHERE status <> 200)
