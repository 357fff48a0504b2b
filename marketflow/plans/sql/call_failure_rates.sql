-- Calls, failures and rate-limited calls per endpoint and UTC day of the call.
WITH calls AS (
    SELECT 'listing' AS endpoint, page_id AS id, fetched_at AS call_at, status FROM listing_pages
    UNION ALL SELECT 'daily', request_id, requested_at, status FROM daily_responses
    UNION ALL SELECT DISTINCT 'intraday', request_id, polled_at, status FROM intraday_responses
    UNION ALL SELECT 'movers', request_id, fetched_at, status FROM movers_responses
    UNION ALL SELECT DISTINCT 'news', request_id, fetched_at, status FROM news_responses
)
SELECT endpoint, (call_at AT TIME ZONE 'UTC')::DATE AS day,
       count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS failed,
       count(*) FILTER (WHERE status = 429)::BIGINT AS rate_limited,
       count(*) FILTER (WHERE status <> 200) / count(*) AS failed_share
FROM calls
GROUP BY ALL
