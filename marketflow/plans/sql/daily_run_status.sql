-- Per market and run date: tickers asked, tickers retried, tickers whose final attempt failed.
WITH ranked AS (
    SELECT market, run_date, ticker, status,
           count(*) OVER (PARTITION BY market, run_date, ticker) AS attempts,
           row_number() OVER (PARTITION BY market, run_date, ticker
                              ORDER BY attempt DESC, requested_at DESC, request_id DESC) AS rn
    FROM daily_responses
)
SELECT market, run_date,
       count(*)::BIGINT AS tickers,
       count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS failed,
       count(*) FILTER (WHERE status <> 200) > 0 AS fails
FROM ranked
WHERE rn = 1
GROUP BY market, run_date
