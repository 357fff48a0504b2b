-- Per minute poll: calls, failures, notes, void flag and the time the poll took.
WITH u AS (SELECT DISTINCT ON (request_id) * FROM intraday_responses ORDER BY request_id)
SELECT poll_id,
       count(*)::BIGINT AS responses,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS failed,
       count(*) FILTER (WHERE status = 200 AND (body IS NULL OR NOT regexp_matches(
           body, '^timestamp,open,high,low,close,volume(\r?\n|$)')))::BIGINT AS noted,
       count(*) FILTER (WHERE status <> 200) > 0 AS void,
       min(polled_at) AS first_at,
       max(polled_at) AS last_at,
       (epoch_us(max(polled_at)) - epoch_us(min(polled_at))) / 1e6 AS span_seconds,
       (epoch_us(max(polled_at)) - epoch_us(min(polled_at))) / 1e6 > 60 AS late
FROM u
GROUP BY poll_id
