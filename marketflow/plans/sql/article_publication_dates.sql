-- Every feed article of successful news bodies with its publication time text and the
-- calendar date it reads as (exactly yyyyMMdd'T'HHmmss, no zone shift).
WITH ok AS (
    SELECT DISTINCT ON (request_id) request_id, body
    FROM news_responses WHERE status = 200 ORDER BY request_id
),
arts AS (
    SELECT request_id,
           unnest(CAST(json_extract(body, '$.feed') AS JSON[])) AS a,
           generate_subscripts(CAST(json_extract(body, '$.feed') AS JSON[]), 1) AS article
    FROM ok
    WHERE json_valid(body) AND json_type(body, '$.feed') = 'ARRAY'
),
texts AS (
    SELECT request_id, article,
           CASE WHEN json_type(a, '$.time_published') = 'VARCHAR'
                THEN json_extract_string(a, '$.time_published') END AS time_published
    FROM arts
)
SELECT request_id, article::INTEGER AS article, time_published,
       CASE WHEN regexp_matches(time_published, '^[0-9]{8}T[0-9]{6}$')
            THEN CAST(try_strptime(time_published, '%Y%m%dT%H%M%S') AS DATE) END AS published_date
FROM texts
