-- Distinct articles (by url) across successful news bodies, with first sighting and the
-- number of responses holding them.
WITH ok AS (
    SELECT DISTINCT ON (request_id) request_id, fetched_at, body
    FROM news_responses WHERE status = 200 ORDER BY request_id
),
arts AS (
    SELECT request_id, fetched_at, unnest(CAST(json_extract(body, '$.feed') AS JSON[])) AS a
    FROM ok
    WHERE json_valid(body) AND json_type(body, '$.feed') = 'ARRAY'
),
fields AS (
    SELECT request_id, fetched_at,
           json_extract_string(a, '$.url') AS url,
           json_extract_string(a, '$.title') AS title,
           json_extract_string(a, '$.source') AS source,
           json_extract_string(a, '$.source_domain') AS source_domain,
           CASE WHEN json_type(a, '$.time_published') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(a, '$.time_published'), '^[0-9]{8}T[0-9]{6}$')
                THEN try_strptime(json_extract_string(a, '$.time_published'), '%Y%m%dT%H%M%S') END AS published,
           TRY_CAST(json_extract_string(a, '$.overall_sentiment_score') AS DOUBLE) AS overall_sentiment_score
    FROM arts
    WHERE json_type(a, '$.url') = 'VARCHAR'
)
SELECT url,
       arg_min(title, (fetched_at, request_id)) AS title,
       arg_min(source, (fetched_at, request_id)) AS source,
       arg_min(source_domain, (fetched_at, request_id)) AS source_domain,
       arg_min(published, (fetched_at, request_id)) AS published,
       arg_min(overall_sentiment_score, (fetched_at, request_id)) AS overall_sentiment_score,
       min(fetched_at) AS first_seen,
       count(DISTINCT request_id)::BIGINT AS responses
FROM fields
GROUP BY url
