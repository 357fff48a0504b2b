-- Every element of each present ranked array of successful JSON-object movers bodies,
-- with its percentage text and the number read without the last character.
WITH docs AS (
    SELECT request_id, body FROM movers_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
items AS (
    SELECT request_id, c.category,
           unnest(CAST(json_extract(body, '$.' || c.category) AS JSON[])) AS item,
           generate_subscripts(CAST(json_extract(body, '$.' || c.category) AS JSON[]), 1) AS rank
    FROM docs, (VALUES ('top_gainers'), ('top_losers'), ('most_actively_traded')) AS c(category)
    WHERE json_type(body, '$.' || c.category) = 'ARRAY'
)
SELECT request_id, category, rank::INTEGER AS rank,
       json_extract_string(item, '$.change_percentage') AS change_percentage_text,
       TRY_CAST(left(json_extract_string(item, '$.change_percentage'),
                     length(json_extract_string(item, '$.change_percentage')) - 1) AS DECIMAL(18, 4))
           AS change_percentage
FROM items
