-- Mover rows of each market-date's latest successful document (ties: larger request id).
WITH chosen AS (
    SELECT request_id FROM (
        SELECT request_id, row_number() OVER (PARTITION BY market, run_date
                                              ORDER BY fetched_at DESC, request_id DESC) AS rn
        FROM movers_responses WHERE status = 200)
    WHERE rn = 1
),
rows_all AS (
    WITH docs AS (
        SELECT request_id, market, run_date, body
        FROM movers_responses
        WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.top_gainers') = 'ARRAY'
          AND json_type(body, '$.top_losers') = 'ARRAY'
          AND json_type(body, '$.most_actively_traded') = 'ARRAY'
    ),
    items AS (
        SELECT request_id, market, run_date, c.category,
               unnest(CAST(json_extract(body, '$.' || c.category) AS JSON[])) AS item,
               generate_subscripts(CAST(json_extract(body, '$.' || c.category) AS JSON[]), 1) AS rank
        FROM docs, (VALUES ('top_gainers'), ('top_losers'), ('most_actively_traded')) AS c(category)
    )
    SELECT request_id, market, run_date, category, rank::INTEGER AS rank,
           json_extract_string(item, '$.ticker') AS ticker,
           TRY_CAST(json_extract_string(item, '$.price') AS DECIMAL(18, 4)) AS price,
           TRY_CAST(json_extract_string(item, '$.change_amount') AS DECIMAL(18, 4)) AS change_amount,
           TRY_CAST(left(json_extract_string(item, '$.change_percentage'),
                         length(json_extract_string(item, '$.change_percentage')) - 1) AS DECIMAL(18, 4))
               AS change_percentage,
           TRY_CAST(json_extract_string(item, '$.volume') AS BIGINT) AS volume
    FROM items
)
SELECT market, run_date, category, rank, ticker, price, change_amount, change_percentage, volume
FROM rows_all
WHERE request_id IN (SELECT request_id FROM chosen)
