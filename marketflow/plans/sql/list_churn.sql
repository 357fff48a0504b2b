-- Tickers entering or leaving each market's top-50 list against its previous list date.
WITH lists AS (
    WITH cells AS (
        SELECT page_id, market, run_date,
               unnest(regexp_extract_all(html, '(?is)<div\b[^>]*\sclass\s*=\s*["''](?:[^"'']*\s)?company-code(?:\s[^"'']*)?["''][^>]*>(.*?)</div>', 1)) AS cell,
               generate_subscripts(regexp_extract_all(html, '(?is)<div\b[^>]*\sclass\s*=\s*["''](?:[^"'']*\s)?company-code(?:\s[^"'']*)?["''][^>]*>(.*?)</div>', 1), 1) AS position
        FROM listing_pages
        WHERE status = 200
    ),
    chosen AS (
        SELECT page_id FROM (
            SELECT p.page_id, row_number() OVER (PARTITION BY p.market, p.run_date
                                                 ORDER BY p.fetched_at DESC, p.page_id DESC) AS rn
            FROM listing_pages p
            WHERE p.status = 200 AND p.page_id IN (SELECT page_id FROM cells))
        WHERE rn = 1
    ),
    texts AS (
        SELECT market, run_date, position,
               regexp_replace(regexp_replace(regexp_replace(cell, '<[^>]*>', ' ', 'g'),
                   '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'),
                   '^ | $', '', 'g') AS text
        FROM cells
        WHERE page_id IN (SELECT page_id FROM chosen)
    )
    SELECT market, run_date, position::INTEGER AS rank, string_split(text, ' ')[2] AS ticker
    FROM texts
    WHERE position <= 50 AND len(string_split(text, ' ')) >= 2
),
sets AS (SELECT DISTINCT market, run_date, ticker FROM lists),
dates AS (
    SELECT market, run_date, lag(run_date) OVER (PARTITION BY market ORDER BY run_date) AS prev_date
    FROM (SELECT DISTINCT market, run_date FROM sets)
)
SELECT d.market, d.run_date, s.ticker, 'added' AS change
FROM dates d JOIN sets s ON s.market = d.market AND s.run_date = d.run_date
WHERE d.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sets p WHERE p.market = d.market AND p.run_date = d.prev_date AND p.ticker = s.ticker)
UNION ALL
SELECT d.market, d.run_date, p.ticker, 'removed'
FROM dates d JOIN sets p ON p.market = d.market AND p.run_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM sets s WHERE s.market = d.market AND s.run_date = d.run_date AND s.ticker = p.ticker)
