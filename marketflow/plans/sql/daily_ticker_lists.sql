-- Per market and run date, the first 50 read cells of the latest successful page that
-- holds code cells (ties: larger page_id), in page order.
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
