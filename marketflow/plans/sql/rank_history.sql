-- Each listed ticker's best rank per market and run date on the chosen page, with its
-- rank on the market's previous run date that has a chosen page.
WITH cells AS (
    SELECT page_id, market, run_date, fetched_at, unnest(regexp_extract_all(html, '(?is)<div\b[^>]*\sclass\s*=\s*["''](?:[^"'']*\s)?company-code(?:\s[^"'']*)?["''][^>]*>(.*?)</div>', 1)) AS cell, generate_subscripts(regexp_extract_all(html, '(?is)<div\b[^>]*\sclass\s*=\s*["''](?:[^"'']*\s)?company-code(?:\s[^"'']*)?["''][^>]*>(.*?)</div>', 1), 1) AS position
    FROM listing_pages
    WHERE status = 200
),
chosen AS (
    SELECT page_id, market, run_date FROM (
        SELECT page_id, market, run_date,
               row_number() OVER (PARTITION BY market, run_date ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM (SELECT DISTINCT page_id, market, run_date, fetched_at FROM cells))
    WHERE rn = 1
),
read AS (
    SELECT c.market, c.run_date, c.position,
           string_split(regexp_replace(regexp_replace(regexp_replace(c.cell, '<[^>]*>', ' ', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'),
                                       '^ | $', '', 'g'), ' ') AS toks
    FROM cells c JOIN chosen USING (page_id)
),
ranks AS (
    SELECT market, run_date, toks[2] AS ticker, min(position) AS rank
    FROM read WHERE len(toks) >= 2
    GROUP BY ALL
),
dates AS (
    SELECT market, run_date, lag(run_date) OVER (PARTITION BY market ORDER BY run_date) AS prev_date
    FROM chosen
)
SELECT r.market, r.run_date, r.ticker, r.rank::INTEGER AS rank, p.rank::INTEGER AS prev_rank,
       (p.rank - r.rank)::INTEGER AS change
FROM ranks r
JOIN dates d ON d.market = r.market AND d.run_date = r.run_date
LEFT JOIN ranks p ON p.market = r.market AND p.run_date = d.prev_date AND p.ticker = r.ticker
