-- The read code cells at page positions 1 to 50 of every successful ranking page.
WITH cells AS (
    SELECT page_id, unnest(regexp_extract_all(html, '(?is)<div\b[^>]*\sclass\s*=\s*["''](?:[^"'']*\s)?company-code(?:\s[^"'']*)?["''][^>]*>(.*?)</div>', 1)) AS cell, generate_subscripts(regexp_extract_all(html, '(?is)<div\b[^>]*\sclass\s*=\s*["''](?:[^"'']*\s)?company-code(?:\s[^"'']*)?["''][^>]*>(.*?)</div>', 1), 1) AS position
    FROM listing_pages
    WHERE status = 200
),
texts AS (
    SELECT page_id, position,
           regexp_replace(regexp_replace(regexp_replace(cell, '<[^>]*>', ' ', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'),
                          '^ | $', '', 'g') AS text
    FROM cells
)
SELECT page_id, position::INTEGER AS position, string_split(text, ' ')[2] AS ticker
FROM texts
WHERE position <= 50 AND len(string_split(text, ' ')) >= 2
