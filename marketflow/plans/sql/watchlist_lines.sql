-- Cleaned lines of each watchlist path's latest version, numbered among the kept lines.
WITH latest AS (
    SELECT path, content FROM (
        SELECT path, content,
               row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) AS rn
        FROM watchlist_files)
    WHERE rn = 1
),
lines AS (
    SELECT path,
           unnest(string_split(coalesce(content, ''), chr(10))) AS raw,
           generate_subscripts(string_split(coalesce(content, ''), chr(10)), 1) AS pos
    FROM latest
),
cleaned AS (
    SELECT path, pos,
           regexp_replace(raw, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ticker
    FROM lines
)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY pos)::INTEGER AS line_no, ticker
FROM cleaned
WHERE ticker <> ''
