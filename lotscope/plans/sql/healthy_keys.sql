WITH k AS (
  SELECT regexp_replace(client_key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS client_key,
         coalesce(status_code = 200 AND body IS NOT NULL
           AND NOT regexp_full_match(body, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), FALSE) AS ok
  FROM fetch_log
),
outcomes AS (
  SELECT client_key, count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures
  FROM k WHERE client_key <> '' GROUP BY client_key
),
candidates AS (SELECT client_key FROM outcomes WHERE successes > 0 AND failures = 0),
previous AS (
  SELECT DISTINCT regexp_replace(client_key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS client_key
  FROM client_keys
)
SELECT client_key, 'log' AS source FROM candidates
UNION ALL
SELECT client_key, 'previous' AS source FROM previous
WHERE client_key <> '' AND (SELECT count(*) FROM candidates) = 0
