WITH k AS (
  SELECT regexp_replace(client_key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS client_key,
         coalesce(status_code = 200 AND body IS NOT NULL
           AND NOT regexp_full_match(body, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), FALSE) AS ok,
         fetched_at
  FROM fetch_log
)
SELECT client_key, count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures,
       max(fetched_at) AS last_attempt_at
FROM k WHERE client_key <> '' GROUP BY client_key
