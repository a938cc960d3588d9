SELECT url, attempt_id, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, attempt_id) AS rn
  FROM fetch_log
  WHERE status_code = 200 AND body IS NOT NULL
    AND NOT regexp_full_match(body, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
) WHERE rn = 1
