WITH t AS (SELECT DISTINCT make, model FROM search_targets WHERE make IS NOT NULL AND model IS NOT NULL),
p AS (SELECT CAST(range AS INTEGER) AS page FROM range(1, 41)),
s AS (SELECT unnest(['local', 'national']) AS search_scope),
plan AS (
  SELECT make, model, page, search_scope,
         'https://www.autolot.example/shopping/results/?makes%5B%5D=' || replace(url_encode(make), '%20', '+')
         || '&models%5B%5D=' || replace(url_encode(model), '%20', '+')
         || '&stock_type=new&zip=73301&page=' || page || '&page_size=100&maximum_distance='
         || CASE WHEN search_scope = 'local' THEN '250' ELSE 'all' END AS url
  FROM t, p, s
),
fetched AS (
  SELECT DISTINCT url FROM raw_pages
  WHERE kind = 'search'
    AND NOT regexp_full_match(html, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
)
SELECT make, model, search_scope, count(*) AS planned, count(f.url) AS fetched,
       count(*) - count(f.url) AS missing
FROM plan LEFT JOIN fetched f USING (url)
GROUP BY make, model, search_scope
