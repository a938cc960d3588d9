WITH t AS (SELECT DISTINCT make, model FROM search_targets WHERE make IS NOT NULL AND model IS NOT NULL),
p AS (SELECT CAST(range AS INTEGER) AS page FROM range(1, 41)),
s AS (SELECT unnest(['local', 'national']) AS search_scope)
SELECT make, model, page, search_scope,
       'https://www.autolot.example/shopping/results/?makes%5B%5D=' || replace(url_encode(make), '%20', '+')
       || '&models%5B%5D=' || replace(url_encode(model), '%20', '+')
       || '&stock_type=new&zip=77080&page=' || page || '&page_size=100&maximum_distance='
       || CASE WHEN search_scope = 'local' THEN '300' ELSE 'all' END AS url
FROM t, p, s
