WITH s AS (
  SELECT vin, date, price - lag(price) OVER (PARTITION BY vin ORDER BY date, id) AS change
  FROM price_history
),
cuts AS (
  SELECT vin, CAST(date_trunc('week', date) AS DATE) AS week, change FROM s WHERE change < 0
)
SELECT l.dealer, c.week, count(*) AS price_cuts, count(DISTINCT c.vin) AS vehicles_cut,
       -avg(c.change) AS avg_cut
FROM cuts c JOIN listings l ON c.vin = l.vin
WHERE l.dealer IS NOT NULL
GROUP BY l.dealer, c.week
