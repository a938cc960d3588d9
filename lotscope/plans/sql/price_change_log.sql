WITH s AS (
  SELECT id, vin, date, price,
         lag(date) OVER (PARTITION BY vin ORDER BY date, id) AS prev_date,
         lag(price) OVER (PARTITION BY vin ORDER BY date, id) AS prev_price
  FROM price_history
)
SELECT id, vin, date, price, prev_date, prev_price, price - prev_price AS change
FROM s WHERE prev_price IS NOT NULL AND price <> prev_price
