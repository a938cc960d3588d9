WITH {{steps}}
SELECT vin, DATE '2025-06-30' AS date, price FROM outcomes
WHERE status = 'active' AND price IS NOT NULL
  AND vin NOT IN (SELECT vin FROM price_history WHERE date = DATE '2025-06-30')
