WITH obs AS (
  SELECT DISTINCT * FROM observations
  WHERE vin IS NOT NULL AND vin <> '' AND price IS NOT NULL
),
firsts AS (
  SELECT vin, observed_on AS date, arg_min(price, seq) AS price, min(seq) AS id
  FROM obs GROUP BY vin, observed_on
)
SELECT vin, date, price, id FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.vin = f.vin AND h.date = f.date)
