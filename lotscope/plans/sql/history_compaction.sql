SELECT id, vin, date, price FROM (
  SELECT *, row_number() OVER (PARTITION BY vin, date ORDER BY id) AS rn FROM price_history
) WHERE rn = 1
