WITH {{steps}},
priced AS (
  SELECT vin, observed_on AS date, arg_min(price, struct_pack(p := page_id, q := position)) AS price
  FROM good_obs WHERE price IS NOT NULL GROUP BY vin, observed_on)
SELECT vin, date, price FROM priced p
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.vin = p.vin AND h.date = p.date)
