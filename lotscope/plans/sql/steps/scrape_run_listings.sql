WITH {{steps}}
SELECT s.vin, s.listing_id, s.title,
       CASE WHEN l.vin IS NULL THEN s.price
            WHEN s.last_seen IS NOT NULL AND l.last_obs_day < s.last_seen THEN s.price
            ELSE l.last_price END AS price,
       s.msrp, s.mileage, s.dealer, s.location, s.distance, s.shipping_cost,
       s.search_scope, s.url, s.image_url, s.days_on_market, s.date_added, s.first_seen,
       CASE WHEN l.vin IS NULL THEN s.last_seen
            WHEN s.last_seen IS NULL OR l.last_day > s.last_seen THEN l.last_day
            ELSE s.last_seen END AS last_seen, s.status
FROM listings s LEFT JOIN lasts l ON s.vin = l.vin
UNION ALL
SELECT f.vin, f.listing_id, f.title, l.last_price, f.msrp, f.mileage, f.dealer,
       f.location, f.distance, f.shipping_cost, f.search_scope, f.url, f.image_url,
       f.days_on_market, f.date_added, f.first_day, f.last_day, 'active'
FROM firsts f JOIN lasts l ON f.vin = l.vin
WHERE f.vin NOT IN (SELECT vin FROM listings)
