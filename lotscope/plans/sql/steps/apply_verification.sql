WITH {{steps}}
SELECT l.vin, l.listing_id, l.title,
       CASE WHEN o.status = 'active' AND o.price IS NOT NULL THEN o.price ELSE l.price END AS price,
       l.msrp, l.mileage, l.dealer, l.location, l.distance, l.shipping_cost, l.search_scope,
       l.url, l.image_url, l.days_on_market, l.date_added, l.first_seen,
       CASE WHEN o.status = 'active' THEN greatest(coalesce(l.last_seen, o.last_seen), o.last_seen)
            ELSE l.last_seen END AS last_seen,
       CASE WHEN o.status = 'inactive' THEN 'inactive' ELSE l.status END AS status
FROM listings l LEFT JOIN outcomes o ON l.vin = o.vin
