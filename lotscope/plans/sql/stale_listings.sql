SELECT vin, url FROM listings WHERE status = 'active' AND last_seen < DATE '2025-06-30'
