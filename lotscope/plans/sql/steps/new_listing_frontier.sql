WITH {{steps}}
SELECT listing_id, observed_on, url FROM frontier
