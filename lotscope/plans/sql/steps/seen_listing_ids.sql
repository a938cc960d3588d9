SELECT listing_id, count(*) AS n_cards, min(observed_on) AS first_seen_on
FROM cards GROUP BY listing_id
