WITH {{steps}}
SELECT page_id, position, listing_id, price, msrp, distance, shipping_cost FROM typed_cards2
