WITH {{steps}}
SELECT listing_id, observed_on, vin, price, search_scope, NULL::BIGINT AS distance,
       NULL::DOUBLE AS shipping_cost FROM known
