SELECT listing_id, count(DISTINCT vin) AS n_vins, list_sort(list(DISTINCT vin)) AS vins,
       max(vin) AS resolved_vin
FROM listings WHERE listing_id IS NOT NULL
GROUP BY listing_id HAVING count(DISTINCT vin) >= 2
