SELECT DISTINCT seq, observed_on, listing_id,
       CASE WHEN vin IS NULL THEN 'null_vin' ELSE 'empty_vin' END AS reason
FROM observations WHERE vin IS NULL OR vin = ''
