SELECT DISTINCT * FROM observations WHERE vin IS NOT NULL AND vin <> ''
