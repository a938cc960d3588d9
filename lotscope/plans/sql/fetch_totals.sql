SELECT count(*) AS requests, CAST(coalesce(sum(n_bytes), 0) AS BIGINT) AS bytes_downloaded
FROM fetch_log WHERE status_code IS NOT NULL
