-- Shared steps over the extracted `cards` and `details` tables: typed card and
-- detail values, de-duplicated cards, resolved ids, assembled records, the run's
-- observations, and the verification outcomes of the report day.
typed_cards AS (
  SELECT *, CASE WHEN contains(price_text, '$') THEN CASE WHEN regexp_full_match(regexp_replace(replace(replace(price_text, '$', ''), ',', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(price_text, '$', ''), ',', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END END AS price, CASE WHEN contains(msrp_text, 'MSRP') THEN CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(msrp_text, 'MSRP', ''), '$', ''), ',', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(replace(msrp_text, 'MSRP', ''), '$', ''), ',', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END END AS msrp,
         CASE WHEN regexp_full_match(replace(regexp_replace(split_part(string_split(location, '(')[-1], 'mi.', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', ''), '[0-9]+') THEN TRY_CAST(replace(regexp_replace(split_part(string_split(location, '(')[-1], 'mi.', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '') AS BIGINT) END AS distance
  FROM cards
),
typed_cards2 AS (
  SELECT *, CASE WHEN distance IS NOT NULL AND distance <> 0
                 THEN round(distance * 0.75, 2) END AS shipping_cost
  FROM typed_cards
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY listing_id, observed_on
      ORDER BY CASE WHEN search_scope = 'local' THEN 0 ELSE 1 END, page_id, position) AS rn
    FROM typed_cards2) WHERE rn = 1
),
resolved AS (
  SELECT d.listing_id, s.vin FROM (SELECT DISTINCT listing_id FROM deduped) d
  LEFT JOIN (SELECT listing_id, max(vin) AS vin FROM listings
             WHERE listing_id IS NOT NULL GROUP BY listing_id) s USING (listing_id)
),
typed_details AS (
  SELECT page_id, url, observed_on, vin,
         CASE WHEN regexp_full_match(replace(replace(mileage_text, ' mi.', ''), ',', ''), '[0-9]+') THEN TRY_CAST(replace(replace(mileage_text, ' mi.', ''), ',', '') AS BIGINT) END AS mileage,
         CASE WHEN regexp_full_match(regexp_replace(days_text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(days_text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS days_on_market,
         CASE WHEN contains(price_text, '$') THEN CASE WHEN regexp_full_match(regexp_replace(replace(replace(price_text, '$', ''), ',', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(price_text, '$', ''), ',', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END END AS price, is_active
  FROM details
),
typed_details2 AS (
  SELECT *, CASE WHEN days_on_market IS NOT NULL AND days_on_market <> 0
                 THEN CAST(observed_on - CAST(days_on_market AS INTEGER) AS DATE) END AS date_added
  FROM typed_details
),
known AS (
  SELECT d.listing_id, d.observed_on, r.vin, d.price, d.search_scope, d.page_id, d.position
  FROM deduped d JOIN resolved r USING (listing_id) WHERE r.vin IS NOT NULL
),
frontier AS (
  SELECT * FROM deduped
  WHERE listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)
),
best_detail AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url, observed_on ORDER BY page_id) AS rn
    FROM typed_details2) WHERE rn = 1
),
assembled AS (
  SELECT f.listing_id, f.observed_on, b.vin, f.title, b.price, f.msrp, b.mileage, f.dealer,
         f.location, f.distance, f.shipping_cost, f.search_scope, f.url, f.image_url,
         b.days_on_market, b.date_added, f.page_id, f.position
  FROM frontier f JOIN best_detail b ON f.url = b.url AND f.observed_on = b.observed_on
),
run_obs AS (
  SELECT listing_id, observed_on, vin, title, price, msrp, mileage, dealer, location, distance,
         shipping_cost, search_scope, url, image_url, days_on_market, date_added, page_id, position
  FROM assembled
  UNION ALL
  SELECT listing_id, observed_on, vin, NULL, price, NULL, NULL, NULL, NULL, NULL, NULL,
         search_scope, NULL, NULL, NULL, NULL, page_id, position
  FROM known
),
good_obs AS (SELECT * FROM run_obs WHERE vin IS NOT NULL AND vin <> ''),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY vin ORDER BY observed_on, page_id, position) AS first_rank,
    row_number() OVER (PARTITION BY vin ORDER BY observed_on DESC, page_id DESC, position DESC) AS last_rank,
    min(observed_on) OVER (PARTITION BY vin) AS first_day,
    max(observed_on) OVER (PARTITION BY vin) AS last_day
  FROM good_obs
),
firsts AS (SELECT * FROM ranked WHERE first_rank = 1),
lasts AS (SELECT vin, observed_on AS last_obs_day, price AS last_price, last_day
          FROM ranked WHERE last_rank = 1)
,
stale AS (SELECT vin, url FROM listings
          WHERE status = 'active' AND last_seen < DATE '2025-06-30'),
day_pages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY page_id) AS rn
    FROM typed_details2 WHERE observed_on = DATE '2025-06-30') WHERE rn = 1
),
outcomes AS (
  SELECT s.vin, CASE WHEN p.is_active THEN 'active' ELSE 'inactive' END AS status,
         CASE WHEN p.is_active THEN DATE '2025-06-30' END AS last_seen,
         CASE WHEN p.is_active AND p.price <> 0 THEN p.price END AS price
  FROM stale s JOIN day_pages p ON s.url = p.url
)
