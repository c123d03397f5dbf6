-- Strict price validation of each page's raw price text: ASCII digits, at most one point, digits;
-- accepted texts give their value to 8 places, which must fit decimal(20,8).
WITH m AS (
  SELECT capture_id,
         coalesce(nullif(regexp_extract(html, '"price":"([^"\n]*)"', 1), ''),
                  nullif(CASE WHEN regexp_matches(html, '\$[0-9,]*\.[0-9]*')
                              THEN regexp_replace(regexp_extract(html, '\$([0-9,]*\.[0-9]*)', 1), ',', '') END, ''))
           AS price_raw
  FROM captures
), v AS (
  SELECT capture_id, price_raw,
         CASE WHEN regexp_full_match(price_raw, '[0-9]+\.?[0-9]*')
              THEN TRY_CAST(rtrim(price_raw, '.') AS DECIMAL(20,8)) END AS value
  FROM m
)
SELECT capture_id, price_raw, coalesce(value IS NOT NULL, false) AS accepted, value AS price_usd FROM v
