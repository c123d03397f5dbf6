-- Raw price text per page: the first quoted "price":"..." value (no quote or line break inside);
-- only when absent or empty, the first $ amount with a point, without the $ and its first comma.
WITH m AS (
  SELECT capture_id,
         nullif(regexp_extract(html, '"price":"([^"\n]*)"', 1), '') AS quoted,
         CASE WHEN regexp_matches(html, '\$[0-9,]*\.[0-9]*')
              THEN regexp_replace(regexp_extract(html, '\$([0-9,]*\.[0-9]*)', 1), ',', '') END AS dollar
  FROM captures
)
SELECT capture_id, coalesce(quoted, nullif(dollar, '')) AS price_raw FROM m
