-- Venues breaking the declared null or length rules (lengths in characters).
SELECT id, v AS violations FROM (
  SELECT id, concat_ws(',',
    CASE WHEN name IS NULL THEN 'name_null' END,
    CASE WHEN length(name) > 100 THEN 'name_length' END,
    CASE WHEN length(website_url) > 255 THEN 'website_url_length' END,
    CASE WHEN length(api_endpoint) > 255 THEN 'api_endpoint_length' END) AS v
  FROM exchanges) WHERE v <> ''
