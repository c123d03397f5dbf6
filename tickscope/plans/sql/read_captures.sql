-- Every stored capture with its four columns, re-deliveries kept.
SELECT capture_id, url, fetched_at, html FROM captures
