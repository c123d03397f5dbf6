-- Venue names held by more than one venue row.
SELECT name, count(*) AS n FROM exchanges WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
