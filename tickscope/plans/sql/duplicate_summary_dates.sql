-- Dates held by more than one stored summary row.
SELECT date, count(*) AS n FROM daily_summaries WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
