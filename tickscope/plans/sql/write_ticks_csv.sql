-- One staging line per tick: time, price (8 places), change (4 places), cap and volume, empty when NULL.
SELECT id, strftime("timestamp", '%Y-%m-%d %H:%M:%S') || ',' || CAST(price_usd AS VARCHAR) || ',' ||
           coalesce(CAST(change_24h AS VARCHAR), '') || ',' || coalesce(CAST(market_cap AS VARCHAR), '') || ',' ||
           coalesce(CAST(volume_24h AS VARCHAR), '') AS line
FROM price_ticks
