-- Every stored tick with its seven declared columns, nothing dropped.
SELECT id, "timestamp", price_usd, change_24h, market_cap, volume_24h, created_at FROM price_ticks
