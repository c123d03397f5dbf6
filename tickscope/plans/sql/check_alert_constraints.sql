-- Alerts breaking a declared rule, with the broken rule names in order.
SELECT id, v AS violations FROM (
  SELECT id, concat_ws(',',
    CASE WHEN alert_type IS NULL THEN 'alert_type_null' END,
    CASE WHEN alert_type IS NOT NULL AND alert_type NOT IN ('ABOVE', 'BELOW') THEN 'alert_type_domain' END,
    CASE WHEN target_price IS NULL THEN 'target_price_null' END) AS v
  FROM price_alerts) WHERE v <> ''
