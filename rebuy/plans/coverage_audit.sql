-- Missed lookups of the monthly training rows.
SELECT count(*) AS snapshots,
       count(*) FILTER (WHERE s.shoppartyid IS NULL) AS no_shop,
       count(*) FILTER (WHERE s.shoppartyid IS NULL
                           OR s.shoppartyid NOT IN (SELECT shoppartyid FROM shop_loyalty)) AS no_loyalty,
       count(*) FILTER (WHERE u.has_serial = 1 AND u.update_count IS NULL) AS serial_without_updates,
       count(*) FILTER (WHERE u.has_serial = 0) AS no_serial
FROM monthly_snapshots s LEFT JOIN update_features u ON u.idx = s.idx
