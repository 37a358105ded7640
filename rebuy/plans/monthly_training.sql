-- The monthly training table as built: snapshots, loyalty (0 when absent) and
-- update-feature columns reserved as NULLs.
SELECT s.*, CAST(coalesce(l.loyalty, 0) AS INTEGER) AS loyalty, CAST(NULL AS VARCHAR) AS serialnumber_fuzzy,
       CAST(NULL AS BIGINT) AS update_count, CAST(NULL AS INTEGER) AS last_update_distance,
       CAST(NULL AS INTEGER) AS update_frequency, CAST(NULL AS INTEGER) AS has_serial
FROM monthly_snapshots s LEFT JOIN shop_loyalty l ON l.shoppartyid = s.shoppartyid
