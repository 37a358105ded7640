-- Earliest UTC purchase year per web-store user.
SELECT user_id, CAST(min(year(epoch_ms("timestamp"))) AS INTEGER) AS first_purchase_year
FROM purchase_log GROUP BY user_id
