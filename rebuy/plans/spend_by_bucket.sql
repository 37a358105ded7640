-- Non-device spend per snapshot, family, major and 90-day bucket, by a plain range join.
SELECT s.idx, s.partyid, f.short, f.major, CAST(floor((s.date_predict - CAST(f.completedate AS DATE)) / 90) AS INTEGER) AS bucket,
       CAST(sum(f.item_price) AS DECIMAL(28, 2)) AS spend
FROM monthly_snapshots s
JOIN order_fact f ON f.partyid = s.partyid
WHERE f.shoppartyid IS NOT NULL AND f.base_model IS NULL AND f.short IN ('TS', 'PT', 'HT', 'ES', 'DI')
  AND s.date_predict - CAST(f.completedate AS DATE) BETWEEN 1 AND 359
GROUP BY s.idx, s.partyid, f.short, f.major, floor((s.date_predict - CAST(f.completedate AS DATE)) / 90)
