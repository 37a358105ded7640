-- Monthly snapshots computed directly: every owner x month after the first
-- device purchase, joined to all of the owner's device purchases.
WITH purch AS (
  SELECT partyid, completedate, bpn, guid, shoppartyid, shopguid, country, item_sku, item_price, base_model, tier
  FROM order_fact WHERE base_model IS NOT NULL AND partyid IS NOT NULL AND shoppartyid IS NOT NULL
), firsts AS (
  SELECT partyid, min(completedate) AS first_di_purchase FROM purch GROUP BY partyid
), cal AS (
  SELECT CAST(d AS DATE) AS date_predict
  FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2024-01-02', INTERVAL 1 MONTH) t(d)
), spine AS (
  SELECT f.partyid, c.date_predict, f.first_di_purchase
  FROM firsts f JOIN cal c ON CAST(c.date_predict AS TIMESTAMP) > f.first_di_purchase
), pairs AS (
  SELECT s.partyid, s.date_predict,
         (year(p.completedate) - year(s.date_predict)) * 12 + month(p.completedate) - month(s.date_predict)
           + CASE WHEN day(p.completedate) > 1 THEN 1 ELSE 0 END AS m
  FROM spine s JOIN purch p ON p.partyid = s.partyid
), labels AS (
  SELECT partyid, date_predict,
         count(*) FILTER (WHERE m <= 0) AS di_purchased,
         max(CASE WHEN m > 0 AND m <= 3 THEN 1 ELSE 0 END) AS label1,
         max(CASE WHEN m > 0 AND m <= 6 THEN 1 ELSE 0 END) AS label2,
         max(CASE WHEN m > 0 AND m <= 12 THEN 1 ELSE 0 END) AS label3
  FROM pairs GROUP BY partyid, date_predict
), latest AS (
  SELECT * FROM (
    SELECT s.partyid, s.date_predict, p.bpn, p.guid, p.shoppartyid, p.shopguid, p.country, p.item_sku,
           p.item_price, p.base_model, p.completedate, p.tier,
           row_number() OVER (PARTITION BY s.partyid, s.date_predict
             ORDER BY p.completedate DESC, p.bpn NULLS FIRST, p.guid NULLS FIRST, p.shoppartyid NULLS FIRST,
                      p.shopguid NULLS FIRST, p.country NULLS FIRST, p.item_sku NULLS FIRST,
                      p.item_price NULLS FIRST, p.base_model NULLS FIRST, p.tier NULLS FIRST) AS rn
    FROM spine s JOIN purch p ON p.partyid = s.partyid AND p.completedate < CAST(s.date_predict AS TIMESTAMP)
  ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY s.date_predict, s.partyid) AS BIGINT) AS idx,
       s.partyid, l.bpn, l.guid, l.shoppartyid, l.shopguid, s.date_predict, s.first_di_purchase,
       CAST(year(s.date_predict) AS INTEGER) AS year_predict, l.country, l.item_sku, l.item_price, l.base_model,
       l.completedate, CAST(s.date_predict - CAST(l.completedate AS DATE) AS INTEGER) AS gap_day, l.tier,
       CAST(b.di_purchased AS BIGINT) AS di_purchased, CAST(b.label1 AS INTEGER) AS label1,
       CAST(b.label2 AS INTEGER) AS label2, CAST(b.label3 AS INTEGER) AS label3
FROM spine s
JOIN labels b ON b.partyid = s.partyid AND b.date_predict = s.date_predict
LEFT JOIN latest l ON l.partyid = s.partyid AND l.date_predict = s.date_predict
