-- Yearly examples by plain joins: candidates (positives and carried negatives)
-- with the latest device bought in an earlier year, one per party and year.
WITH pos AS (
  SELECT partyid, rn, year_predict, date_predict, label, bpn, guid, shoppartyid, shopguid
  FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY partyid ORDER BY completedate NULLS LAST, item_sku NULLS LAST,
                                                            serialnumber_fuzzy NULLS LAST) AS INTEGER) AS rn,
           CAST(year(completedate) AS INTEGER) AS year_predict,
           make_date(CAST(year(completedate) AS INTEGER), 1, 1) AS date_predict, 1 AS label
    FROM order_fact WHERE base_model IS NOT NULL
  ) WHERE rn >= 2 AND year_predict >= 2014
), neg AS (
  SELECT partyid, rn, year_predict, date_predict, label, CAST(NULL AS VARCHAR) AS bpn, CAST(NULL AS VARCHAR) AS guid,
         CAST(NULL AS BIGINT) AS shoppartyid, CAST(NULL AS VARCHAR) AS shopguid
  FROM carried_negatives
), cand AS (
  SELECT * FROM pos WHERE partyid IS NOT NULL UNION ALL SELECT * FROM neg
), prior AS (
  SELECT c.partyid, c.rn, c.label, c.year_predict, c.date_predict,
         count(*) OVER (PARTITION BY c.partyid, c.rn, c.label) AS di_purchased,
         CASE WHEN c.label = 0 THEN d.bpn ELSE c.bpn END AS bpn,
         CASE WHEN c.label = 0 THEN d.guid ELSE c.guid END AS guid,
         CASE WHEN c.label = 0 THEN d.shoppartyid ELSE c.shoppartyid END AS shoppartyid,
         CASE WHEN c.label = 0 THEN d.shopguid ELSE c.shopguid END AS shopguid,
         d.item_sku, d.item_price, d.base_model, d.completedate, d.tier,
         CAST(c.date_predict - CAST(d.completedate AS DATE) AS INTEGER) AS gap_day,
         row_number() OVER (PARTITION BY c.partyid, c.rn, c.label
           ORDER BY d.completedate DESC, d.bpn NULLS FIRST, d.guid NULLS FIRST, d.shoppartyid NULLS FIRST,
                    d.shopguid NULLS FIRST, d.item_sku NULLS FIRST, d.item_price NULLS FIRST,
                    d.base_model NULLS FIRST, d.tier NULLS FIRST) AS pick
  FROM cand c JOIN order_fact d
    ON d.partyid = c.partyid AND d.base_model IS NOT NULL AND year(d.completedate) < c.year_predict
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY partyid, year_predict ORDER BY rn, label DESC) AS keep
    FROM prior WHERE pick = 1
  ) WHERE keep = 1
), loyal AS (
  SELECT shoppartyid, loyalty FROM shop_loyalty
), countries AS (
  SELECT bpn, max(country) AS country FROM order_fact GROUP BY bpn
)
SELECT CAST(row_number() OVER (ORDER BY b.date_predict, b.partyid) AS BIGINT) AS idx, b.partyid, b.bpn, b.guid,
       b.shoppartyid, b.shopguid, b.date_predict, b.year_predict, k.country, b.item_sku, b.item_price, b.base_model,
       b.completedate, b.gap_day, b.tier, CAST(b.di_purchased AS BIGINT) AS di_purchased, b.rn, b.label,
       CAST(coalesce(l.loyalty, 0) AS INTEGER) AS loyalty, CAST(NULL AS VARCHAR) AS serialnumber_fuzzy,
       CAST(NULL AS BIGINT) AS update_count, CAST(NULL AS INTEGER) AS last_update_distance,
       CAST(NULL AS INTEGER) AS update_frequency, CAST(NULL AS INTEGER) AS has_serial
FROM best b LEFT JOIN loyal l ON l.shoppartyid = b.shoppartyid LEFT JOIN countries k ON k.bpn = b.bpn
