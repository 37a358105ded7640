-- Distinct buyers at each snapshot's shop per 90-day bucket, by a plain range join.
WITH hits AS (
  SELECT s.idx, s.partyid, s.shoppartyid, f.partyid AS buyer,
         floor((s.date_predict - CAST(f.completedate AS DATE)) / 90) AS bucket
  FROM monthly_snapshots s
  JOIN order_fact f ON f.shoppartyid = s.shoppartyid
  WHERE f.partyid IS NOT NULL AND s.date_predict - CAST(f.completedate AS DATE) BETWEEN 1 AND 359
)
SELECT idx, partyid, shoppartyid,
       CAST(count(DISTINCT buyer) FILTER (WHERE bucket = 0) AS BIGINT) AS tech_0,
       CAST(count(DISTINCT buyer) FILTER (WHERE bucket = 1) AS BIGINT) AS tech_1,
       CAST(count(DISTINCT buyer) FILTER (WHERE bucket = 2) AS BIGINT) AS tech_2,
       CAST(count(DISTINCT buyer) FILTER (WHERE bucket = 3) AS BIGINT) AS tech_3
FROM hits GROUP BY idx, partyid, shoppartyid
