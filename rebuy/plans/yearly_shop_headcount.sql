-- Distinct buyers (NULL counting as one) at each yearly example's shop per
-- 90-day bucket of the year before its date, by a plain range join.
WITH hits AS (
  SELECT e.partyid, e.bpn, e.shopguid, e.rn, e.label, f.partyid AS buyer,
         floor((e.date_predict - CAST(f.completedate AS DATE)) / 90) AS bucket
  FROM yearly_examples e
  JOIN order_fact f ON f.bpn = e.bpn AND f.shopguid = e.shopguid
  WHERE e.date_predict - CAST(f.completedate AS DATE) BETWEEN 1 AND 359
)
SELECT partyid, bpn, shopguid, rn, label,
       CAST(count(DISTINCT coalesce(CAST(buyer AS VARCHAR), '<none>')) FILTER (WHERE bucket = 0) AS BIGINT) AS tech_0,
       CAST(count(DISTINCT coalesce(CAST(buyer AS VARCHAR), '<none>')) FILTER (WHERE bucket = 1) AS BIGINT) AS tech_1,
       CAST(count(DISTINCT coalesce(CAST(buyer AS VARCHAR), '<none>')) FILTER (WHERE bucket = 2) AS BIGINT) AS tech_2,
       CAST(count(DISTINCT coalesce(CAST(buyer AS VARCHAR), '<none>')) FILTER (WHERE bucket = 3) AS BIGINT) AS tech_3
FROM hits GROUP BY partyid, bpn, shopguid, rn, label
