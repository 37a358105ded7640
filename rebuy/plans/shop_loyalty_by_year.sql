-- Loyal shops for each year 2015-2024, each year computed on its own.
WITH years AS (
  SELECT CAST(y AS INTEGER) AS y FROM range(2015, 2025) t(y)
), active AS (
  SELECT DISTINCT y.y, f.partyid FROM years y JOIN order_fact f
    ON f.year = y.y - 1 AND f.callday > 0 AND f.callday < 6 AND f.partyid IS NOT NULL
), inst AS (
  SELECT DISTINCT y.y, b.serialnumber FROM years y JOIN installed_base b
    ON year(b.upgradedate) >= y.y - 1 AND b.serialnumber IS NOT NULL
), per_shop AS (
  SELECT a.y, f.shoppartyid, count(DISTINCT f.serialnumber_fuzzy) AS di_cnt, count(DISTINCT f.partyid) AS tech_cnt
  FROM order_fact f
  JOIN active a ON a.partyid = f.partyid
  JOIN inst i ON i.y = a.y AND i.serialnumber = f.serialnumber_fuzzy
  WHERE f.short = 'DI' AND f.major IN ('PF', 'SF') AND f.shoppartyid IS NOT NULL
  GROUP BY a.y, f.shoppartyid
), r AS (
  SELECT *, row_number() OVER (PARTITION BY y, tech_cnt ORDER BY di_cnt, shoppartyid) AS rn,
         count(*) OVER (PARTITION BY y, tech_cnt) AS total_shops
  FROM per_shop
)
SELECT y AS loyalty_year, shoppartyid, CAST(di_cnt AS BIGINT) AS di_cnt, CAST(tech_cnt AS BIGINT) AS tech_cnt,
       CAST(rn AS INTEGER) AS rn, CAST(total_shops AS BIGINT) AS total_shops,
       CAST(CASE WHEN rn * 5 >= total_shops * 4 THEN 1 ELSE 0 END AS INTEGER) AS loyalty
FROM r
