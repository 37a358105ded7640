-- Loyal shops for year 2024: rank by device count among shops of equal technician count.
WITH active AS (
  SELECT DISTINCT partyid FROM order_fact
  WHERE year = 2023 AND callday > 0 AND callday < 6 AND partyid IS NOT NULL
), inst AS (
  SELECT DISTINCT serialnumber FROM installed_base WHERE year(upgradedate) >= 2023 AND serialnumber IS NOT NULL
), per_shop AS (
  SELECT shoppartyid, count(DISTINCT serialnumber_fuzzy) AS di_cnt, count(DISTINCT partyid) AS tech_cnt
  FROM order_fact
  WHERE short = 'DI' AND major IN ('PF', 'SF') AND partyid IS NOT NULL AND shoppartyid IS NOT NULL
    AND partyid IN (SELECT partyid FROM active) AND serialnumber_fuzzy IN (SELECT serialnumber FROM inst)
  GROUP BY shoppartyid
), r AS (
  SELECT *, row_number() OVER (PARTITION BY tech_cnt ORDER BY di_cnt, shoppartyid) AS rn,
         count(*) OVER (PARTITION BY tech_cnt) AS total_shops
  FROM per_shop
)
SELECT shoppartyid, CAST(di_cnt AS BIGINT) AS di_cnt, CAST(tech_cnt AS BIGINT) AS tech_cnt,
       CAST(rn AS INTEGER) AS rn, CAST(total_shops AS BIGINT) AS total_shops,
       CAST(CASE WHEN rn * 5 >= total_shops * 4 THEN 1 ELSE 0 END AS INTEGER) AS loyalty
FROM r
