-- Month starts 2013-01 to 2024-01 with distinct orders completed in each.
WITH cal AS (
  SELECT CAST(d AS DATE) AS date_predict FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2024-01-02', INTERVAL 1 MONTH) t(d)
), o AS (
  SELECT CAST(date_trunc('month', completedate) AS DATE) AS m, count(DISTINCT (client_key, clientguid)) AS n
  FROM order_headers WHERE completedate IS NOT NULL GROUP BY 1
)
SELECT c.date_predict, CAST(coalesce(o.n, 0) AS BIGINT) AS orders FROM cal c LEFT JOIN o ON o.m = c.date_predict
