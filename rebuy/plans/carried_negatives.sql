-- Negatives: from the first year with lines after the first device and no device
-- bought after it, every year up to 2023 (the year before 2024-01-15).
WITH f AS (
  SELECT partyid, min(completedate) AS first_di FROM order_fact
  WHERE partyid IS NOT NULL AND base_model IS NOT NULL GROUP BY partyid
), q AS (
  SELECT o.partyid, o.year FROM order_fact o JOIN f ON f.partyid = o.partyid
  WHERE o.year BETWEEN 2014 AND 2023
  GROUP BY o.partyid, o.year, f.first_di
  HAVING count(*) FILTER (WHERE o.completedate > f.first_di) > 0
     AND count(*) FILTER (WHERE o.completedate > f.first_di AND o.base_model IS NOT NULL) = 0
), s AS (
  SELECT partyid, min(year) AS y0 FROM q GROUP BY partyid
)
SELECT s.partyid, CAST(y - s.y0 + 1 AS INTEGER) AS rn, CAST(y AS INTEGER) AS year_predict,
       make_date(CAST(y AS INTEGER), 1, 1) AS date_predict, 0 AS label
FROM s, range(s.y0, 2024) t(y)
