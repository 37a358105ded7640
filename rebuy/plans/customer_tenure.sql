-- First and last order, lines, devices and active years per party.
SELECT partyid, min(completedate) AS first_order, max(completedate) AS last_order, count(*) AS lines,
       count(*) FILTER (WHERE base_model IS NOT NULL) AS devices, count(DISTINCT year(completedate)) AS active_years
FROM order_fact WHERE partyid IS NOT NULL GROUP BY partyid
