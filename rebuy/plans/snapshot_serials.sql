-- Each snapshot's earliest serial-bearing purchase before the snapshot date.
WITH c AS (
  SELECT s.idx, f.serialnumber_fuzzy,
         row_number() OVER (PARTITION BY s.idx ORDER BY f.completedate, f.serialnumber_fuzzy) AS rn
  FROM monthly_snapshots s
  JOIN order_fact f ON f.partyid = s.partyid AND f.serialnumber_fuzzy IS NOT NULL
                   AND f.completedate < CAST(s.date_predict AS TIMESTAMP)
)
SELECT s.idx, s.partyid, s.date_predict, c.serialnumber_fuzzy
FROM monthly_snapshots s LEFT JOIN c ON c.idx = s.idx AND c.rn = 1
