-- Snapshot count and positives per label and year.
SELECT year_predict, count(*) AS snapshots, count(*) FILTER (WHERE label1 = 1) AS pos1,
       count(*) FILTER (WHERE label2 = 1) AS pos2, count(*) FILTER (WHERE label3 = 1) AS pos3
FROM monthly_snapshots GROUP BY year_predict
