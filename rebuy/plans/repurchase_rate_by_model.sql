-- 12-month repurchase rate by model and device age band.
SELECT base_model, CASE WHEN gap_day IS NOT NULL THEN CAST(least(floor(gap_day / 365), 5) AS INTEGER) END AS age_band, count(*) AS snapshots,
       count(*) FILTER (WHERE label3 = 1) AS rebuy_12,
       CAST(count(*) FILTER (WHERE label3 = 1) AS DOUBLE) / count(*) AS rate
FROM monthly_snapshots GROUP BY 1, 2
