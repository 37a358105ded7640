-- Devices per release, first installation seen, devices within 90 days and the lower median delay.
WITH f AS (
  SELECT release, serialnumber, min(update_date) AS d FROM release_updates_clean
  WHERE update_date IS NOT NULL GROUP BY release, serialnumber
), s AS (
  SELECT release, min(d) AS first_seen FROM f GROUP BY release
)
SELECT f.release, count(*) AS devices, s.first_seen,
       count(*) FILTER (WHERE f.d - s.first_seen <= 90) AS within_90,
       CAST(quantile_disc(f.d - s.first_seen, 0.5) AS INTEGER) AS median_days
FROM f JOIN s ON s.release = f.release GROUP BY f.release, s.first_seen
