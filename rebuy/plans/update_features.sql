-- Update count, recency and span per snapshot, each release counted once at its earliest date.
WITH u AS (
  SELECT ss.idx, u.release, min(u.update_date) AS d
  FROM snapshot_serials ss
  JOIN release_updates_clean u ON u.serialnumber = ss.serialnumber_fuzzy AND u.update_date < ss.date_predict
  GROUP BY ss.idx, u.release
), a AS (
  SELECT idx, count(*) AS c, max(d) AS newest, min(d) AS oldest FROM u GROUP BY idx
)
SELECT ss.idx, ss.serialnumber_fuzzy, CAST(a.c AS BIGINT) AS update_count,
       CAST(ss.date_predict - a.newest AS INTEGER) AS last_update_distance,
       CAST(ss.date_predict - a.oldest AS INTEGER) AS update_frequency,
       CAST(ss.serialnumber_fuzzy IS NOT NULL AS INTEGER) AS has_serial
FROM snapshot_serials ss LEFT JOIN a ON a.idx = ss.idx
