-- Status reports stored more than 30 days after their update, per release.
WITH r AS (
  SELECT substring(bundlenumber, 1, 4) AS release, recordcreateddate,
         coalesce(try_strptime(substr(bundleupdatedate, 1, 19), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(substr(bundleupdatedate, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS u
  FROM device_status WHERE recordcreateddate IS NOT NULL AND bundlenumber IS NOT NULL
)
SELECT release, count(*) AS reports,
       count(*) FILTER (WHERE date_diff('microsecond', u, recordcreateddate) > 30 * 86400000000) AS late,
       CAST(floor(max(date_diff('microsecond', u, recordcreateddate)) / 86400000000) AS BIGINT) AS max_delay_days
FROM r WHERE u IS NOT NULL GROUP BY release
