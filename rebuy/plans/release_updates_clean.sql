-- Timely updates of allowed releases, renamed to four-digit years.
SELECT serialnumber, '20' || split_part(bundlenumber, '.', 1) || '.' || split_part(bundlenumber, '.', 2) AS release,
       CAST(try_strptime(substr(bundleupdatedate, 1, 10), '%Y-%m-%d') AS DATE) AS update_date
FROM device_history
WHERE serialnumber IS NOT NULL
  AND bundlenumber IN ('15.2', '15.4', '16.2', '16.4', '17.2', '17.4', '18.2', '18.4', '19.2', '19.4', '20.2',
                       '20.4', '21.2', '21.4', '22.2', '22.4')
  AND TRY_CAST(substr(bundleupdatedate, 1, 4) AS INTEGER)
      BETWEEN CAST('20' || split_part(bundlenumber, '.', 1) AS INTEGER)
          AND CAST('20' || split_part(bundlenumber, '.', 1) AS INTEGER) + 1
