-- Hex device ids decoded to 12-character serials.
SELECT deviceid, CASE WHEN length(t) = 12 AND regexp_full_match(t, '[A-Z0-9]*') THEN t END AS serialnumber
FROM (SELECT DISTINCT deviceid,
             upper(CASE WHEN length(deviceid) % 2 = 0 AND regexp_full_match(deviceid, '[0-9A-Fa-f]*')
                        THEN try(decode(unhex(deviceid))) END) AS t
      FROM device_status)
