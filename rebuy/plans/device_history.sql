-- Latest status per device and release: reports at the largest update time,
-- merged per market, activation date and licence.
WITH r AS (
  SELECT *, substring(bundlenumber, 1, 4) AS rel FROM device_status
  WHERE deviceid IS NOT NULL AND bundlenumber IS NOT NULL AND bundleupdatedate IS NOT NULL
), mx AS (
  SELECT deviceid, rel, max(bundleupdatedate) AS m FROM r GROUP BY deviceid, rel
), merged AS (
  SELECT r.deviceid, max(platformtype) AS platformtype, max(dealerid) AS dealerid, max(bpnumber) AS bpnumber,
         max(recordcreateddate) AS recordcreateddate, r.market, r.firsttimeactivateddate,
         min(subscribedstatus) AS subscribedstatus, r.rel AS bundlenumber, max(bundledid) AS bundledid,
         r.bundleupdatedate, max(bundleupdatedby) AS bundleupdatedby, r.licenserecordid,
         max(lastupgradefree) AS lastupgradefree, max(serialnumber) AS serialnumber_orig,
         upper(CASE WHEN length(r.deviceid) % 2 = 0 AND regexp_full_match(r.deviceid, '[0-9A-Fa-f]*')
                    THEN try(decode(unhex(r.deviceid))) END) AS decoded
  FROM r JOIN mx ON mx.deviceid = r.deviceid AND mx.rel = r.rel AND mx.m = r.bundleupdatedate
  GROUP BY r.deviceid, r.rel, r.bundleupdatedate, r.market, r.firsttimeactivateddate, r.licenserecordid
)
SELECT deviceid, platformtype, dealerid, bpnumber, recordcreateddate, market, firsttimeactivateddate,
       subscribedstatus, bundlenumber, bundledid, bundleupdatedate, bundleupdatedby, licenserecordid,
       lastupgradefree, serialnumber_orig,
       CASE WHEN length(decoded) = 12 AND regexp_full_match(decoded, '[A-Z0-9]*') THEN decoded END AS serialnumber
FROM merged
