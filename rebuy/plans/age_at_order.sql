-- Buyer age at each order, -1 for non-persons and 0 outside 18-100 or unreadable.
SELECT o.clientguid AS order_guid, o.client_key, o.completedate, a.custtypeid, a.birthdate,
       CAST(CASE WHEN a.custtypeid = 4 THEN
         CASE WHEN floor(((year(o.completedate) * 10000 + month(o.completedate) * 100 + day(o.completedate))
                  - (year(bd) * 10000 + month(bd) * 100 + day(bd))) / 10000) BETWEEN 18 AND 100
              THEN floor(((year(o.completedate) * 10000 + month(o.completedate) * 100 + day(o.completedate))
                  - (year(bd) * 10000 + month(bd) * 100 + day(bd))) / 10000) ELSE 0 END
         ELSE -1 END AS INTEGER) AS age
FROM order_headers o
JOIN (SELECT *, try_strptime(substr(birthdate, 1, 10), '%Y-%m-%d') AS bd FROM accounts) a
  ON a.client_key = o.client_key AND a.clientguid = o.custidclientguid
