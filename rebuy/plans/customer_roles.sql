-- Effective customer GUID, shop GUID and owner flag of every account.
SELECT client_key, clientguid,
       CASE WHEN custtypeid = 4 AND positiontypeid = 157 AND shopref IS NOT NULL THEN shopref ELSE clientguid END AS guid,
       CASE custtypeid WHEN 3 THEN clientguid WHEN 4 THEN shopref END AS shopguid,
       CASE WHEN positiontypeid = 157 THEN 1 WHEN custtypeid = 3 THEN 1 ELSE 0 END AS shopowner
FROM accounts
