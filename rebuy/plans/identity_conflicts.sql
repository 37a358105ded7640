-- Account keys resolved to more than one party.
SELECT clientkey, clientguid, count(DISTINCT partyid) AS n_parties, min(partyid) AS min_partyid, max(partyid) AS max_partyid
FROM identity_map GROUP BY 1, 2 HAVING count(DISTINCT partyid) >= 2
