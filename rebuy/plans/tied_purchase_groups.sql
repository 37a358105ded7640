-- Device purchases of one party at the same instant.
SELECT partyid, completedate, count(*) AS lines, count(DISTINCT item_sku) AS items, count(DISTINCT shoppartyid) AS shops
FROM order_fact WHERE base_model IS NOT NULL AND partyid IS NOT NULL AND shoppartyid IS NOT NULL
GROUP BY partyid, completedate HAVING count(*) >= 2
