-- Shop activity over the 365 days before 2024-01-15.
SELECT shoppartyid, count(DISTINCT partyid) AS buyers, count(*) AS lines,
       count(*) FILTER (WHERE base_model IS NOT NULL) AS devices, CAST(sum(item_price) AS DECIMAL(28, 2)) AS spend
FROM order_fact
WHERE shoppartyid IS NOT NULL AND completedate >= TIMESTAMP '2023-01-15' AND completedate < TIMESTAMP '2024-01-15'
GROUP BY shoppartyid
