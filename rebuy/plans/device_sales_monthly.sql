-- Device lines, buyers and revenue per month, model and country.
SELECT CAST(date_trunc('month', completedate) AS DATE) AS month_start, base_model, country,
       count(*) AS lines, count(DISTINCT partyid) AS buyers, CAST(sum(sale_list_price) AS DECIMAL(28, 2)) AS revenue
FROM order_fact WHERE base_model IS NOT NULL AND completedate IS NOT NULL
GROUP BY 1, 2, 3
