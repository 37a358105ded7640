-- Revenue, discounts, lines, trade-ins and customers per franchise and year.
SELECT bpn, year, count(*) AS lines, CAST(sum(sale_list_price) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(discount_amount) AS DECIMAL(28, 2)) AS discount,
       count(*) FILTER (WHERE linetype = 'TRADEIN') AS trade_ins, count(DISTINCT guid) AS customers
FROM order_fact GROUP BY bpn, year
