-- Order lines without their order, line type or catalogue item, per franchise.
SELECT d.client_key, count(*) AS lines,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.client_key = d.client_key AND o.clientguid = d.orderidclientguid)) AS no_order,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM line_types l WHERE l.client_key = d.client_key AND l.orderdetailid = d.clientguid)) AS no_line_type,
       count(*) FILTER (WHERE d.partnumber IS NULL OR NOT EXISTS (SELECT 1 FROM item_catalog i WHERE i.item = d.partnumber)) AS no_item
FROM order_details d GROUP BY d.client_key
