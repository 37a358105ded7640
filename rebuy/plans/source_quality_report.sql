-- Rows, exact repeats, NULL and distinct first-column values per raw table.
SELECT 'order_headers' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeat_rows, count(*) FILTER (WHERE clientguid IS NULL) AS null_first, count(DISTINCT clientguid) AS distinct_first FROM order_headers
UNION ALL SELECT 'order_details', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_details)), count(*) FILTER (WHERE clientguid IS NULL), count(DISTINCT clientguid) FROM order_details
UNION ALL SELECT 'line_types', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM line_types)), count(*) FILTER (WHERE orderdetailid IS NULL), count(DISTINCT orderdetailid) FROM line_types
UNION ALL SELECT 'accounts', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)), count(*) FILTER (WHERE clientguid IS NULL), count(DISTINCT clientguid) FROM accounts
UNION ALL SELECT 'addresses', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM addresses)), count(*) FILTER (WHERE clientguid IS NULL), count(DISTINCT clientguid) FROM addresses
UNION ALL SELECT 'identity_map', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM identity_map)), count(*) FILTER (WHERE clientkey IS NULL), count(DISTINCT clientkey) FROM identity_map
UNION ALL SELECT 'purchase_log', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_log)), count(*) FILTER (WHERE user_id IS NULL), count(DISTINCT user_id) FROM purchase_log
UNION ALL SELECT 'device_status', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM device_status)), count(*) FILTER (WHERE recordid IS NULL), count(DISTINCT recordid) FROM device_status
UNION ALL SELECT 'opportunity_list', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM opportunity_list)), count(*) FILTER (WHERE cartridgeelectronicserialnumber IS NULL), count(DISTINCT cartridgeelectronicserialnumber) FROM opportunity_list
UNION ALL SELECT 'item_catalog', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM item_catalog)), count(*) FILTER (WHERE item IS NULL), count(DISTINCT item) FROM item_catalog
UNION ALL SELECT 'franchise_map', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM franchise_map)), count(*) FILTER (WHERE client_key IS NULL), count(DISTINCT client_key) FROM franchise_map
UNION ALL SELECT 'shop_types', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_types)), count(*) FILTER (WHERE shoptypeid IS NULL), count(DISTINCT shoptypeid) FROM shop_types
