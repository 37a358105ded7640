-- Rows read, loaded and quarantined per raw table under the basic load rules.
WITH t AS (
  SELECT 'order_headers' AS table_name, (clientguid IS NULL OR trim(clientguid) = '' OR isdeleted IS NULL OR isdeleted NOT IN (0, 1)) AS bad FROM order_headers
  UNION ALL SELECT 'order_details', (clientguid IS NULL OR trim(clientguid) = '' OR isdeleted IS NULL OR isdeleted NOT IN (0, 1)) FROM order_details
  UNION ALL SELECT 'line_types', (orderdetailid IS NULL OR trim(orderdetailid) = '' OR isdeleted IS NULL OR isdeleted NOT IN (0, 1)) FROM line_types
  UNION ALL SELECT 'accounts', (clientguid IS NULL OR trim(clientguid) = '' OR isdeleted IS NULL OR isdeleted NOT IN (0, 1)) FROM accounts
  UNION ALL SELECT 'addresses', (clientguid IS NULL OR trim(clientguid) = '' OR isdeleted IS NULL OR isdeleted NOT IN (0, 1)) FROM addresses
  UNION ALL SELECT 'identity_map', (clientkey IS NULL OR trim(clientkey) = '') FROM identity_map
  UNION ALL SELECT 'purchase_log', (user_id IS NULL OR trim(user_id) = '') FROM purchase_log
  UNION ALL SELECT 'device_status', (recordid IS NULL OR deviceid IS NULL OR length(deviceid) % 2 <> 0 OR NOT regexp_full_match(deviceid, '[0-9A-Fa-f]*')) FROM device_status
  UNION ALL SELECT 'opportunity_list', (cartridgeelectronicserialnumber IS NULL OR trim(cartridgeelectronicserialnumber) = ''
      OR length(cartridgeelectronicserialnumber) % 2 <> 0 OR NOT regexp_full_match(cartridgeelectronicserialnumber, '[0-9A-Fa-f]*')) FROM opportunity_list
  UNION ALL SELECT 'item_catalog', (item IS NULL OR trim(item) = '') FROM item_catalog
  UNION ALL SELECT 'franchise_map', (client_key IS NULL OR trim(client_key) = '') FROM franchise_map
  UNION ALL SELECT 'shop_types', (shoptypeid IS NULL) FROM shop_types
)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_loaded,
       count(*) FILTER (WHERE bad) AS rows_quarantined
FROM t GROUP BY table_name
