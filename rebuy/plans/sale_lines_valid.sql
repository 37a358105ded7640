-- Valid completed sale lines: every join and filter in its plain SQL form.
SELECT o.client_key AS bpn, o.clientguid AS order_guid, d.clientguid AS line_guid, o.custidclientguid,
       o.completedate, d.partnumber, d.serialnumber, d.listprice, d.miscallowance, lt.linetypeid,
       b.custtypeid, b.positiontypeid, b.shopref, b.birthdate, b.callday, st.type AS shop_type_text,
       i.line, i.curr_item_price, i.base_model, i.tier, f.company
FROM order_details d
JOIN order_headers o ON o.client_key = d.client_key AND o.clientguid = d.orderidclientguid
JOIN line_types lt ON lt.client_key = d.client_key AND lt.orderdetailid = d.clientguid
JOIN accounts b ON b.client_key = o.client_key AND b.clientguid = o.custidclientguid
JOIN accounts s ON s.client_key = b.client_key AND s.clientguid = b.shopref
JOIN shop_types st ON st.shoptypeid = s.shoptypeid AND st.groupid = s.groupid
JOIN addresses a ON a.client_key = b.client_key AND a.clientguid = b.addrid
JOIN item_catalog i ON i.item = d.partnumber
LEFT JOIN franchise_map f ON f.client_key = o.client_key
WHERE o.orderstatus = 10 AND o.ordertypeid = 4 AND d.quantity > 0 AND lt.linetypeid IN (1, 6)
  AND o.completedate >= TIMESTAMP '1900-01-01'
  AND o.isdeleted = 0 AND d.isdeleted = 0 AND lt.isdeleted = 0
  AND b.isdeleted = 0 AND s.isdeleted = 0 AND a.isdeleted = 0
  AND (i.item <> 'EEMS343H' OR i.curr_item_price <> 1642)
  AND (upper(a.name1) NOT LIKE '%CASH%' OR upper(a.name2) NOT LIKE '%CASH%'
       OR upper(a.name1) NOT LIKE 'WALK%' OR upper(a.name2) NOT LIKE 'WALK%')
