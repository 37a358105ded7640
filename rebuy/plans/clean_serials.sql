-- Serial repair stages of every order line.
SELECT clientguid, serialnumber, serialnumber_raw, serialnumber_cut, serialnumber_adj
FROM order_details LEFT JOIN serial_forms ON typed = serialnumber
