-- Device lines with a usable serial, and those known to device history and installed base, per year.
SELECT year, count(base_model) AS device_lines,
       count(serialnumber_fuzzy) FILTER (WHERE base_model IS NOT NULL) AS with_serial,
       count(*) FILTER (WHERE base_model IS NOT NULL AND serialnumber_fuzzy IN (SELECT serialnumber FROM device_history WHERE serialnumber IS NOT NULL)) AS in_history,
       count(*) FILTER (WHERE base_model IS NOT NULL AND serialnumber_fuzzy IN (SELECT serialnumber FROM installed_base WHERE serialnumber IS NOT NULL)) AS in_base
FROM order_fact GROUP BY year
