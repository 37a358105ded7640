-- Installed devices per model, tier and upgrade year.
SELECT base_model, tier, CAST(year(upgradedate) AS INTEGER) AS upgrade_year, count(*) AS rows,
       count(DISTINCT serialnumber) AS serials, count(*) FILTER (WHERE serialnumber IS NULL) AS no_serial
FROM installed_base GROUP BY 1, 2, 3
