-- Device model and tier of each distinct platform text by the keyword rules.
SELECT platform, base_model, CAST(CASE WHEN base_model IN ('VERDICT', 'VERUS', 'ZEUS') THEN 1 WHEN base_model IN ('MODIS', 'TRITON') THEN 2
            WHEN base_model IN ('APOLLO', 'SOLUS') THEN 3 ELSE 4 END AS INTEGER) AS tier
FROM (SELECT platform, CASE WHEN upper(platform) LIKE '%ZEUS%' THEN 'ZEUS' WHEN upper(platform) LIKE '%VERUS%' THEN 'VERUS'
            WHEN upper(platform) LIKE '%VERDICT%' THEN 'VERDICT' WHEN upper(platform) LIKE '%TRITON%' THEN 'TRITON'
            WHEN upper(platform) LIKE '%MODIS%' THEN 'MODIS' WHEN upper(platform) LIKE '%APOLLO%' THEN 'APOLLO'
            WHEN upper(platform) LIKE '%SOLUS%' THEN 'SOLUS' WHEN upper(platform) LIKE '%ETHOS%' THEN 'ETHOS'
            WHEN upper(platform) LIKE '%MICROSCAN%' THEN 'MICROSCAN' WHEN upper(platform) LIKE '%VANTAGE%' THEN 'VANTAGE'
            WHEN upper(platform) LIKE '%P1000%' THEN 'P1000' WHEN upper(platform) = 'EEMS348' THEN 'ZEUS'
            ELSE 'SOLUS' END AS base_model FROM (SELECT DISTINCT platform FROM opportunity_list))
