-- Repeat device purchases from 2014 on, numbered per party (NULL party is one group).
SELECT partyid, CAST(rn AS INTEGER) AS rn, completedate, CAST(year(completedate) AS INTEGER) AS year_predict,
       make_date(CAST(year(completedate) AS INTEGER), 1, 1) AS date_predict, item_sku, base_model, 1 AS label
FROM (
  SELECT *, row_number() OVER (PARTITION BY partyid ORDER BY completedate NULLS LAST, item_sku NULLS LAST,
                                                        serialnumber_fuzzy NULLS LAST) AS rn
  FROM order_fact WHERE base_model IS NOT NULL
) WHERE rn >= 2 AND year(completedate) >= 2014
