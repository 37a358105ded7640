-- Releases installed per serial in order, and consecutive installs more than a year apart.
WITH f AS (
  SELECT serialnumber, release, min(update_date) AS update_date FROM release_updates_clean GROUP BY 1, 2
), o AS (
  SELECT *, lag(update_date) OVER (PARTITION BY serialnumber ORDER BY update_date, release) AS prev FROM f
)
SELECT serialnumber, list({'release': release, 'update_date': update_date} ORDER BY update_date, release) AS releases,
       CAST(count(*) AS INTEGER) AS n_releases,
       CAST(count(*) FILTER (WHERE update_date - prev > 365) AS INTEGER) AS gaps_over_year
FROM o GROUP BY serialnumber
