-- Every serial number as staff typed it, with its repaired forms.
WITH typed AS (
  SELECT DISTINCT serialnumber AS typed, upper(replace(replace(serialnumber, ' ', ''), 'USED', '')) AS tidy
  FROM order_details WHERE serialnumber IS NOT NULL
), pieces AS (
  SELECT *, string_split(tidy, '-') AS piece FROM typed
), judged AS (
  SELECT *, CASE len(piece) WHEN 1 THEN length(tidy) IN (13, 14) ELSE length(piece[1]) IN (3, 6, 7) END AS has_noise
  FROM pieces
), cut AS (
  SELECT typed, tidy, CASE
      WHEN has_noise THEN left(translate(tidy, '-_+=.`/;*~ ', ''), 12)
      WHEN len(piece) = 1 OR length(piece[1]) <= length(piece[2]) THEN coalesce(piece[2], tidy)
      ELSE piece[1] END AS short
  FROM judged
), decoded AS (
  SELECT *, CASE WHEN length(short) >= 20 AND regexp_full_match(short, '([0-9A-F]{2})+')
                 THEN upper(left(translate(try(decode(unhex(short))), '-. ', ''), 12)) END AS plain
  FROM cut
)
SELECT typed, tidy AS serialnumber_raw, short AS serialnumber_cut,
       CASE WHEN length(short) = 12 THEN short WHEN regexp_full_match(plain, '[A-Z0-9]*') THEN plain END AS serialnumber_adj
FROM decoded
