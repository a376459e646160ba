WITH d AS (
  SELECT lot_id, CAST(recu_a AS DATE) AS lot_date,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END AS date_id
  FROM (SELECT *, regexp_replace(CASE WHEN date_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE date_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t FROM ventes)
)
SELECT lot_id, max(lot_date) AS lot_date, count(*) AS lignes,
  count(*) FILTER (WHERE lot_date - date_id > 1) AS en_retard, CAST(max(lot_date - date_id) AS INTEGER) AS max_retard
FROM d WHERE date_id IS NOT NULL GROUP BY lot_id ORDER BY lot_id
