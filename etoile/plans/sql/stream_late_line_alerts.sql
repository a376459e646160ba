SELECT lot_id, magasin_id, produit_id, date_id, retard_jours
FROM (
  SELECT lot_id, magasin_id, produit_id, date_id, CAST(CAST(recu_a AS DATE) - date_id AS INTEGER) AS retard_jours
  FROM (
    SELECT lot_id, recu_a, magasin_id, produit_id,
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS date_id
    FROM (SELECT *, regexp_replace(CASE WHEN date_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE date_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS d FROM ventes)
  )
)
WHERE retard_jours > 30
ORDER BY lot_id, magasin_id, produit_id, date_id
