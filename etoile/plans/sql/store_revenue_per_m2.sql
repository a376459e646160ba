SELECT v.magasin_id, l.surface_m2, sum(v.montant) AS chiffre_affaires,
  CASE WHEN l.surface_m2 > 0 THEN CAST(sum(v.montant) AS DOUBLE) / l.surface_m2 END AS ca_par_m2
FROM fact v JOIN localisation l ON v.magasin_id = l.magasin_id
GROUP BY v.magasin_id, l.surface_m2 ORDER BY ca_par_m2 DESC NULLS LAST, v.magasin_id
