SELECT c.categorie_client,
  CASE WHEN c.age < 25 THEN 'Jeunes (<25)' WHEN c.age BETWEEN 25 AND 40 THEN 'Adultes (25-40)' ELSE 'Seniors (40+)' END AS tranche_age,
  sum(v.montant) AS chiffre_affaires, count(DISTINCT v.client_id) AS clients,
  count(DISTINCT (v.date_id, v.client_id, v.magasin_id)) AS paniers
FROM fact v JOIN clients c ON v.client_id = c.client_id
GROUP BY 1, 2 ORDER BY 1, 2
