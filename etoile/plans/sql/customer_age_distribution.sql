SELECT categorie_client,
  CASE WHEN age < 25 THEN 'Jeunes (<25)' WHEN age BETWEEN 25 AND 40 THEN 'Adultes (25-40)' ELSE 'Seniors (40+)' END AS tranche_age,
  count(*) AS total
FROM clients GROUP BY 1, 2 ORDER BY total DESC, categorie_client, tranche_age
