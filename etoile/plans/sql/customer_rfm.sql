SELECT client_id, max(date_id) AS derniere_visite,
  CAST((SELECT max(date_id) FROM fact) - max(date_id) AS INTEGER) AS recence_jours,
  count(DISTINCT (date_id, magasin_id)) AS frequence, sum(montant) AS montant_total,
  CAST(sum(montant) AS DOUBLE) / count(DISTINCT (date_id, magasin_id)) AS panier_moyen
FROM fact GROUP BY client_id ORDER BY client_id
