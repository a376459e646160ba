SELECT date_id, sum(montant) AS chiffre_affaires, sum(quantite) AS quantite
FROM fact GROUP BY date_id ORDER BY date_id
