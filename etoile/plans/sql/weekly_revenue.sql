SELECT isoyear(date_id) AS annee_iso, week(date_id) AS semaine, sum(montant) AS chiffre_affaires, sum(quantite) AS quantite
FROM fact GROUP BY 1, 2 ORDER BY 1, 2
