SELECT isodow(date_id) AS jour_semaine, sum(montant) AS chiffre_affaires, count(*) AS lignes
FROM fact GROUP BY 1 ORDER BY 1
