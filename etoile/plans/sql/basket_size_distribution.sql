SELECT lignes AS lignes_par_panier, count(*) AS paniers, sum(valeur) AS chiffre_affaires
FROM (SELECT date_id, client_id, magasin_id, count(*) AS lignes, sum(montant) AS valeur FROM fact GROUP BY 1, 2, 3)
GROUP BY 1 ORDER BY 1
