SELECT l.region, t.annee, t.mois_num, sum(v.montant) AS chiffre_affaires, sum(v.quantite) AS quantite
FROM fact v JOIN localisation l ON v.magasin_id = l.magasin_id JOIN temps t ON v.date_id = t.date_id
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
