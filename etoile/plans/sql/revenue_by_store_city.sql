SELECT l.ville, sum(v.montant) AS chiffre_affaires, count(DISTINCT v.magasin_id) AS magasins
FROM fact v JOIN localisation l ON v.magasin_id = l.magasin_id
GROUP BY 1 ORDER BY chiffre_affaires DESC, l.ville
