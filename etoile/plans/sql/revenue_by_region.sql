SELECT l.region, sum(v.montant) AS chiffre_affaires
FROM fact v JOIN localisation l ON v.magasin_id = l.magasin_id
GROUP BY l.region ORDER BY chiffre_affaires DESC, region
