SELECT p.produit_id, coalesce(s.ca, 0) AS chiffre_affaires
FROM produits p LEFT JOIN (SELECT produit_id, sum(montant) AS ca FROM fact GROUP BY 1) s ON p.produit_id = s.produit_id
ORDER BY chiffre_affaires DESC, p.produit_id LIMIT 10
