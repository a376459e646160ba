SELECT p.categorie, t.mois, sum(v.quantite) AS total_ventes
FROM fact v JOIN produits p ON v.produit_id = p.produit_id JOIN temps t ON v.date_id = t.date_id
GROUP BY p.categorie, t.mois ORDER BY t.mois, total_ventes DESC, p.categorie
