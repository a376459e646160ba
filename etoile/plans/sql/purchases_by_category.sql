SELECT p.categorie, count(v.produit_id) AS nombre_achats
FROM fact v JOIN produits p ON v.produit_id = p.produit_id
GROUP BY p.categorie ORDER BY nombre_achats DESC, p.categorie
