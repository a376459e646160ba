SELECT p.categorie, sum(v.montant) AS chiffre_affaires, sum(v.quantite) AS quantite
FROM fact v JOIN produits p ON v.produit_id = p.produit_id
GROUP BY p.categorie ORDER BY chiffre_affaires DESC, p.categorie
