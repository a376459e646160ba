SELECT p.fournisseur, sum(v.montant) AS chiffre_affaires, sum(v.quantite) AS quantite, count(DISTINCT v.produit_id) AS produits
FROM fact v JOIN produits p ON v.produit_id = p.produit_id
GROUP BY 1 ORDER BY chiffre_affaires DESC, p.fournisseur
