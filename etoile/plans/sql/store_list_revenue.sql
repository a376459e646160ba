SELECT v.magasin_id, CAST(sum(v.quantite * p.prix_ht) AS DECIMAL(38,4)) AS chiffre_affaires
FROM fact v JOIN produits p ON v.produit_id = p.produit_id
GROUP BY v.magasin_id ORDER BY chiffre_affaires DESC, v.magasin_id
