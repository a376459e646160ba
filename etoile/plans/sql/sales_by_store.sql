SELECT magasin_id, sum(montant) AS chiffre_affaires, sum(quantite) AS quantite
FROM fact GROUP BY magasin_id ORDER BY chiffre_affaires DESC, magasin_id
