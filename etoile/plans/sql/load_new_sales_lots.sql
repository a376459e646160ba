SELECT date_id, produit_id, client_id, magasin_id, quantite, montant FROM fact
ORDER BY date_id, produit_id, client_id, magasin_id
