SELECT produit_id, designation, categorie, prix_ht FROM produits
WHERE produit_id NOT IN (SELECT produit_id FROM fact) ORDER BY produit_id
