SELECT produit_id, designation, categorie, prix_ht, fournisseur FROM produits ORDER BY produit_id
