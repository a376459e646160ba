SELECT categorie, count(*) AS produits, min(prix_ht) AS prix_min, max(prix_ht) AS prix_max,
  CAST(avg(prix_ht) AS DOUBLE) AS prix_moyen, count(DISTINCT fournisseur) AS fournisseurs
FROM produits GROUP BY categorie ORDER BY categorie
