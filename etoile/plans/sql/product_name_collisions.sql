SELECT designation, count(*) AS codes, count(DISTINCT categorie) AS categories, min(prix_ht) AS prix_min, max(prix_ht) AS prix_max
FROM produits GROUP BY designation HAVING count(*) >= 2 ORDER BY designation
