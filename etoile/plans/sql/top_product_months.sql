SELECT p.designation, t.mois, t.annee, sum(v.montant) AS chiffre_affaires
FROM fact v JOIN produits p ON v.produit_id = p.produit_id JOIN temps t ON v.date_id = t.date_id
GROUP BY p.designation, t.mois, t.annee
ORDER BY chiffre_affaires DESC, designation, mois, annee
LIMIT 10
