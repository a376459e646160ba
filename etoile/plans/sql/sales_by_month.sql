SELECT t.annee, t.mois_num, sum(v.montant) AS chiffre_affaires, sum(v.quantite) AS quantite
FROM fact v JOIN temps t ON v.date_id = t.date_id
GROUP BY t.annee, t.mois_num ORDER BY t.annee, t.mois_num
