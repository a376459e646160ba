SELECT t.annee, min(t.mois) AS mois, sum(v.montant) AS chiffre_affaires
FROM fact v JOIN temps t ON v.date_id = t.date_id
GROUP BY t.annee, t.mois_num ORDER BY t.annee, t.mois_num
