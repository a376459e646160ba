SELECT t.jour, sum(v.montant) AS total_ca
FROM fact v JOIN temps t ON v.date_id = t.date_id
GROUP BY t.jour ORDER BY total_ca DESC, t.jour
