, m AS (SELECT t.annee, t.mois_num, sum(v.montant) AS ca FROM fact v JOIN temps t ON v.date_id = t.date_id GROUP BY 1, 2)
SELECT m.annee, m.mois_num,
  CASE WHEN p.ca <> 0 THEN CAST(m.ca - p.ca AS DOUBLE) / CAST(p.ca AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.annee * 12 + p.mois_num = m.annee * 12 + m.mois_num - 1
ORDER BY m.annee, m.mois_num
