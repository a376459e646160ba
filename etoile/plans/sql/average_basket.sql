SELECT magasin_id, CAST(sum(montant) AS DOUBLE) / count(DISTINCT (date_id, client_id)) AS average_basket
FROM fact GROUP BY magasin_id ORDER BY magasin_id
