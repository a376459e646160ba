SELECT c.client_id, c.categorie_client, c.ville, s.last AS derniere_visite, s.last IS NULL AS jamais
FROM clients c LEFT JOIN (SELECT client_id, max(date_id) AS last FROM fact GROUP BY 1) s ON c.client_id = s.client_id
WHERE s.last IS NULL OR s.last < (SELECT max(date_id) FROM fact) - INTERVAL 89 DAY
ORDER BY c.client_id
