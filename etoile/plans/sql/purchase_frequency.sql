SELECT client_id, count(DISTINCT (date_id, magasin_id)) AS baskets
FROM fact GROUP BY client_id ORDER BY baskets DESC, client_id
