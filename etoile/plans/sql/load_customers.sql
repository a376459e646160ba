SELECT client_id, nom, age, ville, categorie_client FROM clients ORDER BY client_id
