SELECT date_id, jour, semaine, mois, annee, mois_num FROM temps ORDER BY date_id
