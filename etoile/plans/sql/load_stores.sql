SELECT magasin_id, ville, region, surface_m2 FROM localisation ORDER BY magasin_id
