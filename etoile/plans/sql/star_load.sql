-- The star as the default load stores it (on_violation 'fail'), restated over the raw feeds.
-- Each feed: mark missing tokens, strip outer white space, type; first failing reason;
-- violations fail their whole lot; per key, the row of the latest loaded lot wins.
WITH
p0 AS (
  SELECT lot_id,
    regexp_replace(CASE WHEN produit_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE produit_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS produit_id,
    regexp_replace(CASE WHEN designation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE designation END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS designation,
    regexp_replace(CASE WHEN categorie IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE categorie END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS categorie,
    TRY_CAST(regexp_replace(CASE WHEN prix_ht IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE prix_ht END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) AS prix_ht,
    regexp_replace(CASE WHEN fournisseur IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE fournisseur END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS fournisseur
  FROM dim_produits
),
p1 AS (
  SELECT *,
    CASE WHEN produit_id IS NULL OR designation IS NULL OR categorie IS NULL OR prix_ht IS NULL OR fournisseur IS NULL
         THEN 'missing' END AS always_reason
  FROM p0
),
p2 AS (
  SELECT *,
    CASE WHEN always_reason IS NULL THEN
      CASE WHEN length(produit_id) > 50 OR length(designation) > 255 OR length(categorie) > 100 OR length(fournisseur) > 255 THEN 'limit'
           WHEN count(*) FILTER (WHERE always_reason IS NULL) OVER (PARTITION BY lot_id, produit_id) > 1 THEN 'duplicate_key'
      END
    END AS violation
  FROM p1
),
p3 AS (
  SELECT * FROM p2
  WHERE always_reason IS NULL AND violation IS NULL
    AND lot_id NOT IN (SELECT lot_id FROM p2 WHERE violation IS NOT NULL)
),
produits AS (
  SELECT produit_id, designation, categorie, prix_ht, fournisseur
  FROM (SELECT *, row_number() OVER (PARTITION BY produit_id ORDER BY lot_id DESC) AS rn FROM p3)
  WHERE rn = 1
),
c0 AS (
  SELECT lot_id,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN client_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE client_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS client_id,
    regexp_replace(CASE WHEN nom IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE nom END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS nom,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE age END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS age,
    regexp_replace(CASE WHEN ville IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE ville END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS ville,
    CASE upper(CASE WHEN categorie_client IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE categorie_client END)
      WHEN 'VIP' THEN 'VIP' WHEN 'PARTICULIER' THEN 'Particulier' WHEN 'ENTREPRISE' THEN 'Entreprise'
      ELSE upper(CASE WHEN categorie_client IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE categorie_client END)
    END AS categorie_client
  FROM dim_clients
),
c1 AS (
  SELECT *,
    CASE WHEN client_id IS NULL OR nom IS NULL OR age IS NULL OR categorie_client IS NULL THEN 'missing'
         WHEN categorie_client NOT IN ('VIP', 'Particulier', 'Entreprise') THEN 'domain' END AS always_reason
  FROM c0
),
c2 AS (
  SELECT *,
    CASE WHEN always_reason IS NULL THEN
      CASE WHEN length(nom) > 255 OR length(ville) > 100 THEN 'limit'
           WHEN age < 0 THEN 'check'
           WHEN count(*) FILTER (WHERE always_reason IS NULL) OVER (PARTITION BY lot_id, client_id) > 1 THEN 'duplicate_key'
      END
    END AS violation
  FROM c1
),
c3 AS (
  SELECT * FROM c2
  WHERE always_reason IS NULL AND violation IS NULL
    AND lot_id NOT IN (SELECT lot_id FROM c2 WHERE violation IS NOT NULL)
),
clients AS (
  SELECT client_id, nom, age, ville, categorie_client
  FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY lot_id DESC) AS rn FROM c3)
  WHERE rn = 1
),
l0 AS (
  SELECT lot_id,
    regexp_replace(CASE WHEN magasin_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE magasin_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS magasin_id,
    regexp_replace(CASE WHEN ville IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE ville END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS ville,
    regexp_replace(CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE region END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS region,
    TRY_CAST(round(TRY_CAST(regexp_replace(CASE WHEN surface_m2 IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE surface_m2 END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS surface_m2
  FROM dim_magasin
),
l1 AS (
  SELECT *,
    CASE WHEN magasin_id IS NULL OR ville IS NULL OR region IS NULL OR surface_m2 IS NULL THEN 'missing' END AS always_reason
  FROM l0
),
l2 AS (
  SELECT *,
    CASE WHEN always_reason IS NULL THEN
      CASE WHEN length(magasin_id) > 10 OR length(ville) > 100 OR length(region) > 100 THEN 'limit'
           WHEN count(*) FILTER (WHERE always_reason IS NULL) OVER (PARTITION BY lot_id, magasin_id) > 1 THEN 'duplicate_key'
      END
    END AS violation
  FROM l1
),
l3 AS (
  SELECT * FROM l2
  WHERE always_reason IS NULL AND violation IS NULL
    AND lot_id NOT IN (SELECT lot_id FROM l2 WHERE violation IS NOT NULL)
),
localisation AS (
  SELECT magasin_id, ville, region, surface_m2
  FROM (SELECT *, row_number() OVER (PARTITION BY magasin_id ORDER BY lot_id DESC) AS rn FROM l3)
  WHERE rn = 1
),
t0 AS (
  SELECT lot_id,
    regexp_replace(CASE WHEN date_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE date_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS date_txt,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN jour IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE jour END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS jour,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN semaine IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE semaine END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS semaine,
    regexp_replace(CASE WHEN mois IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE mois END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS mois,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN annee IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE annee END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS annee
  FROM dim_temps
),
t1 AS (
  SELECT lot_id, jour, semaine, mois, annee,
    CASE WHEN regexp_full_match(date_txt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date_txt, '%Y-%m-%d')::DATE END AS date_id
  FROM t0
),
t2 AS (
  SELECT *, month(date_id) AS mois_num,
    CASE WHEN date_id IS NULL OR jour IS NULL OR semaine IS NULL OR mois IS NULL OR annee IS NULL THEN 'missing' END AS always_reason
  FROM t1
),
t3 AS (
  SELECT *,
    CASE WHEN always_reason IS NULL THEN
      CASE WHEN length(mois) > 20 THEN 'limit'
           WHEN jour NOT BETWEEN 1 AND 31 OR semaine NOT BETWEEN 1 AND 53 THEN 'check'
           WHEN count(*) FILTER (WHERE always_reason IS NULL) OVER (PARTITION BY lot_id, date_id) > 1 THEN 'duplicate_key'
      END
    END AS violation
  FROM t2
),
t4 AS (
  SELECT * FROM t3
  WHERE always_reason IS NULL AND violation IS NULL
    AND lot_id NOT IN (SELECT lot_id FROM t3 WHERE violation IS NOT NULL)
),
temps AS (
  SELECT date_id, jour, semaine, mois, annee, mois_num
  FROM (SELECT *, row_number() OVER (PARTITION BY date_id ORDER BY lot_id DESC) AS rn FROM t4)
  WHERE rn = 1
),
v0 AS (
  SELECT lot_id,
    regexp_replace(CASE WHEN date_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE date_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS date_txt,
    regexp_replace(CASE WHEN produit_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE produit_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS produit_id,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(CASE WHEN client_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE client_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS client_id,
    regexp_replace(CASE WHEN magasin_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE magasin_id END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS magasin_id,
    TRY_CAST(round(TRY_CAST(regexp_replace(CASE WHEN quantite IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE quantite END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS quantite,
    TRY_CAST(regexp_replace(CASE WHEN montant IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE montant END, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,2)) AS montant
  FROM ventes
),
v1 AS (
  SELECT lot_id, produit_id, client_id, magasin_id, quantite, montant,
    CASE WHEN regexp_full_match(date_txt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date_txt, '%Y-%m-%d')::DATE END AS date_id
  FROM v0
),
v2 AS (
  SELECT v1.*,
    CASE WHEN v1.date_id IS NULL OR v1.produit_id IS NULL OR v1.client_id IS NULL OR v1.magasin_id IS NULL
              OR v1.quantite IS NULL OR v1.montant IS NULL THEN 'missing'
         WHEN v1.date_id NOT IN (SELECT date_id FROM temps) THEN 'fk'
         WHEN v1.produit_id NOT IN (SELECT produit_id FROM produits) THEN 'fk'
         WHEN v1.client_id NOT IN (SELECT client_id FROM clients) THEN 'fk'
         WHEN v1.magasin_id NOT IN (SELECT magasin_id FROM localisation) THEN 'fk'
    END AS always_reason
  FROM v1
),
v3 AS (
  SELECT *,
    CASE WHEN always_reason IS NULL THEN
      CASE WHEN length(magasin_id) > 10 OR abs(montant) >= 10000000000 THEN 'limit'
           WHEN quantite <= 0 OR montant < 0 THEN 'check'
           WHEN count(*) FILTER (WHERE always_reason IS NULL)
                OVER (PARTITION BY lot_id, date_id, produit_id, client_id, magasin_id) > 1 THEN 'duplicate_key'
      END
    END AS violation
  FROM v2
),
v4 AS (
  SELECT * FROM v3
  WHERE always_reason IS NULL AND violation IS NULL
    AND lot_id NOT IN (SELECT lot_id FROM v3 WHERE violation IS NOT NULL)
),
fact AS (
  SELECT date_id, produit_id, client_id, magasin_id, quantite, CAST(montant AS DECIMAL(12,2)) AS montant
  FROM (SELECT *, row_number() OVER (PARTITION BY date_id, produit_id, client_id, magasin_id ORDER BY lot_id DESC) AS rn FROM v4)
  WHERE rn = 1
)
