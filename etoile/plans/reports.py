"""Sales reports over the stored star.

Every report is a lazy ``DataFrame`` built from Spark's own operators: joins
from the fact to the dimensions it needs (Spark broadcasts a dimension when
its size allows and shuffles otherwise), partial-then-final aggregates, and
ordered output with the group keys as tie-breakers so that results are
deterministic.  Revenue is ``montant`` (the amount paid) unless a report says
otherwise; its sums are exact decimals.  Text values group exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etoile.functions.bands import MONTH_NAMES, age_band
from etoile.plans.load import Star

CA = "chiffre_affaires"


def _revenue() -> Column:
    return F.sum("montant").alias(CA)


def _units(name: str = "quantite") -> Column:
    return F.sum("quantite").cast("long").alias(name)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is NULL or zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def fact_with(star: Star, *dims: str) -> DataFrame:
    """The fact joined to the named dimensions on their keys, taking only the columns needed."""
    df = star.ventes
    keep = {
        "produits": ("produit_id", ["designation", "categorie", "prix_ht", "fournisseur"]),
        "temps": ("date_id", ["jour", "semaine", "mois", "annee", "mois_num"]),
        "localisation": ("magasin_id", [F.col("ville").alias("ville_magasin"), "region", "surface_m2"]),
        "clients": ("client_id", ["categorie_client", "age", F.col("ville").alias("ville_client")]),
    }
    for d in dims:
        key, cols = keep[d]
        df = df.join(getattr(star, d).select(key, *cols), key)
    return df


# -- the classic reports -------------------------------------------------------

def top_product_months(star: Star, k: int = 10) -> DataFrame:
    """The k best (product name, month, year) groups overall; same-name products merge."""
    return (fact_with(star, "produits", "temps")
            .groupBy("designation", "mois", "annee").agg(_revenue())
            .orderBy(F.desc(CA), "designation", "mois", "annee").limit(k))


def customer_age_distribution(clients: DataFrame) -> DataFrame:
    """Customers per category and age band, buyers or not, largest first."""
    return (clients.groupBy("categorie_client", age_band("age").alias("tranche_age"))
            .agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), "categorie_client", "tranche_age"))


def revenue_by_region(star: Star) -> DataFrame:
    """Amount paid per store region, largest first."""
    return (fact_with(star, "localisation").groupBy("region").agg(_revenue())
            .orderBy(F.desc(CA), "region"))


def _seasonality(star: Star) -> DataFrame:
    return (fact_with(star, "produits", "temps")
            .groupBy("categorie", "mois")
            .agg(_units("total_ventes"), F.min("mois_num").alias("_mois_num")))


def category_seasonality(star: Star) -> DataFrame:
    """Units per category and month name, years pooled; months in alphabetical order."""
    return (_seasonality(star).orderBy("mois", F.desc("total_ventes"), "categorie")
            .select("categorie", "mois", "total_ventes"))


def seasonality_calendar_order(star: Star) -> DataFrame:
    """The seasonality rows with months in calendar order, January first."""
    return (_seasonality(star).orderBy("_mois_num", F.desc("total_ventes"), "categorie")
            .select("categorie", "mois", "total_ventes"))


def monthly_revenue(star: Star) -> DataFrame:
    """Amount per calendar month in time order; months without sales are left out."""
    return (fact_with(star, "temps").groupBy("annee", "mois_num")
            .agg(F.min("mois").alias("mois"), _revenue())
            .orderBy("annee", "mois_num").select("annee", "mois", CA))


def purchases_by_category(star: Star) -> DataFrame:
    """Sales lines per product category, largest first."""
    return (fact_with(star, "produits").groupBy("categorie")
            .agg(F.count("produit_id").alias("nombre_achats"))
            .orderBy(F.desc("nombre_achats"), "categorie"))


def revenue_by_day_of_month(star: Star) -> DataFrame:
    """Amount per day of the month over all months, largest first."""
    return (fact_with(star, "temps").groupBy("jour").agg(F.sum("montant").alias("total_ca"))
            .orderBy(F.desc("total_ca"), "jour"))


def _list_value() -> Column:
    return F.sum(F.col("quantite") * F.col("prix_ht")).cast("decimal(38,4)")


def store_list_revenue(star: Star) -> DataFrame:
    """Units times the product's current list price, per store, largest first."""
    return (fact_with(star, "produits").groupBy("magasin_id").agg(_list_value().alias(CA))
            .orderBy(F.desc(CA), "magasin_id"))


# -- sales by one axis ----------------------------------------------------------

def sales_by_date(star: Star) -> DataFrame:
    return (star.ventes.groupBy("date_id").agg(_revenue(), _units()).orderBy("date_id"))


def sales_by_month(star: Star) -> DataFrame:
    return (fact_with(star, "temps").groupBy("annee", "mois_num").agg(_revenue(), _units())
            .orderBy("annee", "mois_num"))


def sales_by_store(star: Star) -> DataFrame:
    return (star.ventes.groupBy("magasin_id").agg(_revenue(), _units())
            .orderBy(F.desc(CA), "magasin_id"))


def sales_by_category(star: Star) -> DataFrame:
    return (fact_with(star, "produits").groupBy("categorie").agg(_revenue(), _units())
            .orderBy(F.desc(CA), "categorie"))


def revenue_by_weekday(star: Star) -> DataFrame:
    """Amount and lines per ISO weekday, 1 = Monday."""
    return (star.ventes.groupBy((F.weekday("date_id") + 1).alias("jour_semaine"))
            .agg(_revenue(), F.count(F.lit(1)).alias("lignes")).orderBy("jour_semaine"))


def weekly_revenue(star: Star) -> DataFrame:
    """Amount and units per ISO week, keyed by ISO week-based year."""
    return (star.ventes
            .groupBy(F.extract(F.lit("YEAROFWEEK"), "date_id").cast("int").alias("annee_iso"),
                     F.weekofyear("date_id").alias("semaine"))
            .agg(_revenue(), _units()).orderBy("annee_iso", "semaine"))


def region_monthly_revenue(star: Star) -> DataFrame:
    return (fact_with(star, "localisation", "temps").groupBy("region", "annee", "mois_num")
            .agg(_revenue(), _units()).orderBy("region", "annee", "mois_num"))


def supplier_revenue(star: Star) -> DataFrame:
    return (fact_with(star, "produits").groupBy("fournisseur")
            .agg(_revenue(), _units(), F.count_distinct("produit_id").alias("produits"))
            .orderBy(F.desc(CA), "fournisseur"))


def revenue_by_store_city(star: Star) -> DataFrame:
    """Amount and selling stores per store city; a city in two regions is one row."""
    return (fact_with(star, "localisation").groupBy(F.col("ville_magasin").alias("ville"))
            .agg(_revenue(), F.count_distinct("magasin_id").alias("magasins"))
            .orderBy(F.desc(CA), "ville"))


# -- shares, ranks and productivity --------------------------------------------

def category_share_by_region(star: Star) -> DataFrame:
    """Each category's share of its region's revenue."""
    g = fact_with(star, "produits", "localisation").groupBy("region", "categorie").agg(_revenue())
    region_total = F.sum(CA).over(Window.partitionBy("region"))
    return g.withColumn("part", _ratio(F.col(CA), region_total))


def store_rank_in_region(star: Star) -> DataFrame:
    """Stores ranked by revenue inside their region, with their share of it."""
    g = star.ventes.groupBy("magasin_id").agg(_revenue())
    g = g.join(star.localisation.select("magasin_id", "region"), "magasin_id")
    w = Window.partitionBy("region")
    return g.select(
        "region", "magasin_id", CA,
        F.rank().over(w.orderBy(F.desc(CA))).cast("int").alias("rang"),
        _ratio(F.col(CA), F.sum(CA).over(w)).alias("part_region"))


def store_revenue_per_m2(star: Star) -> DataFrame:
    """Revenue per square metre of sales floor for every store with sales."""
    g = star.ventes.groupBy("magasin_id").agg(_revenue())
    g = g.join(star.localisation.select("magasin_id", "surface_m2"), "magasin_id")
    per_m2 = F.when(F.col("surface_m2") > 0, F.col(CA).cast("double") / F.col("surface_m2"))
    return (g.select("magasin_id", "surface_m2", CA, per_m2.alias("ca_par_m2"))
            .orderBy(F.desc_nulls_last("ca_par_m2"), "magasin_id"))


def revenue_definition_gap(star: Star) -> DataFrame:
    """Per store: amount paid against value at current list price, and the gap."""
    g = fact_with(star, "produits").groupBy("magasin_id").agg(
        F.sum("montant").alias("montant_total"), _list_value().alias("valeur_catalogue"))
    ecart = (F.col("valeur_catalogue") - F.col("montant_total")).cast("decimal(38,4)")
    return g.select("magasin_id", "montant_total", "valeur_catalogue", ecart.alias("ecart"),
                    _ratio(ecart, F.col("valeur_catalogue")).alias("taux_remise"))


# -- over time ----------------------------------------------------------------

def _monthly(star: Star) -> DataFrame:
    return fact_with(star, "temps").groupBy("annee", "mois_num").agg(_revenue())


def revenue_growth(star: Star) -> DataFrame:
    """Month-over-month growth; NULL when the previous calendar month has no or zero revenue."""
    m = _monthly(star)
    prev = m.select(
        F.when(F.col("mois_num") == 12, F.col("annee") + 1).otherwise(F.col("annee")).alias("annee"),
        F.when(F.col("mois_num") == 12, 1).otherwise(F.col("mois_num") + 1).alias("mois_num"),
        F.col(CA).alias("_prev"))
    return (m.join(prev, ["annee", "mois_num"], "left")
            .select("annee", "mois_num",
                    _ratio(F.col(CA) - F.col("_prev"), F.col("_prev")).alias("growth"))
            .orderBy("annee", "mois_num"))


def year_over_year_growth(star: Star) -> DataFrame:
    """Each month against the same month one year earlier."""
    m = _monthly(star)
    prev = m.select((F.col("annee") + 1).alias("annee"), "mois_num",
                    F.col(CA).alias("annee_precedente"))
    return (m.join(prev, ["annee", "mois_num"], "left")
            .select("annee", "mois_num", CA, "annee_precedente",
                    _ratio(F.col(CA) - F.col("annee_precedente"),
                           F.col("annee_precedente")).alias("croissance"))
            .orderBy("annee", "mois_num"))


def revenue_ytd_running(star: Star) -> DataFrame:
    """Daily revenue per store with its running total since 1 January.

    The window runs over one row per store and day, so a partition holds at
    most a year of days whatever the sales volume.
    """
    daily = star.ventes.groupBy("magasin_id", "date_id").agg(F.sum("montant").alias("jour_ca"))
    w = (Window.partitionBy("magasin_id", F.year("date_id")).orderBy("date_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.withColumn("cumul_annee", F.sum("jour_ca").over(w).cast("decimal(32,2)"))
            .orderBy("magasin_id", "date_id"))


def daily_revenue_moving_average(star: Star) -> DataFrame:
    """Chain-wide daily revenue and its 7-day mean, days without sales counting as 0.

    The window runs over one row per calendar day (a bounded series), ranging
    over day numbers so that missing days count as zero.
    """
    daily = star.ventes.groupBy("date_id").agg(F.sum("montant").alias("jour_ca"))
    first, last = daily.agg(F.min("date_id")).scalar(), daily.agg(F.max("date_id")).scalar()
    days = star.temps.select("date_id").filter(F.col("date_id").between(first, last))
    series = days.join(daily, "date_id", "left").select(
        "date_id", F.coalesce("jour_ca", F.lit(0).cast("decimal(22,2)")).alias("jour_ca"))
    w = Window.orderBy(F.unix_date("date_id")).rangeBetween(-6, 0)
    return (series.withColumn("moyenne_7j", F.sum("jour_ca").over(w).cast("double") / 7.0)
            .orderBy("date_id"))


def category_month_pivot(star: Star) -> DataFrame:
    """Units per category, one column per month January to December, years pooled."""
    p = (fact_with(star, "produits", "temps").groupBy("categorie")
         .pivot("mois_num", list(range(1, 13))).agg(F.sum("quantite")))
    return (p.select("categorie", *[F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(name)
                                    for i, name in enumerate(MONTH_NAMES, 1)])
            .orderBy("categorie"))


def sales_cube_region_category_month(star: Star) -> DataFrame:
    """Revenue rolled up over (region, category, year, month), (region, category), (region), ()."""
    cols = ["region", "categorie", "annee", "mois_num"]
    g = (fact_with(star, "localisation", "produits", "temps")
         .groupingSets([cols, cols[:2], cols[:1], []], *cols)
         .agg(_revenue(), _units(),
              sum(F.grouping(c) for c in cols).alias("_rolled")))
    return g.select((F.lit(4) - F.col("_rolled")).cast("int").alias("niveau"), *cols, CA, "quantite")


# -- products -----------------------------------------------------------------

def _product_revenue(star: Star) -> DataFrame:
    sold = star.ventes.groupBy("produit_id").agg(_revenue())
    return (star.produits.select("produit_id").join(sold, "produit_id", "left")
            .select("produit_id", F.coalesce(CA, F.lit(0).cast("decimal(22,2)")).alias(CA)))


def best_products(star: Star, k: int = 10) -> DataFrame:
    """The k products with the highest revenue; unsold products count as 0."""
    return _product_revenue(star).orderBy(F.desc(CA), "produit_id").limit(k)


def weakest_products(star: Star, k: int = 10) -> DataFrame:
    """The k products with the lowest revenue; unsold products count as 0."""
    return _product_revenue(star).orderBy(CA, "produit_id").limit(k)


def top_products_per_month(star: Star, k: int = 10) -> DataFrame:
    """Per calendar month, the k product names with the highest revenue.

    The ``row_number() <= k`` filter lets Spark keep only each task's local
    top k per month before the shuffle, so a month is never gathered whole.
    """
    g = fact_with(star, "produits", "temps").groupBy("annee", "mois_num", "designation").agg(_revenue())
    w = Window.partitionBy("annee", "mois_num").orderBy(F.desc(CA), "designation")
    return (g.withColumn("rang", F.row_number().over(w)).filter(F.col("rang") <= k)
            .select("annee", "mois_num", F.col("rang").cast("int").alias("rang"), "designation", CA))


def products_never_sold(star: Star) -> DataFrame:
    return (star.produits.join(star.ventes.select("produit_id").distinct(), "produit_id", "left_anti")
            .select("produit_id", "designation", "categorie", "prix_ht"))


def category_price_stats(produits: DataFrame) -> DataFrame:
    """List-price statistics of the catalogue per category."""
    return produits.groupBy("categorie").agg(
        F.count(F.lit(1)).alias("produits"),
        F.min("prix_ht").alias("prix_min"),
        F.max("prix_ht").alias("prix_max"),
        F.avg(F.col("prix_ht").cast("double")).alias("prix_moyen"),
        F.count_distinct("fournisseur").alias("fournisseurs"))


def product_name_collisions(produits: DataFrame) -> DataFrame:
    """Names held by two or more product codes, which name-level reports merge."""
    return (produits.groupBy("designation").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_distinct("categorie").alias("categories"),
        F.min("prix_ht").alias("prix_min"),
        F.max("prix_ht").alias("prix_max"))
        .filter(F.col("codes") >= 2))


# -- customers --------------------------------------------------------------

def revenue_by_customer_segment(star: Star) -> DataFrame:
    """Revenue, buyers and baskets per customer category and age band."""
    from etoile.operators.baskets import baskets

    b = baskets(star.ventes).join(star.clients.select("client_id", "categorie_client", "age"),
                                  "client_id")
    return (b.groupBy("categorie_client", age_band("age").alias("tranche_age"))
            .agg(F.sum("valeur").alias(CA), F.count_distinct("client_id").alias("clients"),
                 F.count(F.lit(1)).alias("paniers")))


def discount_by_category_month(star: Star, prices: DataFrame) -> DataFrame:
    """Amounts paid against the list price in force on each sale's date, per category and month.

    ``prices`` lists every delivered (produit_id, lot_id, prix_ht); a price holds from its lot until
    the product's next one, the first also for earlier sales.
    """
    of_product = Window.partitionBy("produit_id").orderBy("lot_id")
    prices = prices.select(
        "produit_id", "prix_ht", F.when(F.lag("lot_id").over(of_product).isNull(), "").otherwise(F.col("lot_id")).alias("since"),
        F.lead("lot_id").over(of_product).alias("until"))
    sold = (star.ventes.groupBy("produit_id", "date_id").agg(F.sum("montant").alias("montant"), F.sum("quantite").alias("unites"))
            .withColumn("stamp", F.concat(F.date_format("date_id", "yyyyMMdd"), F.lit("235959"))))
    in_force = (F.col("since") <= F.col("stamp")) & (F.col("until").isNull() | (F.col("until") > F.col("stamp")))
    listed = F.sum(F.col("unites").cast("decimal(19,0)") * F.col("prix_ht")).cast("decimal(38,4)")
    return (
        sold.join(prices, "produit_id").where(in_force)
        .join(star.produits.select("produit_id", "categorie"), "produit_id")
        .join(star.temps.select("date_id", "annee", "mois_num"), "date_id")
        .groupBy("categorie", "annee", "mois_num")
        .agg(F.sum("montant").cast("decimal(22,2)").alias("montant_total"), listed.alias("valeur_tarif"))
        .withColumn("remise", (F.col("valeur_tarif") - F.col("montant_total")).cast("decimal(38,4)"))
        .withColumn("taux_remise", F.when(F.col("valeur_tarif") != 0, F.col("remise").cast("double") / F.col("valeur_tarif").cast("double"))))
