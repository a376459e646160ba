"""Ready-to-run jobs: each takes a session and the folder holding the raw feeds.

The feeds are ``<folder>/<feed>.parquet`` (``dim_produits``, ``dim_clients``,
``dim_magasin``, ``dim_temps``, ``ventes``).  Jobs that report on the star
first make sure it is loaded: the star lives in a warehouse under the
session's shared checkpoint folder (``spark.checkpoint.dir``), one per input
folder and violation setting.  A job that finds every landed file loaded goes
straight to its report.  Set ``spark.etoile.warehouse`` to a folder of your own
to keep the star between applications.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.model import CLIENTS, DIMENSIONS, LOCALISATION, PRODUITS, TABLES, TEMPS, VENTES, TableSpec
from etoile.plans import affinity, approx, audit, behaviour, campaigns, communities, customers, names, planning, reports, sequences, summaries
from etoile.plans.deliveries import delivery_rejects, load_deliveries
from etoile.plans.load import LoadStopped, Star, load_star, load_table, lot_report, lots_up_to, read_star, replay_accepted
from etoile.session import shared_folder
from etoile.sources.feeds import feed_schema_check, read_parquet_feeds, require_columns
from etoile.sources.warehouse import Warehouse

#: Folder that holds the warehouses between applications; without it, the session's checkpoint folder does.
WAREHOUSE_SETTING = "spark.etoile.warehouse"

_LOADED: dict[str, tuple[list[str], Star]] = {}


def _root(spark: SparkSession, sf_dir: str, name: str) -> str:
    digest = hashlib.sha1(os.path.abspath(sf_dir).encode()).hexdigest()[:12]
    folder = spark.conf.get(WAREHOUSE_SETTING, None) or shared_folder(spark)
    return f"{folder.rstrip('/')}/etoile/{digest}/{name}"


def star_warehouse(spark: SparkSession, sf_dir: str, on_violation: str = "fail") -> Warehouse:
    """The warehouse holding the star loaded from ``sf_dir``; loads what has landed since the last use."""
    wh = Warehouse(spark, _root(spark, sf_dir, f"star-{on_violation}"))
    feeds = read_parquet_feeds(spark, sf_dir)
    landed = sorted(f for feed in feeds.values() for f in feed.inputFiles())
    if _LOADED.get(wh.root, (None,))[0] != landed:
        load_star(wh, feeds, on_violation)
        _LOADED[wh.root] = landed, read_star(wh)
    return wh


def star(spark: SparkSession, sf_dir: str, on_violation: str = "fail") -> Star:
    """The stored star loaded from ``sf_dir`` with default settings."""
    wh = star_warehouse(spark, sf_dir, on_violation)
    return _LOADED[wh.root][1]


def dimension(spark: SparkSession, sf_dir: str, spec: TableSpec) -> DataFrame:
    """One stored dimension, loaded from its own feed alone."""
    wh = Warehouse(spark, _root(spark, sf_dir, "star-fail"))
    feeds = read_parquet_feeds(spark, sf_dir, (spec.feed,))
    require_columns(feeds)
    load_table(wh, spec, feeds[spec.feed])
    return wh.read(spec.name, spec.schema)


def _fresh_warehouse(spark: SparkSession, sf_dir: str, purpose: str) -> Warehouse:
    return Warehouse(spark, _root(spark, sf_dir, f"{purpose}-{Warehouse.new_attempt()}"))


def middle_lot(raw: DataFrame) -> str:
    """The delivery stamp halfway through a feed's lots (lot metadata only)."""
    lots = sorted(r[0] for r in raw.select("lot_id").distinct().collect())
    return lots[len(lots) // 2]


def _feed(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_parquet_feeds(spark, sf_dir, (name,))[name]


# -- loads ----------------------------------------------------------------------

def load_star_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all feeds into the star; rows read, rejected and loaded per table and lot."""
    return lot_report(star_warehouse(spark, sf_dir))


def load_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimension(spark, sf_dir, PRODUITS)


def load_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimension(spark, sf_dir, CLIENTS)


def load_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimension(spark, sf_dir, LOCALISATION)


def load_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimension(spark, sf_dir, TEMPS)


def load_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star(spark, sf_dir).ventes


def load_new_sales_lots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incremental run: a star loaded up to the middle sales lot takes every later lot."""
    feeds = read_parquet_feeds(spark, sf_dir)
    wh = _fresh_warehouse(spark, sf_dir, "incremental")
    load_star(wh, feeds, up_to_lot=middle_lot(feeds[VENTES.feed]))
    load_star(wh, feeds)
    return read_star(wh).ventes


def resume_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A load stopped in the middle of the sales, then started again.

    The sales lots up to the middle one are committed by a first run; the next
    run stops after writing its data but before its commit; a third run on the
    same inputs and stored state finishes the load.
    """
    feeds = read_parquet_feeds(spark, sf_dir)
    wh = _fresh_warehouse(spark, sf_dir, "resume")
    first_half = dict(feeds)
    first_half[VENTES.feed] = lots_up_to(feeds[VENTES.feed], middle_lot(feeds[VENTES.feed]))
    load_star(wh, first_half)

    def stop(table: str, stage: str) -> None:
        if table == VENTES.name and stage == "merged":
            raise LoadStopped("stopped before the commit of the sales")

    try:
        load_star(wh, feeds, on_stage=stop)
    except LoadStopped:
        pass
    load_star(wh, feeds)
    return read_star(wh).ventes


def nightly_star_run(spark: SparkSession, sf_dir: str, first_night: str = "20250630235959") -> DataFrame:
    """Two nightly runs on one stored star; per table, the lots each handled and the rows stored at the end.

    The first night sees the lots up to ``first_night``, the second sees all of them.
    """
    feeds = read_parquet_feeds(spark, sf_dir)
    root = _fresh_warehouse(spark, sf_dir, "nightly").root
    load_star(Warehouse(spark, root), feeds, up_to_lot=first_night)
    wh = Warehouse(spark, root)
    load_star(wh, feeds)
    lots = wh.lots().groupBy("table_name").agg(
        F.count(F.when(F.col("lot_id") <= first_night, 1)).alias("lots_avant"),
        F.count(F.when(F.col("lot_id") > first_night, 1)).alias("lots_ajoutes"))
    rows = reduce(DataFrame.union, [wh.read(name, spec.schema).agg(F.lit(name).alias("table_name"), F.count("*").alias("lignes"))
                                    for name, spec in TABLES.items()])
    return rows.join(lots, "table_name", "left").select(
        "table_name", F.coalesce("lots_avant", F.lit(0)).alias("lots_avant"), F.coalesce("lots_ajoutes", F.lit(0)).alias("lots_ajoutes"), "lignes")


def _csv_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The warehouse of the sales delivered as CSV files, with every file of ``livraisons_csv`` loaded."""
    dims = {spec.name: dimension(spark, sf_dir, spec) for spec in DIMENSIONS}
    wh = Warehouse(spark, _root(spark, sf_dir, "csv-deliveries"))
    load_deliveries(wh, spark.read.parquet(f"{sf_dir}/livraisons_csv.parquet"), dims)
    return wh


def load_csv_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sales that franchise stores deliver as CSV files, loaded file by file into their own sales table."""
    return _csv_warehouse(spark, sf_dir).read(VENTES.name, VENTES.schema)


def csv_delivery_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record of the CSV deliveries that was set aside, as delivered, with the reason."""
    return delivery_rejects(_csv_warehouse(spark, sf_dir))


def raw_feed_schema_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed_schema_check(spark, read_parquet_feeds(spark, sf_dir))


def sales_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.sales_rejects(star_warehouse(spark, sf_dir))


def accepted_sales_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.accepted_sales_lines(star_warehouse(spark, sf_dir))


def reject_reason_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.reject_reason_summary(star_warehouse(spark, sf_dir))


# -- quality ------------------------------------------------------------------------

def orphan_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.orphan_sales(_feed(spark, sf_dir, VENTES.feed), star(spark, sf_dir))


def duplicate_sale_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.duplicate_sale_keys(_feed(spark, sf_dir, VENTES.feed), star(spark, sf_dir))


def star_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.star_integrity_audit(star(spark, sf_dir))


def late_sales_by_lot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.late_sales_by_lot(_feed(spark, sf_dir, VENTES.feed))


def duplicate_lot_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.duplicate_lot_deliveries(_feed(spark, sf_dir, VENTES.feed))


def product_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.product_price_changes(spark, _feed(spark, sf_dir, PRODUITS.feed))


def customer_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.customer_change_log(spark, _feed(spark, sf_dir, CLIENTS.feed))


def products_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The catalogue as it stood after the middle product lot."""
    raw = _feed(spark, sf_dir, PRODUITS.feed)
    return audit.products_as_of(spark, raw, middle_lot(raw))


def discount_by_category_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.discount_by_category_month(
        star(spark, sf_dir), replay_accepted(spark, PRODUITS, _feed(spark, sf_dir, PRODUITS.feed)))


def product_name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.product_name_collisions(dimension(spark, sf_dir, PRODUITS))


def similar_catalogue_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return names.similar_catalogue_names(dimension(spark, sf_dir, PRODUITS))


def category_price_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.category_price_stats(dimension(spark, sf_dir, PRODUITS))


# -- reports -------------------------------------------------------------------

def _on_star(fn):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(star(spark, sf_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


top_product_months = _on_star(reports.top_product_months)
revenue_by_region = _on_star(reports.revenue_by_region)
category_seasonality = _on_star(reports.category_seasonality)
seasonality_calendar_order = _on_star(reports.seasonality_calendar_order)
monthly_revenue = _on_star(reports.monthly_revenue)
purchases_by_category = _on_star(reports.purchases_by_category)
revenue_by_day_of_month = _on_star(reports.revenue_by_day_of_month)
store_list_revenue = _on_star(reports.store_list_revenue)
sales_by_date = _on_star(reports.sales_by_date)
sales_by_month = _on_star(reports.sales_by_month)
sales_by_store = _on_star(reports.sales_by_store)
sales_by_category = _on_star(reports.sales_by_category)
revenue_by_weekday = _on_star(reports.revenue_by_weekday)
weekly_revenue = _on_star(reports.weekly_revenue)
region_monthly_revenue = _on_star(reports.region_monthly_revenue)
supplier_revenue = _on_star(reports.supplier_revenue)
revenue_by_store_city = _on_star(reports.revenue_by_store_city)
category_share_by_region = _on_star(reports.category_share_by_region)
store_rank_in_region = _on_star(reports.store_rank_in_region)
store_revenue_per_m2 = _on_star(reports.store_revenue_per_m2)
revenue_definition_gap = _on_star(reports.revenue_definition_gap)
revenue_growth = _on_star(reports.revenue_growth)
year_over_year_growth = _on_star(reports.year_over_year_growth)
revenue_ytd_running = _on_star(reports.revenue_ytd_running)
daily_revenue_moving_average = _on_star(reports.daily_revenue_moving_average)
category_month_pivot = _on_star(reports.category_month_pivot)
sales_cube_region_category_month = _on_star(reports.sales_cube_region_category_month)
best_products = _on_star(reports.best_products)
weakest_products = _on_star(reports.weakest_products)
top_products_per_month = _on_star(reports.top_products_per_month)
products_never_sold = _on_star(reports.products_never_sold)
revenue_by_customer_segment = _on_star(reports.revenue_by_customer_segment)
purchase_frequency = _on_star(customers.purchase_frequency)
average_basket = _on_star(customers.average_basket)
basket_size_distribution = _on_star(customers.basket_size_distribution)
customer_rfm = _on_star(customers.customer_rfm)
top_customers = _on_star(customers.top_customers)
new_vs_returning_customers = _on_star(customers.new_vs_returning_customers)
customer_cohort_retention = _on_star(customers.customer_cohort_retention)
customer_main_store = _on_star(customers.customer_main_store)
inactive_customers = _on_star(customers.inactive_customers)
basket_product_pairs = _on_star(affinity.basket_product_pairs)
frequent_itemsets = _on_star(affinity.frequent_itemsets)
approx_distinct_customers_by_store_month = _on_star(approx.approx_distinct_customers_by_store_month)
approx_basket_value_quantiles = _on_star(approx.approx_basket_value_quantiles)
approx_top_products_by_units = _on_star(approx.approx_top_products_by_units)
campaign_product_recommendations = _on_star(campaigns.campaign_product_recommendations)
category_price_elasticity = _on_star(behaviour.category_price_elasticity)
new_customer_return_curve = _on_star(behaviour.new_customer_return_curve)
unusual_sales_days = _on_star(behaviour.unusual_sales_days)
product_communities = _on_star(communities.product_communities)
purchase_sequences = _on_star(sequences.purchase_sequences)
store_season_stock_levels = _on_star(planning.store_season_stock_levels)
customer_segments = _on_star(planning.customer_segments)
seasonal_demand_forecast = _on_star(planning.seasonal_demand_forecast)


def customer_age_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.customer_age_distribution(dimension(spark, sf_dir, CLIENTS))


def store_period_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Baskets, customers and typical basket values per store over the last 7, 30, 90 and 365 days."""
    wh = star_warehouse(spark, sf_dir)
    summaries.refresh_summaries(wh)
    return summaries.store_period_summary(wh)


# -- streams ---------------------------------------------------------------------

def _stream_setup(spark: SparkSession, sf_dir: str, purpose: str):
    from etoile.streaming.sales_stream import load_dimensions, sales_stream

    wh = _fresh_warehouse(spark, sf_dir, purpose)
    load_dimensions(wh, read_parquet_feeds(spark, sf_dir, tuple(s.feed for s in DIMENSIONS)))
    return wh, sales_stream(spark, f"{sf_dir}/{VENTES.feed}.parquet")


def stream_sales_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact kept upserted by streaming the sales lots in."""
    from etoile.streaming.sales_stream import upsert_sales_stream

    wh, stream = _stream_setup(spark, sf_dir, "stream-upsert")
    upsert_sales_stream(wh, stream, wh.path("_checkpoints", "sales"))
    return read_star(wh).ventes


def stream_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue per store, maintained as the sales lots stream in."""
    from etoile.streaming.sales_stream import monthly_revenue_table, upsert_sales_stream

    wh, stream = _stream_setup(spark, sf_dir, "stream-monthly")
    upsert_sales_stream(wh, stream, wh.path("_checkpoints", "sales"), maintain_monthly=True)
    return monthly_revenue_table(wh)


def stream_store_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily revenue per store from lines received before their sale day closed."""
    from etoile.streaming.sales_stream import daily_store_revenue, on_time_sales_stream

    wh, stream = _stream_setup(spark, sf_dir, "stream-daily")
    on_time_sales_stream(wh, stream, wh.path("_checkpoints", "sales"))
    return daily_store_revenue(wh)


def stream_reject_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected lines per lot and reason, as the sales lots stream in."""
    from etoile.streaming.sales_stream import reject_monitor_stream, sales_stream

    s = star(spark, sf_dir)
    wh = _fresh_warehouse(spark, sf_dir, "stream-monitor")
    dims = {"temps": s.temps, "produits": s.produits, "clients": s.clients, "localisation": s.localisation}
    out = wh.path("monitor")
    reject_monitor_stream(sales_stream(spark, f"{sf_dir}/{VENTES.feed}.parquet"), dims, out,
                          wh.path("_checkpoints", "monitor"))
    return spark.read.parquet(out).select("lot_id", "reject_reason", "lignes", "part")


def store_daily_late_drop_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sales lot, its lines and those that the daily revenue stream drops as too late."""
    from etoile.streaming.sales_stream import late_drop_counts, late_drop_counts_stream, sales_stream

    wh = _fresh_warehouse(spark, sf_dir, "stream-drops")
    late_drop_counts_stream(sales_stream(spark, f"{sf_dir}/{VENTES.feed}.parquet"), wh.path("drops"), wh.path("_checkpoints", "drops"))
    return late_drop_counts(spark, wh.path("drops"))


def stream_late_line_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales lines received more than 30 days after their sale date, from the stream."""
    from etoile.streaming.sales_stream import late_line_alerts_stream, sales_stream

    wh = _fresh_warehouse(spark, sf_dir, "stream-alerts")
    out = wh.path("alerts")
    late_line_alerts_stream(sales_stream(spark, f"{sf_dir}/{VENTES.feed}.parquet"), out,
                            wh.path("_checkpoints", "alerts"))
    return spark.read.parquet(out)


def overdue_customer_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers who stay away much longer than their own rhythm suggests, from the stream."""
    from etoile.streaming.customer_alerts import load_visits_stream, overdue_alerts, overdue_alerts_stream

    wh, stream = _stream_setup(spark, sf_dir, "stream-overdue")
    load_visits_stream(wh, stream, wh.path("visits"), wh.path("_checkpoints", "visits"))
    overdue_alerts_stream(spark, wh.path("visits"), wh.path("alerts"), wh.path("_checkpoints", "alerts"))
    return overdue_alerts(spark, wh.path("alerts"))
