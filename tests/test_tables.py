"""The jobs over the given tables: agreement with the reference SQL, and the load's laws."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from etoile import jobs
from etoile.plans import audit
from etoile.plans.sql import reference_sql

FEEDS = ("dim_produits", "dim_clients", "dim_magasin", "dim_temps", "ventes")
JOB_NAMES = {"load_star": "load_star_report"}
# Jobs that run a whole load or a stream of their own; compared in test_loads_agree.
SLOW = {"load_new_sales_lots", "resume_star_load", "stream_sales_upsert", "stream_monthly_revenue"}


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


@pytest.mark.parametrize("name", sorted(set(reference_sql()) - SLOW))
def test_matches_reference_sql(spark, duck, sf, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert _rows(job(spark, sf).collect()) == _rows(duck.execute(reference_sql()[name]).fetchall())


def test_stored_star_has_no_breach(spark, sf):
    assert {r["violations"] for r in jobs.star_integrity_audit(spark, sf).collect()} == {0}


def test_every_loaded_lot_accounts_for_its_rows(spark, sf):
    report = jobs.load_star_report(spark, sf)
    loaded = report.filter(F.col("status") == "loaded")
    assert loaded.filter(F.col("rows_read") != F.col("rows_rejected") + F.col("rows_loaded")).count() == 0
    assert report.filter((F.col("status") == "failed") & (F.col("rows_loaded") != 0)).count() == 0
    accepted = jobs.accepted_sales_lines(spark, sf).groupBy("lot_id").count()
    per_lot = loaded.filter(F.col("table_name") == "ventes").select("lot_id", "rows_loaded")
    assert per_lot.join(accepted, "lot_id", "left").filter(
        F.coalesce("count", F.lit(0)) != F.col("rows_loaded")).count() == 0


def test_orphans_match_reference_rejects_and_reject_mode_splits_every_line(spark, sf):
    wh = jobs.star_warehouse(spark, sf, "reject")
    rejects = audit.sales_rejects(wh)
    fk = rejects.filter(F.col("reject_reason").startswith("fk:")).count()
    assert jobs.orphan_sales(spark, sf).count() == fk
    raw = spark.read.parquet(f"{sf}/ventes.parquet").count()
    accepted = audit.accepted_sales_lines(wh).count()
    assert rejects.count() + accepted == raw


def test_reload_changes_nothing(spark, sf):
    before = sorted(map(tuple, jobs.load_star_report(spark, sf).collect()))
    wh = jobs.star_warehouse(spark, sf)
    from etoile.plans.load import load_star
    from etoile.sources.feeds import read_parquet_feeds
    after = sorted(map(tuple, load_star(wh, read_parquet_feeds(spark, sf)).collect()))
    assert before == after
