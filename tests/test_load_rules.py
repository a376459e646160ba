"""Cleaning, reject reasons, lot failure, upsert, idempotence and resume of the load."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from etoile.model import CLIENTS, LOCALISATION, PRODUITS, TEMPS, VENTES
from etoile.operators import quality
from etoile.plans import audit
from etoile.plans.load import LoadStopped, load_star, load_table, lot_report, read_star
from etoile.sources.feeds import MissingColumnsError
from etoile.sources.warehouse import Warehouse
from feeds import GOLDEN, feed, golden_feeds, with_lot

SECOND_LOT = "20230201000000"


def reasons(spark, spec, rows, dims=None):
    df = quality.tag(spec, feed(spark, spec.feed, rows), dims)
    return [(r["reject_reason"], r) for r in df.orderBy(F.col("raw").cast("string")).collect()]


def test_product_cleaning(spark):
    # Made-up rows: padded name, missing tokens, bad prices, leading zeros.
    got = {r[1]["raw"]["produit_id"]: r for r in reasons(spark, PRODUITS, [
        ("007", " \tPain\t ", "Frais ", "12.5", "Acme"),
        ("8", "NA", "Frais", "1", "Acme"),
        ("9", "Lait", "Frais", "abc", "Acme"),
        ("10", "Lait", "Frais", "inf", "Acme"),
        ("11", "Lait", "Frais", "12,50", "Acme"),
        ("12", "Lait", "Frais", "-1", "Acme"),
        ("13", "Lait", "Frais", "1.00005", None),
    ])}
    reason, row = got["007"]
    assert reason is None and row["produit_id"] == "007" and row["designation"] == "Pain"
    assert row["categorie"] == "Frais" and row["prix_ht"] == Decimal("12.5000")
    assert got["8"][0] == "missing:designation"
    assert got["9"][0] == got["10"][0] == got["11"][0] == "missing:prix_ht"
    assert got["9"][1]["raw"]["prix_ht"] == "abc"
    assert got["12"][0] is None and got["12"][1]["prix_ht"] == Decimal("-1.0000")
    assert got["13"][0] == "missing:fournisseur" and got["13"][1]["prix_ht"] == Decimal("1.0001")


def test_customer_cleaning(spark):
    got = {r[1]["raw"]["nom"]: r for r in reasons(spark, CLIENTS, [
        ("1", "a", "24.9", "", "vip"),
        ("2", "b", "30", "X", " vip"),
        ("3", "c", "30", "X", "gold"),
        ("4", "d", "-3", "X", "ENTREPRISE"),
        ("123.0", "e", "abc", "X", "VIP"),
        ("99999999999", "f", "30", "X", "VIP"),
    ])}
    assert got["a"][0] is None and got["a"][1]["age"] == 24 and got["a"][1]["categorie_client"] == "VIP"
    assert got["a"][1]["ville"] is None
    assert got["b"][0] == got["c"][0] == "domain:categorie_client"
    assert got["d"][0] == "check:age" and got["d"][1]["categorie_client"] == "Entreprise"
    assert got["e"][0] == "missing:age" and got["e"][1]["client_id"] == 123
    assert got["f"][0] == "missing:client_id"


def test_store_and_calendar_cleaning(spark):
    stores = dict((r[1]["raw"]["magasin_id"], r) for r in reasons(spark, LOCALISATION, [
        (" S1 ", "A", "R", "2394.5"), ("S123456789X", "A", "R", "10")]))
    assert stores[" S1 "][0] is None and stores[" S1 "][1]["magasin_id"] == "S1"
    assert stores[" S1 "][1]["surface_m2"] == 2395
    assert stores["S123456789X"][0] == "limit:magasin_id"
    days = dict((r[1]["raw"]["date_id"], r) for r in reasons(spark, TEMPS, [
        ("2022-02-30", "1", "1", "February", "2022"),
        ("05/01/2022", "5", "1", "January", "2022"),
        ("2022-1-5", "5", "1", "January ", "2022"),
        ("2022-01-06", "6", "54", "January", "2022"),
    ]))
    assert days["2022-02-30"][0] == days["05/01/2022"][0] == "missing:date_id"
    ok = days["2022-1-5"]
    assert ok[0] is None and str(ok[1]["date_id"]) == "2022-01-05" and ok[1]["mois_num"] == 1
    assert ok[1]["mois"] == "January"
    assert days["2022-01-06"][0] == "check:semaine"


@pytest.fixture(scope="module")
def golden_dims(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("dims")))
    load_star(wh, golden_feeds(spark))
    s = read_star(wh)
    return {"temps": s.temps, "produits": s.produits, "clients": s.clients, "localisation": s.localisation}


def test_sales_reasons(spark, golden_dims):
    got = [(r[1]["raw"]["commentaire"], r[0], r[1]) for r in reasons(spark, VENTES, [
        ("2022-01-01", "1", "", "S1", "1", "1.00", "no customer"),
        ("2022-01-01", "77", "1", "S9", "1", "1.00", "two unknown codes"),
        ("2022-01-01", "77", "1", "S1", "0", "1.00", "unknown and zero"),
        ("2022-01-01", "1", "2", "S1", "2.5", "1.005", "rounding"),
        ("2022-01-01", "1", "3", "S1", "0.4", "1.00", "rounds to zero"),
        ("2022-01-01", "1", "4", "S1", "1", "12345678901", "too large"),
        ("2022-04-15", "3", "1", "S2", "1", "1.00", "twice"),
        ("2022-04-15", "3", "1", "S2", "1", "1.00", "twice"),
    ], golden_dims)]
    by = {}
    for note, reason, row in got:
        by.setdefault(note, []).append((reason, row))
    assert by["no customer"][0][0] == "missing:client_id"
    assert by["two unknown codes"][0][0] == "fk:produit_id"
    assert by["unknown and zero"][0][0] == "fk:produit_id"
    assert by["unknown and zero"][0][1]["violation"] is None
    reason, row = by["rounding"][0]
    assert reason is None and row["quantite"] == 3 and row["montant"] == Decimal("1.01")
    assert by["rounds to zero"][0][0] == "check:quantite"
    assert by["too large"][0][0] == "limit:montant"
    assert [r for r, _ in by["twice"]] == ["duplicate_key", "duplicate_key"]


def _total(star):
    return star.ventes.agg(F.sum("montant")).first()[0]


def test_upsert_replaces_and_reload_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch)
    feeds = with_lot(golden_feeds(spark), "ventes", feed(spark, "ventes", [
        ("2022-01-01", "1", "1", "S1", "9", "22.50", None)], SECOND_LOT))
    first = sorted(map(tuple, load_star(wh, feeds).collect()))
    star = read_star(wh)
    assert star.ventes.count() == 5 and _total(star) == Decimal("48.50")
    again = sorted(map(tuple, load_star(wh, feeds).collect()))
    assert again == first and _total(read_star(wh)) == Decimal("48.50")
    for r in first:
        assert r[2] == r[3] + r[4]


def test_violation_fails_whole_lot_or_rejects_rows(spark, tmp_path):
    bad = feed(spark, "ventes", [
        ("2022-01-01", "1", "1", "S1", "7", "70.00", None),
        ("2022-02-01", "3", "2", "S2", "0", "1.00", None)], SECOND_LOT)
    feeds = with_lot(golden_feeds(spark), "ventes", bad)
    fail = Warehouse(spark, str(tmp_path / "fail"))
    report = {(r["table_name"], r["lot_id"]): r for r in load_star(fail, feeds).collect()}
    lot = report[("ventes", SECOND_LOT)]
    assert lot["status"] == "failed" and lot["rows_loaded"] == 0 and lot["rows_rejected"] == 0
    assert _total(read_star(fail)) == Decimal("31.00")
    assert audit.sales_rejects(fail).filter(F.col("lot_id") == SECOND_LOT).count() == 0

    reject = Warehouse(spark, str(tmp_path / "reject"))
    report = {(r["table_name"], r["lot_id"]): r for r in load_star(reject, feeds, "reject").collect()}
    lot = report[("ventes", SECOND_LOT)]
    assert lot["status"] == "loaded" and lot["rows_loaded"] == 1 and lot["rows_rejected"] == 1
    assert _total(read_star(reject)) == Decimal("96.00")
    rej = audit.sales_rejects(reject).filter(F.col("lot_id") == SECOND_LOT).collect()
    assert [(r["quantite"], r["reject_reason"]) for r in rej] == [("0", "check:quantite")]


def test_missing_columns_fail_before_writing(spark, scratch):
    feeds = golden_feeds(spark)
    feeds["dim_clients"] = feeds["dim_clients"].withColumnRenamed("age", "Age")
    with pytest.raises(MissingColumnsError, match="dim_clients: age"):
        load_star(Warehouse(spark, scratch), feeds)
    assert os.listdir(scratch) == []


def test_stopped_load_is_invisible_and_resumes(spark, tmp_path):
    feeds = with_lot(golden_feeds(spark), "ventes", feed(spark, "ventes", [
        ("2022-01-01", "1", "1", "S1", "9", "22.50", None)], SECOND_LOT))
    whole = Warehouse(spark, str(tmp_path / "whole"))
    load_star(whole, feeds)
    wh = Warehouse(spark, str(tmp_path / "stopped"))
    load_star(wh, with_lot(golden_feeds(spark), "ventes", feeds["ventes"].limit(0)))

    def stop(table, stage):
        if table == "ventes" and stage == "processed":
            raise LoadStopped("stop")

    with pytest.raises(LoadStopped):
        load_star(wh, feeds, on_stage=stop)
    assert _total(read_star(wh)) == Decimal("31.00")
    load_star(wh, feeds)
    assert sorted(read_star(wh).ventes.collect()) == sorted(read_star(whole).ventes.collect())
    assert sorted(map(tuple, lot_report(wh).collect())) == sorted(map(tuple, lot_report(whole).collect()))


def test_quarantine_keeps_raw_values_verbatim(spark, scratch):
    # Made-up awkward text: padding, tabs, quotes, a comma, a line break and an empty string.
    odd = [
        ("2022-01-01", " 77\t", "1", "S1", "1", "1.00", 'say "hi", then\nleave'),
        ("2022-01-01", "77", "", "S1", "1", "1.00", ""),
    ]
    feeds = with_lot(golden_feeds(spark), "ventes", feed(spark, "ventes", odd, SECOND_LOT))
    wh = Warehouse(spark, scratch)
    load_star(wh, feeds)
    got = sorted((r["produit_id"], r["client_id"], r["commentaire"], r["reject_reason"])
                 for r in audit.sales_rejects(wh).collect())
    assert got == [(" 77\t", "1", 'say "hi", then\nleave', "fk:produit_id"),
                   ("77", "", "", "missing:client_id")]
    accepted = audit.accepted_sales_lines(wh).collect()
    assert len(accepted) == len(GOLDEN["ventes"])
    assert {r["commentaire"] for r in accepted} == {None, "paid cash"}


def test_load_table_reports_rewritten_months(spark, scratch):
    wh = Warehouse(spark, scratch)
    feeds = golden_feeds(spark)
    for spec in (TEMPS, LOCALISATION, PRODUITS, CLIENTS):
        load_table(wh, spec, feeds[spec.feed])
    s = read_star(wh)
    dims = {"temps": s.temps, "produits": s.produits, "clients": s.clients, "localisation": s.localisation}
    assert load_table(wh, VENTES, feeds["ventes"], dims=dims) == ["2022-01", "2022-02", "2022-04", "2023-01"]
    assert load_table(wh, VENTES, feeds["ventes"], dims=dims) is None
