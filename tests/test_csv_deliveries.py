"""Sales delivered as CSV files; all files are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from etoile.model import DIMENSIONS, PRODUITS, VENTES
from etoile.plans.deliveries import RECORDS, delivery_rejects, load_deliveries, refused_files
from etoile.plans.load import load_star, read_star, replay_accepted
from etoile.plans.reports import discount_by_category_month
from etoile.sources.csv_files import split_records
from etoile.sources.warehouse import Warehouse
from feeds import feed, golden_feeds, with_lot

NAMES = "date_id,produit_id,client_id,magasin_id,quantite,montant"


def test_records_keep_their_text():
    text = 'a,b\r\n\n"x, ""y""\r\nz",\n1,2,3\nlone\rreturn,"q"r\n,"open\n5,6\n'
    assert list(split_records(text)) == [
        ("a,b", ["a", "b"]), ('"x, ""y""\r\nz",', ['x, "y"\r\nz', ""]), ("1,2,3", ["1", "2", "3"]),
        ('lone\rreturn,"q"r', ["lone\rreturn", "qr"]), (',"open\n5,6\n', None)]
    assert list(split_records("")) == [] and list(split_records("a,")) == [("a,", ["a", ""])]


def test_csv_files_load_in_order_and_set_bad_records_aside(spark, tmp_path):
    unknown = '1.00,2022-01-01," a ""note""\r\nof two lines",99,1,S1,1'
    files = [
        (3, NAMES + '\n"2022-01-01","1","1","S1","3","6.00"\n\n2022-01-01,"1,1\n'),
        (1, "montant,date_id,commentaire,produit_id,client_id,magasin_id,quantite\r\n"
            f"5.00,2022-01-01,,1,1,S1,2\r\n5.00,2022-01-01\r\n{unknown}\r\n7.00,2022-02-01,,2,2,S2,1"),
        (2, NAMES.replace("montant", "Montant") + "\n2022-04-15,1,1,S1,2,5.00"),
        (4, ""),
    ]
    delivered = spark.createDataFrame(files, "fichier_id long, contenu string")
    star = Warehouse(spark, str(tmp_path / "star"))
    load_star(star, golden_feeds(spark))
    dims = {s.name: star.read(s.name, s.schema) for s in DIMENSIONS}
    wh = Warehouse(spark, str(tmp_path / "csv"))
    for _ in range(2):  # the second load finds nothing new
        load_deliveries(wh, delivered, dims)
        assert sorted(map(tuple, wh.read(VENTES.name, VENTES.schema).collect())) == [
            (datetime.date(2022, 1, 1), "1", 1, "S1", 3, Decimal("6.00")), (datetime.date(2022, 2, 1), "2", 2, "S2", 1, Decimal("7.00"))]
        assert wh.state(VENTES.name).seq == wh.state(RECORDS).seq == 1
    assert sorted(map(tuple, delivery_rejects(wh).collect())) == [
        (1, "fk:produit_id", unknown), (1, "malformed", "5.00,2022-01-01"), (3, "malformed", '2022-01-01,"1,1\n')]
    assert sorted(map(tuple, refused_files(wh).collect())) == [(2, ["montant"]), (4, NAMES.split(","))]


def test_discounts_use_the_price_of_the_day(spark, tmp_path):
    # Product 1 costs 2.50 at first and 3.00 from February 2022 on; the sale of April comes after that.
    feeds = golden_feeds(spark)
    first = feed(spark, "dim_produits", [("1", "tea", "Boisson", "2.50", "Acme")], "20220115000000")
    later = feed(spark, "dim_produits", [("1", "tea", "Boisson", "3.00", "Acme")], "20220201000000")
    feeds["dim_produits"] = feeds["dim_produits"].where("produit_id <> '1'")
    feeds = with_lot(with_lot(feeds, "dim_produits", first), "dim_produits", later)
    wh = Warehouse(spark, str(tmp_path))
    load_star(wh, feeds)
    found = discount_by_category_month(read_star(wh), replay_accepted(spark, PRODUITS, feeds["dim_produits"]))
    drinks = {r["mois_num"]: (r["montant_total"], r["valeur_tarif"], r["remise"]) for r in found.where("categorie = 'Boisson'").collect()}
    assert drinks == {1: (Decimal("9.00"), Decimal("9.00"), Decimal("0.00")), 4: (Decimal("7.00"), Decimal("9.00"), Decimal("2.00"))}
