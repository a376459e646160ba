"""Loads where lots or the codes they need arrive late, and streams of several files."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from etoile import jobs
from etoile.model import VENTES
from etoile.plans import audit
from etoile.plans.load import load_star, read_star
from etoile.sources.warehouse import Warehouse
from etoile.streaming.sales_stream import load_dimensions, sales_stream, upsert_sales_stream
from feeds import feed, golden_feeds, with_lot

EARLY, LATE = "20230201000000", "20230301000000"


def _sales(wh):
    return sorted(tuple(r) for r in read_star(wh).ventes.collect())


def _commits(wh):
    return wh.log(VENTES.name).filter("kind = 'commit'").count()


def test_an_older_lot_arriving_last_undoes_nothing(spark, tmp_path):
    key = ("2022-01-01", "1", "1", "S1")
    newer = feed(spark, "ventes", [(*key, "9", "90.00", None)], LATE)
    older = feed(spark, "ventes", [(*key, "5", "50.00", None), ("2022-02-01", "1", "1", "S1", "1", "2.00", None)], EARLY)
    wh = Warehouse(spark, str(tmp_path))
    feeds = with_lot(golden_feeds(spark), "ventes", newer)
    load_star(wh, feeds)
    load_star(wh, with_lot(feeds, "ventes", older))
    amounts = {r["montant"] for r in read_star(wh).ventes.filter("quantite in (5, 9) or montant = 2.00").collect()}
    assert amounts == {Decimal("90.00"), Decimal("2.00")}


def test_a_late_product_restores_its_sales_once(spark, tmp_path):
    sale = feed(spark, "ventes", [("2022-02-01", "5", "2", "S2", "1", "8.00", None)], EARLY)
    product = feed(spark, "dim_produits", [("5", "rope", "Maison", "8.00", "Cole")], LATE)
    wh = Warehouse(spark, str(tmp_path))
    feeds = with_lot(golden_feeds(spark), "ventes", sale)
    load_star(wh, feeds)
    assert len(_sales(wh)) == 5 and audit.sales_rejects(wh).count() == 1
    feeds = with_lot(feeds, "dim_produits", product)
    load_star(wh, feeds)
    assert len(_sales(wh)) == 6 and audit.sales_rejects(wh).count() == 0
    before = _commits(wh)
    load_star(wh, feeds)
    load_star(wh, feeds)
    assert _commits(wh) == before


def test_a_lot_that_fails_once_its_codes_are_known_gives_way(spark, tmp_path):
    # The second lot replaces a sale.  Its other line has quantity 0, which counts only once product 5 is known.
    lot = feed(spark, "ventes", [("2022-01-01", "1", "1", "S1", "9", "90.00", None),
                                 ("2022-02-01", "5", "2", "S2", "0", "8.00", None)], EARLY)
    wh = Warehouse(spark, str(tmp_path))
    feeds = with_lot(golden_feeds(spark), "ventes", lot)
    first = load_star(Warehouse(spark, str(tmp_path / "plain")), golden_feeds(spark))
    assert first.count() == 5
    load_star(wh, feeds)
    assert read_star(wh).ventes.agg(F.sum("montant")).first()[0] == Decimal("116.00")
    load_star(wh, with_lot(feeds, "dim_produits", feed(spark, "dim_produits", [("5", "rope", "Maison", "8.00", "Cole")], LATE)))
    assert _sales(wh) == _sales(Warehouse(spark, str(tmp_path / "plain")))


def test_stream_of_three_files_with_a_late_product_in_between(spark, tmp_path):
    landing, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh"))
    golden = golden_feeds(spark)
    load_dimensions(wh, golden)
    deliveries = [
        golden["ventes"],
        feed(spark, "ventes", [("2022-02-01", "5", "2", "S2", "1", "8.00", None)], EARLY),
        feed(spark, "ventes", [("2022-04-15", "2", "4", "S1", "1", "4.00", None)], LATE)]
    for i, delivery in enumerate(deliveries):
        if i == 2:
            load_dimensions(wh, with_lot(golden, "dim_produits", feed(spark, "dim_produits", [("5", "rope", "Maison", "8.00", "Cole")], LATE)))
        delivery.repartition(3).write.mode("append").parquet(landing)
        upsert_sales_stream(wh, sales_stream(spark, landing), str(tmp_path / "checkpoint"))
    assert len(_sales(wh)) == 7


def test_dimension_jobs_need_only_their_own_feed(spark, tmp_path):
    golden_feeds(spark)["dim_produits"].write.parquet(str(tmp_path / "dim_produits.parquet"))
    assert jobs.load_products(spark, str(tmp_path)).count() == 4
    assert jobs.category_price_stats(spark, str(tmp_path)).count() == 3


def test_backslash_text_is_kept_apart_from_null(spark, tmp_path):
    # Made-up notes that look like the mark for a missing value.
    notes = ["\\N", "\\\\N", None, ""]
    rows = [("2022-01-01", "77", str(i + 1), "S1", "1", "1.00", note) for i, note in enumerate(notes)]
    wh = Warehouse(spark, str(tmp_path))
    load_star(wh, with_lot(golden_feeds(spark), "ventes", feed(spark, "ventes", rows, EARLY)))
    assert [r["commentaire"] for r in audit.sales_rejects(wh).orderBy("client_id").collect()] == notes


def test_frequent_sets_of_a_wide_basket(spark, tmp_path):
    # One basket of 40 categories next to 150 small ones: its sets are too rare, two of its categories are not.
    from etoile.plans.affinity import frequent_itemsets

    products = [(str(i), f"p{i}", f"c{i:02d}", "1.00", "Acme") for i in range(40)]
    sales = [("2022-01-01", str(i), "1", "S1", "1", "1.00", None) for i in range(40)]
    sales += [("2022-01-01", str(p), str(100 + n), "S1", "1", "1.00", None) for n in range(150) for p in (3, 7)]
    customers = [(str(i), "x", "30", "A", "VIP") for i in [1, *range(100, 250)]]
    feeds = golden_feeds(spark) | {"dim_produits": feed(spark, "dim_produits", products), "ventes": feed(spark, "ventes", sales),
                                   "dim_clients": feed(spark, "dim_clients", customers)}
    wh = Warehouse(spark, str(tmp_path))
    load_star(wh, feeds)
    found = {tuple(r["categories"]): r["paniers"] for r in frequent_itemsets(read_star(wh), 0.1).collect()}
    assert found == {("c03",): 151, ("c07",): 151, ("c03", "c07"): 151}
