"""Steps over sales whose keys seldom repeat: what they keep in memory, write and move; made-up sales."""

from pyspark.sql import functions as F

from etoile import session
from etoile.functions.cleaning import clean_text, strip_text, truncate_to_int
from etoile.plans import customers, sequences
from feeds import star_of


def noted(monkeypatch, module) -> dict:
    """The tables that ``module`` stores from now on, by name."""
    tables, store = {}, module.stored

    def keep(table, name):
        tables.setdefault(name, store(table, name))
        return tables[name] if name in ("purchase-days", "basket-items") else store(table, name)

    monkeypatch.setattr(module, "stored", keep)
    return tables


def test_results_per_customer_are_grouped_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_GROUPING", 5)
    star = star_of(spark, [(n, "a", c, s, 1, 2) for c in range(20) for n, s in ((1, "S"), (2, "S"), (2, "T"))])
    for report in (customers.customer_main_store, customers.customer_rfm):
        assert report(star).rdd.getNumPartitions() == 12
    assert {tuple(r)[1:] for r in customers.customer_main_store(star).collect()} == {("S", 2, 3, 2 / 3, 2)}


def test_only_products_with_enough_sales_are_followed_by_customer(spark, monkeypatch):
    tables = noted(monkeypatch, sequences)
    sales = [(n, "often", c, "S", 1, 1) for c in range(25) for n in (1, 5)] + [(3, f"rare-{c}", c, "S", 1, 1) for c in range(25)]
    assert [tuple(r) for r in sequences.purchase_sequences(star_of(spark, sales)).collect()] == [(["often", "often"], 2, 25, 1.0)]
    assert {r["produit_id"] for r in tables["purchase-days"].collect()} == {"often"}


def test_outer_white_space_goes_without_a_regular_expression(spark):
    spaces = [chr(n) for n in range(0x3001) if chr(n).isspace() and not 0x1C <= n <= 0x1F]
    rows = spark.createDataFrame([(f"{s}{s}a{s}b{s}",) for s in spaces], "x string")
    assert len(spaces) == 25 and {r[0] for r in rows.select(strip_text("x")).collect()} == {f"a{s}b" for s in spaces}
    assert "regexp" not in str(clean_text("x"))


def test_plain_digits_and_other_numbers_become_the_same_integers(spark):
    texts = {"24": 24, " +7 ": 7, "24.9": 24, "-2.5": -2, "1e2": 100, "2147483648": None, "12d": None, "NaN": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "x string").select("x", F.struct(truncate_to_int("x").alias("n")).alias("y"))
    assert {r["x"]: r["y"]["n"] for r in rows.collect()} == texts
