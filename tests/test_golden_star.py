"""The five-sale golden star: every report's rows, in order."""

from __future__ import annotations

from decimal import Decimal

import pytest

from etoile.plans import affinity, approx, customers, reports
from etoile.plans.load import load_star, read_star
from etoile.sources.warehouse import Warehouse
from feeds import golden_feeds

D = Decimal


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("golden")))
    load_star(wh, golden_feeds(spark))
    return read_star(wh)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_product_months_merges_same_name_products(star):
    assert rows(reports.top_product_months(star)) == [
        ("soap", "February", 2022, D("12.00")), ("tea", "January", 2022, D("9.00")),
        ("tea", "April", 2022, D("7.00")), ("soap", "January", 2023, D("3.00"))]


def test_customer_age_distribution_counts_non_buyers_and_band_edges(star):
    assert rows(reports.customer_age_distribution(star.clients)) == [
        ("Particulier", "Adultes (25-40)", 2), ("Entreprise", "Seniors (40+)", 1),
        ("VIP", "Jeunes (<25)", 1)]


def test_revenue_by_region_uses_amounts(star):
    assert rows(reports.revenue_by_region(star)) == [("South", D("19.00")), ("North", D("12.00"))]


def test_category_seasonality_orders_month_names_alphabetically(star):
    assert rows(reports.category_seasonality(star)) == [
        ("Boisson", "April", 3), ("Hygiene", "February", 4), ("Boisson", "January", 3),
        ("Hygiene", "January", 1)]


def test_seasonality_calendar_order(star):
    assert rows(reports.seasonality_calendar_order(star)) == [
        ("Boisson", "January", 3), ("Hygiene", "January", 1), ("Hygiene", "February", 4),
        ("Boisson", "April", 3)]


def test_monthly_revenue_in_time_order_without_gap_filling(star):
    assert rows(reports.monthly_revenue(star)) == [
        (2022, "January", D("9.00")), (2022, "February", D("12.00")), (2022, "April", D("7.00")),
        (2023, "January", D("3.00"))]


def test_purchases_by_category_counts_lines(star):
    assert rows(reports.purchases_by_category(star)) == [("Boisson", 3), ("Hygiene", 2)]


def test_revenue_by_day_of_month(star):
    assert rows(reports.revenue_by_day_of_month(star)) == [(1, D("21.00")), (15, D("10.00"))]


def test_store_list_revenue_uses_list_price(star):
    assert rows(reports.store_list_revenue(star)) == [("S2", D("19.5000")), ("S1", D("12.0000"))]


def test_sales_by_category(star):
    assert rows(reports.sales_by_category(star)) == [("Boisson", D("16.00"), 6), ("Hygiene", D("15.00"), 5)]


def test_purchase_frequency_two_lines_make_one_basket(star):
    assert rows(customers.purchase_frequency(star)) == [(1, 2), (2, 1), (3, 1)]


def test_average_basket_divides_by_baskets(star):
    assert rows(customers.average_basket(star)) == [("S1", 6.0), ("S2", 9.5)]


def test_revenue_growth_needs_the_previous_calendar_month(star):
    got = rows(reports.revenue_growth(star))
    assert [(a, m) for a, m, _ in got] == [(2022, 1), (2022, 2), (2022, 4), (2023, 1)]
    assert got[0][2] is None and got[2][2] is None and got[3][2] is None
    assert got[1][2] == pytest.approx(1 / 3)


def test_weakest_products_count_unsold_as_zero(star):
    assert rows(reports.weakest_products(star)) == [
        ("4", D("0.00")), ("2", D("4.00")), ("1", D("12.00")), ("3", D("15.00"))]


def test_best_products(star):
    assert rows(reports.best_products(star, k=2)) == [("3", D("15.00")), ("1", D("12.00"))]


def test_products_never_sold(star):
    assert rows(reports.products_never_sold(star)) == [("4", "lamp", "Maison", D("20.0000"))]


def test_totals_agree_across_reports(star):
    total = sum(r[1] for r in rows(reports.revenue_by_region(star)))
    assert total == sum(r[2] for r in rows(reports.monthly_revenue(star)))
    assert total == sum(r[1] for r in rows(reports.revenue_by_day_of_month(star)))


def test_basket_measures(star):
    assert rows(customers.basket_size_distribution(star)) == [(1, 3, D("22.00")), (2, 1, D("9.00"))]
    main = {r[0]: r[1:] for r in rows(customers.customer_main_store(star))}
    assert main[1] == ("S1", 2, 2, 1.0, 1)
    cube = rows(reports.sales_cube_region_category_month(star))
    assert (0, None, None, None, None, D("31.00"), 11) in cube
    # Units: products 1 and 3 sell 5 each, product 2 sells 1, out of 11.
    assert rows(approx.approx_top_products_by_units(star, share=0.5)) == []
    assert {r[0]: r[1] for r in rows(approx.approx_top_products_by_units(star, share=0.3))} == {"1": 5, "3": 5}


def test_frequent_itemsets_and_pairs(star):
    sets = {tuple(r[0]): r[2] for r in rows(affinity.frequent_itemsets(star, min_support=0.25))}
    assert sets == {("Boisson",): 2, ("Hygiene",): 2}
    pairs = rows(affinity.basket_product_pairs(star, min_paniers=1))
    assert [(a, b, n) for a, b, n, *_ in pairs] == [("1", "2", 1)]
    _, _, _, support, conf_ab, conf_ba, lift = pairs[0]
    assert support == pytest.approx(0.25) and conf_ab == pytest.approx(0.5)
    assert conf_ba == pytest.approx(1.0) and lift == pytest.approx(2.0)
