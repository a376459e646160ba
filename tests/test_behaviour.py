"""Recommendations, elasticities, return curves and unusual days on small made-up sales, against plain computations."""

import math
import random
from collections import defaultdict
from datetime import date
from statistics import median

import pytest

from etoile.plans.behaviour import category_price_elasticity, new_customer_return_curve, unusual_sales_days
from etoile.plans.planning import customer_segments, seasonal_demand_forecast
from etoile.streaming.sales_stream import late_drop_counts, late_drop_counts_stream
from feeds import day, feed, star_of


def test_elasticity_is_the_slope_within_products(spark):
    sales = []
    for product, level in (("1", 400), ("2", 9000)):
        for month, price in enumerate((1.0, 2.0, 4.0)):
            sales.append((month * 31, product, 1, "S", int(level / price**2), int(level / price**2) * price))
    sales += [(0, "3", 1, "S", 3, 0.3), (40, "3", 1, "S", 1, 0.1)]  # the same price twice
    sales += [(0, "4", 1, "S", 1, 5), (40, "4", 1, "S", 1, 0), (0, "5", 1, "S", 2, 5), (40, "5", 1, "S", 1, 5), (70, "5", 1, "S", 1, 5)]
    kinds = [("1", "a"), ("2", "a"), ("3", "b"), ("4", "b"), ("5", "c")]
    found = {r["categorie"]: tuple(r)[1:] for r in category_price_elasticity(star_of(spark, sales, kinds)).collect()}
    assert found["a"] == (pytest.approx(-2, abs=0.01), 2, 6)
    assert found["b"] == (None, 1, 2)
    assert found["c"] == (pytest.approx(-1), 1, 3)


def test_return_curve_counts_those_still_away(spark):
    # Days of visits; the last sale of all is on day 20.
    visits = {1: [0, 5], 2: [0, 0, 5, 9], 3: [10], 4: [0, 8], 5: [20], 6: [17]}
    sales = [(n, str(i), c, f"S{i}", 1, 1) for c, days in visits.items() for i, n in enumerate(days)]
    clients = [(c, "VIP" if c < 6 else None) for c in visits]
    found = sorted(tuple(r) for r in new_customer_return_curve(star_of(spark, sales, clients=clients)).collect())
    # VIP waits: 5 and 5 (returned), 10 (still away), 8 (returned), 0 (still away).
    assert found == [("VIP", 5, 4, 2, 0.5), ("VIP", 8, 2, 1, 0.25)]


def test_unusual_days_against_a_plain_computation(spark):
    rng = random.Random(4)
    sales = [(n, "1", 1, s, 1, 100 + 30 * (n % 7) + rng.randint(0, 9) + 500 * (n == 50)) for s in ("A", "B") for n in range(90) if rng.random() < 0.9 or n == 50]
    sales += [(n, "1", 1, "flat", 1, 5) for n in range(40)]
    revenue = defaultdict(dict)
    for n, _, _, s, _, a in sales:
        revenue[s][n] = a
    expected = []
    for s, sold in revenue.items():
        days = range(min(sold), max(sold) + 1)
        near = {n: [sold.get(m, 0) for w in range(-4, 5) if w and (m := n + 7 * w) in days] for n in days}
        e = {n: sold.get(n, 0) - median(near[n]) for n in days if near[n]}
        m = median(e.values())
        spread = 1.4826 * median(abs(x - m) for x in e.values())
        expected += [(s, day(n), sold.get(n, 0), median(near[n]), (x - m) / spread) for n, x in e.items() if spread and abs((x - m) / spread) > 3.5]
    found = sorted(tuple(r) for r in unusual_sales_days(star_of(spark, sales)).collect())
    assert [f[:4] for f in found] == [x[:4] for x in sorted(expected)]
    assert all(math.isclose(f[4], x[4]) for f, x in zip(found, sorted(expected)))
    assert {f[0] for f in found if f[1] == day(50)} == {"A", "B"}


def test_late_lines_are_counted_per_lot(spark, scratch):
    def line(sold):
        return (sold, "1", "1", "S1", "1", "1", None)

    feed(spark, "ventes", [line("2023-01-01"), line("2023-01-02"), line("2023-01-01"), line("x"), line(None)], "20230109000000").write.parquet(f"{scratch}/in")
    feed(spark, "ventes", [line("2023-01-09")], "20230110020000").write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/in").schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    for _ in range(2):  # a second run finds nothing new
        late_drop_counts_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted(map(tuple, late_drop_counts(spark, f"{scratch}/out").collect())) == [("20230109000000", 5, 2), ("20230110020000", 1, 0)]


def test_forecast_beats_the_same_month_of_last_year(spark):
    rng = random.Random(6)
    sales, actual = [], defaultdict(int)
    for n in range(0, 4 * 365 - 1, 3):  # four years from January 2023 on; sales grow by half each year and double in winter
        for store in ("A", "B"):
            units = round(20 * 1.5 ** (n / 365) * (2 if day(n).month in (11, 12, 1) else 1) * rng.uniform(0.7, 1.3))
            sales.append((n, "1", 1, store, units, 1))
            actual[store, day(n).year, day(n).month] += units
    sales.append((30, "2", 1, "A", 500, 1))  # sold once, years ago
    known = [x for x in sales if day(x[0]) < date(2026, 1, 1)]
    found = {tuple(r)[:4]: r["unites_prevues"] for r in seasonal_demand_forecast(star_of(spark, known, [("1", "a"), ("2", "dead")]), horizon=11).collect()}
    assert len(found) == 3 * 11 and all(found["dead", "A", 2026, m] == 0 for m in range(1, 12))
    error = sum(abs(found["a", s, 2026, m] - actual[s, 2026, m]) for s in "AB" for m in range(1, 12))
    naive = sum(abs(actual[s, 2025, m] - actual[s, 2026, m]) for s in "AB" for m in range(1, 12))
    assert error < 0.5 * naive


def test_planning_without_sales(spark):
    assert seasonal_demand_forecast(star_of(spark, [])).count() == 0
    assert customer_segments(star_of(spark, [])).count() == 0


def test_the_best_customers_are_segment_zero(spark):
    sales = [(n, "1", c, "S", 1, 500 if c < 5 else 1) for c in range(20) for n in range(0, 90 if c < 5 else 9, 9)]
    found = {r["client_id"]: r["segment"] for r in customer_segments(star_of(spark, sales), k=2).collect()}
    assert found == {c: int(c >= 5) for c in range(20)}
