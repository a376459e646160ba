"""Stored daily summaries against exact figures, on made-up sales."""

import random
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from etoile.model import VENTES
from etoile.plans.load import PARTITION
from etoile.plans.summaries import last_periods, refresh_summaries, store_period_summary
from etoile.sources.warehouse import Warehouse
from feeds import day, star_of


def store_sales(spark, wh, sales, months):
    """Commit ``months`` of these sales as the fact; other months stay."""
    state, attempt = wh.state(VENTES.name), wh.new_attempt()
    rows = star_of(spark, sales).ventes.withColumn(PARTITION, F.date_format("date_id", "yyyy-MM")).where(F.col(PARTITION).isin(months))
    wh.commit(VENTES.name, attempt, state.seq + 1, {**state.parts, **wh.write_data(VENTES.name, attempt, rows, PARTITION, months)})


def check(wh, sales):
    periods = last_periods(wh)
    end = max(s[0] for s in sales)
    assert periods == [(day(end - n + 1), day(end)) for n in (7, 30, 90, 365)]
    rows = {(r["debut"], r["magasin_id"]): r for r in store_period_summary(wh).collect()}
    for first, last in periods:
        values = defaultdict(lambda: defaultdict(int))
        for n, _, c, s, _, amount in sales:
            if first <= day(n) <= last:
                values[s][n, c] += amount
        assert {s for start, s in rows if start == first} == set(values)
        for s, baskets in values.items():
            row, ordered, clients = rows[first, s], sorted(baskets.values()), {c for _, c in baskets}
            assert row["fin"] == last and row["paniers"] == len(ordered)
            assert abs(row["clients_estimes"] - len(clients)) <= 0.05 * len(clients)
            for column, share in (("mediane", 0.5), ("p90", 0.9)):
                below, upto = sum(v < row[column] for v in ordered), sum(v <= row[column] for v in ordered)
                slack = max(1, 0.02 * len(ordered))
                assert below - slack <= share * len(ordered) <= upto + slack


def test_periods_follow_the_stored_days(spark, scratch):
    rng = random.Random(2)
    wh = Warehouse(spark, scratch)
    assert refresh_summaries(wh) == 0 and store_period_summary(wh).count() == 0
    sales = [(rng.randrange(59), "1", rng.randrange(900), rng.choice("ST"), 1, rng.randint(1, 500)) for _ in range(6000)]
    store_sales(spark, wh, sales, ["2023-01", "2023-02", "2023-03"])
    assert refresh_summaries(wh) == len({(s[0], s[3]) for s in sales})
    check(wh, sales)
    assert refresh_summaries(wh) == 0
    sales += [(40, "1", 5000, "S", 1, 90), (45, "1", 5000, "new", 1, 90)]  # two days of February change
    store_sales(spark, wh, sales, ["2023-02"])
    assert refresh_summaries(wh) == 2
    check(wh, sales)


def test_periods_of_choice(spark, scratch):
    wh = Warehouse(spark, scratch)
    store_sales(spark, wh, [(0, "1", 1, "S", 1, 5), (1, "1", 1, "S", 1, 7), (1, "2", 1, "S", 1, 1), (2, "1", 2, "S", 1, 9)], ["2023-01"])
    refresh_summaries(wh)
    periods = [(day(0), day(1)), (day(1), day(2)), (day(3), day(3) + timedelta(9))]
    assert sorted(tuple(r) for r in store_period_summary(wh, periods).collect()) == [
        (day(0), day(1), "S", 2, 1, 5.0, 8.0), (day(1), day(2), "S", 2, 2, 8.0, 9.0)]
    assert store_period_summary(wh, []).count() == 0
