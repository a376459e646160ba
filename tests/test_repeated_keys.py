"""Repeated keys of sales; made-up sales."""

from etoile.model import DIMENSIONS, VENTES
from etoile.operators import quality
from etoile.plans.audit import duplicate_sale_keys
from etoile.plans.load import Star
from feeds import feed, golden_feeds

SALES = [
    ("2022-01-01", "1", "1", "S1", "2", "5.00", None), (" 2022-1-1", "1", "1.0", "S1", "2", "5.00", None),
    ("2022-01-01", "2", "1", "S1", "2", "5.00", None), ("2022-01-01", "2", "1", "S1", "-1", "5.00", None),
    ("2022-01-01", "2", "987654", "S1", "2", "5.00", None), ("2022-01-01", "2", "987654", "S1", "2", "5.00", None),
    ("2022-01-01", "3", "1", "S1", "2", "5.00", None), ("2022-01-01", "3", "1", "S1", None, "5.00", None),
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def dimensions(spark):
    feeds = golden_feeds(spark)
    return {spec.name: quality.clean(spec, feeds[spec.feed]).select(*spec.columns) for spec in DIMENSIONS}


def test_repeated_keys_are_found_without_moving_whole_rows(spark):
    dims, sales = dimensions(spark), feed(spark, "ventes", SALES)
    checked = quality.check_rows(VENTES, sales, dims)
    assert "Window" not in plan(checked)
    found = quality.with_repeated_keys(VENTES, checked, quality.repeated_keys(VENTES, checked))
    columns = ["raw", "always_reason", "violation", "reject_reason"]
    expected = quality.tag(VENTES, sales, dims).select(columns)
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, expected.collect()))
    assert found.where("violation = 'duplicate_key'").count() == 3


def test_only_repeated_keys_are_looked_up_in_the_dimensions(spark):
    dims = dimensions(spark)
    repeated = duplicate_sale_keys(feed(spark, "ventes", SALES), Star(ventes=None, **dims))
    assert "Window" not in plan(repeated)
    assert {(r["produit_id"], r["client_id"], r["occurrences"], r["identiques"]) for r in repeated.collect()} == {("1", 1, 2, True), ("2", 1, 2, False)}
