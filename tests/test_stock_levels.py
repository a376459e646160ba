"""Stock levels spread each sale over seven weeks; made-up sales."""

from datetime import date

from etoile.model import VENTES
from etoile.plans.load import Star
from etoile.plans.planning import store_season_stock_levels


def test_weeks_are_not_shuffled_after_sales_spread_over_them(spark):
    sales = spark.createDataFrame([(date(2022, 1, d), "1", 1, "S1", d, None) for d in range(1, 9)], VENTES.schema)
    levels = store_season_stock_levels(Star(sales, None, None, None, None))
    after_spreading = levels._jdf.queryExecution().executedPlan().toString().split("Generate explode(")[0]
    assert "Aggregate" in after_spreading and "Exchange hashpartitioning" not in after_spreading
    assert [tuple(r) for r in levels.collect()] == [("S1", "1", 1, 35, 35)]  # two weeks: 28 and 35 units
