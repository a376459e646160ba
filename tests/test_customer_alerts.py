"""Alerts on overdue customers, from made-up visits that arrive in several runs, against a plain computation."""

import random
import time
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from etoile.sources.warehouse import Warehouse
from etoile.streaming.customer_alerts import VISITS, load_visits_stream, overdue_alerts, overdue_alerts_stream
from etoile.streaming.sales_stream import load_dimensions
from feeds import GOLDEN, feed, golden_feeds

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def expected_alerts(visits, received):
    """Alerts due once the last lot came on day ``received``; ``visits`` are (customer, day)."""
    days, found = defaultdict(set), set()
    for customer, day in visits:
        days[customer].add(day)
    for customer, seen in days.items():
        ordered = sorted(seen)
        for i, last in enumerate(ordered[2:], 2):
            gap = (last - ordered[0]) / i
            due = next(d for d in range(last, last + 10_000) if (d - last) * i > 3 * (last - ordered[0]))
            if received >= due - 1 + 8 and not any(last < d < due for d in ordered):
                found.add((customer, last, due, gap))
    return found


def test_each_alert_comes_once_as_soon_as_its_day_is_closed(spark, scratch):
    rng = random.Random(7)
    start, seen, alerts = 19_000, [], []
    visits = [(c, start + d) for c in range(60) for d in rng.sample(range(0, 90), rng.randint(1, 9))]
    arrival = {v: v[1] + rng.randint(0, 7) for v in visits}
    before = start - 1
    for epoch, received in enumerate((start + 20, start + 21, start + 60, start + 60, start + 130)):
        new = [v for v in visits if before < arrival[v] <= received] + seen[:3] * (epoch == 2)  # some lines are sent again
        seen += new
        before = received
        clock = EPOCH + timedelta(received)
        spark.createDataFrame([(c, d, clock) for c, d in [*new, (None, None)]], VISITS).write.parquet(f"{scratch}/visits/epoch={epoch}")
        overdue_alerts_stream(spark, f"{scratch}/visits", f"{scratch}/alerts", f"{scratch}/checkpoint")
        alerts = [(r["client_id"], (r["derniere_visite"] - EPOCH.date()).days, (r["alerte_le"] - EPOCH.date()).days, r["ecart_moyen"])
                  for r in overdue_alerts(spark, f"{scratch}/alerts").collect()]
        assert len(alerts) == len(set(alerts)) and set(alerts) == expected_alerts(seen, received)
    assert len(alerts) > 20


def test_visits_are_those_of_loaded_lots(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/star")
    dims = golden_feeds(spark)
    load_dimensions(wh, dims)
    sale = GOLDEN["ventes"][2]
    feed(spark, "ventes", [sale, ("2022-01-01", *sale[1:])], "20220203000000").write.parquet(f"{scratch}/in")  # the second is too late
    feed(spark, "ventes", [("2022-04-15", *sale[1:4], "-1", *sale[5:])], "20220416000000").write.mode("append").parquet(f"{scratch}/in")  # this lot fails
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/in").schema).parquet(f"{scratch}/in")
    load_visits_stream(wh, stream, f"{scratch}/visits", f"{scratch}/checkpoint")
    rows = spark.read.schema(VISITS).parquet(f"{scratch}/visits").selectExpr("client_id", "date_from_unix_date(jour)", "date(horloge)").collect()
    assert sorted((c or 0, str(d), str(clock)) for c, d, clock in rows) == [(0, "None", "2022-04-16"), (2, "2022-02-01", "2022-04-16")]


def test_customers_are_followed_by_joint_steps_not_one_by_one(spark, scratch):
    """100,000 made-up customers, each with four visits, take seconds."""
    clock = EPOCH + timedelta(19_200)
    rows = spark.range(400_000).selectExpr("cast(id % 100000 as int) as client_id", "cast(19000 + 7 * (id div 100000) as int) as jour")
    rows.withColumn("horloge", F.lit(clock)).write.parquet(f"{scratch}/visits/epoch=0")
    began = time.monotonic()
    overdue_alerts_stream(spark, f"{scratch}/visits", f"{scratch}/alerts", f"{scratch}/checkpoint")
    took = time.monotonic() - began
    found = overdue_alerts(spark, f"{scratch}/alerts").groupBy("derniere_visite", "alerte_le", "ecart_moyen").count().collect()
    day = EPOCH.date()
    assert [tuple(r) for r in found] == [(day + timedelta(19_021), day + timedelta(19_043), 7.0, 100_000)]
    assert took < 30
