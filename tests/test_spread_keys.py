"""Rows without a customer are spread over the tasks of the load; made-up sales."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from etoile.model import CLIENTS, DIMENSIONS, VENTES
from etoile.operators import quality
from feeds import feed, golden_feeds


def test_sales_without_customer_do_not_meet_in_one_task(spark):
    dims = golden_feeds(spark)
    stored = {spec.name: quality.clean(spec, dims[spec.feed]).select(*spec.columns) for spec in DIMENSIONS}
    sales = [("2022-01-01", "1", None if i % 3 else "1", "S1", str(i + 1), "5.00", None) for i in range(3000)]
    setting, adaptive = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"
    before = {name: spark.conf.get(name) for name in (setting, adaptive)}
    spark.conf.set(setting, "-1")
    spark.conf.set(adaptive, "false")
    try:
        customers = replace(VENTES, foreign_keys=tuple(fk for fk in VENTES.foreign_keys if fk.table == CLIENTS.name))
        cleaned = quality.clean(VENTES, feed(spark, "ventes", sales))
        only_customers = quality.with_reference_flags(cleaned.select("client_id", "quantite"), customers, stored)
        tasks = Counter(r[0] for r in only_customers.where("client_id is null").select(F.spark_partition_id()).collect())
        tagged = quality.tag(VENTES, feed(spark, "ventes", sales), stored)
        reasons = Counter(r["reject_reason"] for r in tagged.select("reject_reason").collect())
        # The key check comes last, so its tasks are those that give out the violations.
        spread = Counter(r[0] for r in tagged.where("client_id is null").select(F.spark_partition_id(), "violation").collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert reasons == {"missing:client_id": 2000, "duplicate_key": 1000}
    for counts in (tasks, spread):
        assert len(counts) == 8 and max(counts.values()) < 500


def test_codes_of_a_large_dimension_are_checked_without_moving_the_sales(spark, monkeypatch):
    dims = golden_feeds(spark)
    stored = {spec.name: quality.clean(spec, dims[spec.feed]).select(*spec.columns) for spec in DIMENSIONS}
    sales = [("2022-01-01", "1", client, "S1", "1", "5.00", None) for client in ("1", "2", "987654", None)]
    monkeypatch.setattr(quality, "BROADCAST_CODES", 1)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        customers = replace(VENTES, foreign_keys=tuple(fk for fk in VENTES.foreign_keys if fk.table == CLIENTS.name))
        checked = quality.with_reference_flags(quality.clean(VENTES, feed(spark, "ventes", sales)), customers, stored)
        assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
        found = {r["client_id"]: r["_has_client_id"] for r in checked.collect()}
        monkeypatch.setattr(quality, "BROADCAST_CODES", 0)  # now the unknown codes are too many as well
        shuffled = quality.with_reference_flags(quality.clean(VENTES, feed(spark, "ventes", sales)), customers, stored)
        assert found == {r["client_id"]: r["_has_client_id"] for r in shuffled.collect()} == {1: True, 2: True, 987654: False, None: False}
    finally:
        spark.conf.set(setting, before)
