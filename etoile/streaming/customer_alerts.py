"""Alerts on customers who stay away much longer than their own rhythm suggests.

Two streams run one after the other.  The first loads the sales that arrive before their day
closes and hands on the visits of every lot that loaded.  The second keeps a few numbers per
customer and gives an alert when the day closes on which a customer is overdue.  Both resume from
their checkpoints, so each alert is given once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from etoile.model import VENTES
from etoile.plans.load import load_table, stored_batches
from etoile.sources.warehouse import Warehouse
from etoile.streaming.sales_stream import _dims, _run, too_late

VISITS = "client_id int, jour int, horloge timestamp"
ALERTS = "client_id int, derniere_visite date, alerte_le date, ecart_moyen double"
#: Per customer, a row for its last closed visit: its day, the first visit, the closed visits, and whether it can still
#: raise an alert.  Visits on open days have only their day.  The row without a customer holds the last closed day.
STATE = "client_id int, jour int, premiere int, visites int, attendu boolean"
_COLUMNS = ("client_id", "jour", "premiere", "visites", "attendu")


def load_visits_stream(wh: Warehouse, stream: DataFrame, out: str, checkpoint: str, days: int = 7) -> StreamingQuery:
    """Load the lines that arrive before their sale day closes; write the visits of each batch to ``out``.

    Days count from 1970.  Each batch also gets a row without a customer, because lots
    without any accepted line close days as well.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        load_table(wh, VENTES, batch.where(~too_late(days=days)), "fail", _dims(wh))
        received = batch.agg(F.max(F.unix_date(F.to_date("recu_a")))).first()[0]
        if received is None:
            return
        lots = batch.select("lot_id").distinct()
        visits = (stored_batches(wh, VENTES).where("status = 'loaded' and reject_reason is null").join(lots, "lot_id", "left_semi")
                  .select("client_id", F.unix_date("date_id").alias("jour")).distinct())
        clock = F.timestamp_seconds(F.lit(received * 86_400))
        (visits.union(wh.spark.createDataFrame([(None, None)], "client_id int, jour int")).withColumn("horloge", clock)
         .write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}"))

    return _run(stream, apply, checkpoint, "customer_visits")


def _followed(customers: DataFrame, batch: DataFrame, facteur: float, days: int) -> DataFrame:
    """What is known of the customers after a batch of visits: each row of STATE, with an alert where one is due."""
    received = batch.agg(F.max(F.unix_date(F.to_date("horloge")))).first()[0]
    before = customers.where("client_id is null").agg(F.max("jour")).first()[0]
    closed = max(day for day in (received - days - 1, before) if day is not None)  # the last closed day

    known = customers.where("client_id is not null")
    arrived = batch.where("client_id is not null and jour is not null").select("client_id", "jour")
    visits = known.where("visites is null").select("client_id", "jour").union(arrived).distinct()
    rows = known.where("visites is not null").unionByName(visits, allowMissingColumns=True)
    of_customer = Window.partitionBy("client_id")
    rows = (rows.withColumn("fermee", F.max(F.when(F.col("visites").isNotNull(), F.col("jour"))).over(of_customer))
            .where("visites is not null or fermee is null or jour > fermee"))

    so_far = of_customer.orderBy("jour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "client_id", "jour", (F.col("jour") <= closed).alias("close"), F.lead("jour").over(of_customer.orderBy("jour")).alias("suivante"),
        F.min(F.coalesce("premiere", "jour")).over(so_far).alias("premiere"),
        F.sum(F.coalesce("visites", F.lit(1))).over(so_far).cast("int").alias("visites"), "attendu")
    gaps, span = F.col("visites") - 1, F.col("jour") - F.col("premiere")
    reach = F.lit(facteur).cast("double") * span
    # The first day more than `facteur` mean gaps after the visit; the remainder goes first, so that no quotient is rounded up.
    overdue = F.col("jour") + F.try_divide(reach - F.try_mod(reach, gaps.cast("double")), gaps).cast("int") + 1
    rows = (rows.withColumn("attendu", F.col("close") & F.coalesce("attendu", F.col("visites") >= 3)).withColumn("retard", overdue)
            .withColumn("alerte", F.col("attendu") & (F.col("retard") - 1 <= closed) & (F.col("suivante").isNull() | (F.col("suivante") >= F.col("retard")))))
    last = F.col("close") & (F.col("suivante").isNull() | (F.col("suivante") > closed))
    is_open = ~F.col("close")
    followed = rows.where(last | is_open | F.col("alerte")).select(
        "client_id", "jour", F.when(~is_open, F.col("premiere")).alias("premiere"), F.when(~is_open, F.col("visites")).alias("visites"),
        F.when(~is_open, F.col("attendu") & ~F.col("alerte")).alias("attendu"), (last | is_open).alias("garde"),
        F.when(F.col("alerte"), F.struct(
            F.date_from_unix_date("jour").alias("derniere_visite"), F.date_from_unix_date("retard").alias("alerte_le"),
            (span / gaps).alias("ecart_moyen"))).alias("alerte"))
    clock = batch.sparkSession.createDataFrame([(None, closed, True)], "client_id int, jour int, garde boolean")
    return followed.unionByName(clock, allowMissingColumns=True)


def overdue_alerts_stream(spark: SparkSession, visits: str, out: str, checkpoint: str, facteur: float = 3, days: int = 7) -> StreamingQuery:
    """Write an alert to ``out`` for each visit that no other follows within ``facteur`` times the customer's mean gap.

    From the third visit on, ``ecart_moyen`` is the mean number of days between the customer's visits
    so far and ``alerte_le`` the first day more than ``facteur`` times as many days after the visit.
    The alert is given once the day before is closed, ``days`` days after it ends.  Lots must
    arrive in the order in which they were received.

    What is known of the customers is kept beside the checkpoint, one folder for each batch.  A batch
    that runs again after a stop starts from the folder before its own and replaces what it wrote.
    """
    def customers(epoch_id: int) -> str:
        return f"{checkpoint}/customers/epoch={epoch_id}"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        before = (spark.read.parquet(customers(epoch_id - 1)).where("garde").select(*_COLUMNS) if epoch_id
                  else spark.createDataFrame([], STATE))
        _followed(before, batch, facteur, days).write.mode("overwrite").parquet(customers(epoch_id))
        (spark.read.parquet(customers(epoch_id)).where("alerte is not null").select("client_id", "alerte.*")
         .write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}"))

    return _run(spark.readStream.schema(VISITS).parquet(visits).select("client_id", "jour", "horloge"), apply, checkpoint, "overdue_customers")


def overdue_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts given so far."""
    return spark.read.schema(ALERTS).parquet(out).drop("epoch")
