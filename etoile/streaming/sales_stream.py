"""Structured Streaming over the sales feed: lots are ingested as they land.

The sales feed is read as a file stream from its landing folder, in whatever
order its lots arrive.  Stateful work goes through
``foreachBatch`` into the same resumable load as the batch jobs: a micro-batch
replayed after a failure finds its lots already committed and does nothing,
so every lot is applied exactly once.  The stream's own checkpoint
records which files it has read.

Jobs run with an ``availableNow`` trigger: they take every file that has
landed and stop, which suits a scheduled ingestion; the same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from etoile.functions.cleaning import parse_date
from etoile.model import DIMENSIONS, TEMPS, VENTES
from etoile.operators import quality
from etoile.plans.load import PARTITION, load_table, read_star
from etoile.sources.warehouse import Warehouse

MONTHLY = "ca_mensuel_magasin"


def sales_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed at ``path`` (a file, or a folder where files land) as a stream.

    A micro-batch takes all files that have landed, so that the lots of one delivery
    may be spread over its files.  Limit the files only where each holds whole lots.
    """
    landed = spark.read.parquet(path)
    reader = spark.readStream.schema(landed.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    if any(f.endswith(f"/{name}") for f in landed.inputFiles()):  # a stream reads folders, so a single file is picked from its own
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    q = (stream.writeStream.queryName(name).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def load_dimensions(wh: Warehouse, feeds: Mapping[str, DataFrame]) -> None:
    """Store the four dimensions, as the star load does before any sale."""
    for spec in DIMENSIONS:
        load_table(wh, spec, feeds[spec.feed])


def _dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {spec.name: wh.read(spec.name, spec.schema) for spec in DIMENSIONS}


def upsert_sales_stream(wh: Warehouse, stream: DataFrame, checkpoint: str,
                        on_violation: str = "fail", maintain_monthly: bool = False) -> StreamingQuery:
    """Apply each micro-batch of sales lots to the fact, with quarantine, counts and commit.

    With ``maintain_monthly``, the monthly revenue per store is kept up to date
    too: after each batch only the months it rewrote are aggregated again.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        load_table(wh, VENTES, batch, on_violation, _dims(wh))
        if maintain_monthly:
            refresh_monthly_revenue(wh)

    if maintain_monthly:
        refresh_monthly_revenue(wh)
    return _run(stream, apply, checkpoint, "sales_upsert")


def refresh_monthly_revenue(wh: Warehouse) -> None:
    """Bring the monthly revenue table level with the fact, re-aggregating changed months only.

    A month is changed when the fact's folder for it differs from the one the
    aggregate last read, so a stop between the two commits is caught up later.
    """
    fact = wh.state(VENTES.name)
    agg = wh.state(MONTHLY)
    if fact.seq == 0 or agg.source_seq == fact.seq:
        return
    seen = _sources(wh)
    changed = sorted(p for p, path in fact.parts.items() if seen.get(p) != path)
    parts = {p: v for p, v in agg.parts.items() if p in fact.parts}
    attempt = wh.new_attempt()
    if changed:
        temps = wh.read(TEMPS.name, TEMPS.schema)
        sales = wh.read(VENTES.name, VENTES.schema, parts=changed, state=fact)
        monthly = (sales.withColumn(PARTITION, VENTES.partition())
                   .join(temps.select("date_id", "annee", "mois_num"), "date_id")
                   .groupBy(PARTITION, "magasin_id", "annee", "mois_num")
                   .agg(F.sum("montant").alias("chiffre_affaires"),
                        F.sum("quantite").cast("long").alias("quantite")))
        written = wh.write_data(MONTHLY, attempt, monthly, PARTITION, changed)
        parts.update(written)
        _record_sources(wh, attempt, {p: fact.parts[p] for p in changed})
    wh.commit(MONTHLY, attempt, agg.seq + 1, parts, source_seq=fact.seq)


def _sources(wh: Warehouse) -> dict[str, str]:
    """Fact folder each monthly partition was computed from."""
    state = wh.state(f"{MONTHLY}_sources")
    if not state.parts:
        return {}
    rows = wh.spark.read.json(list(state.parts.values())).collect()
    return {r["part"]: r["path"] for r in rows}


def _record_sources(wh: Warehouse, attempt: str, changed: dict[str, str]) -> None:
    table = f"{MONTHLY}_sources"
    state = wh.state(table)
    known = _sources(wh) | changed
    where = wh.path(table, f"attempt={attempt}")
    wh.spark.createDataFrame(sorted(known.items()), "part string, path string") \
        .coalesce(1).write.mode("errorifexists").json(where)
    wh.commit(table, attempt, state.seq + 1, {"": where})


def monthly_revenue_table(wh: Warehouse) -> DataFrame:
    """The maintained monthly revenue per store."""
    schema = ("magasin_id string, annee int, mois_num int, "
              "chiffre_affaires decimal(22,2), quantite bigint")
    return wh.read(MONTHLY, wh.spark.createDataFrame([], schema).schema)


def too_late(date_col: str = "date_id", received: str = "recu_a", days: int = 7) -> Column:
    """True when a line arrives at or after its sale day plus ``days`` + 1 days, at midnight."""
    d = parse_date(F.col(date_col))
    return d.isNotNull() & (F.col(received) >= F.date_add(d, days + 1).cast("timestamp_ntz"))


def late_drop_counts_stream(stream: DataFrame, out: str, checkpoint: str, days: int = 7) -> StreamingQuery:
    """Count each arriving lot's lines, and those too late for their sale day, into the table at ``out``.

    A batch that runs again after a stop replaces its own counts, so each line counts once.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        (batch.groupBy("lot_id").agg(F.count(F.lit(1)).alias("lignes"), F.count(F.when(too_late(days=days), 1)).alias("lignes_tardives"))
              .write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}"))

    return _run(stream, apply, checkpoint, "late_drop_counts")


def late_drop_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts kept at ``out``, one row per lot, also for lots that came in several batches."""
    return spark.read.parquet(out).groupBy("lot_id").agg(F.sum("lignes").alias("lignes"), F.sum("lignes_tardives").alias("lignes_tardives"))


def on_time_sales_stream(wh: Warehouse, stream: DataFrame, checkpoint: str, days: int = 7) -> StreamingQuery:
    """Load only the lines that arrive before their sale day closes; count the dropped ones per lot.

    A sale day closes ``days`` days after it ends: later lines are dropped
    before the load, so lot rules (duplicates, failures) apply to what remains.
    """
    drops = wh.path("_late_drops")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        late = too_late(days=days)
        (batch.groupBy("lot_id").agg(F.count(F.when(late, 1)).alias("lignes_tardives"))
              .write.mode("overwrite").parquet(f"{drops}/epoch={epoch_id}"))
        load_table(wh, VENTES, batch.filter(~late), "fail", _dims(wh))

    return _run(stream, apply, checkpoint, "on_time_sales")


def daily_store_revenue(wh: Warehouse) -> DataFrame:
    """Revenue and fact rows per store and sale day of a warehouse's fact."""
    return (read_star(wh).ventes.groupBy("magasin_id", "date_id")
            .agg(F.sum("montant").alias("chiffre_affaires"), F.count(F.lit(1)).alias("lignes")))


def reject_monitor_stream(stream: DataFrame, dims: Mapping[str, DataFrame], out: str,
                          checkpoint: str) -> StreamingQuery:
    """Per arriving lot: rejected lines per reason under ``reject`` rules, and their share of the lot."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        tagged = quality.tag(VENTES, batch, dims)
        per_lot = tagged.groupBy("lot_id").agg(F.count(F.lit(1)).alias("_lines"))
        (tagged.filter(F.col("reject_reason").isNotNull())
               .groupBy("lot_id", "reject_reason").agg(F.count(F.lit(1)).alias("lignes"))
               .join(per_lot, "lot_id")
               .select("lot_id", "reject_reason", "lignes", (F.col("lignes") / F.col("_lines")).alias("part"))
               .write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}"))

    return _run(stream, apply, checkpoint, "reject_monitor")


def late_line_alerts_stream(stream: DataFrame, out: str, checkpoint: str, days: int = 30) -> StreamingQuery:
    """Stateless alerts: lines received more than ``days`` days after their sale date.

    A plain streaming projection and filter written by the file sink, which
    records its own progress, so each alert is written exactly once.
    """
    d = parse_date(F.col("date_id"))
    alerts = (stream.select("lot_id", "magasin_id", "produit_id", d.alias("date_id"),
                            F.date_diff(F.to_date("recu_a"), d).cast("int").alias("retard_jours"))
              .filter(F.col("retard_jours") > days))
    q = (alerts.writeStream.queryName("late_line_alerts").format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q
