"""Validated, idempotent, resumable loads of the raw feeds into the star.

One generic load serves all five tables, driven by their specification in
:mod:`etoile.model`.  A run takes every lot that has not been committed yet, in
whatever order lots arrive (and, if asked, none after ``up_to_lot``), and in a
fixed number of Spark jobs, whatever the number of lots:

1. cleans and tags the rows with their first failing reason, and writes that
   batch to the warehouse, which cuts the lineage for what follows; the keys
   that repeat within a lot are then found in it and stored beside it;
2. summarises each lot: rows read, rejected and loaded, and its status;
3. writes each lot's rejected raw rows to the rejected audit folder;
4. upserts the accepted rows of the loaded lots: every stored row keeps the
   lot it came from, and per key the latest lot wins, which is what applying
   the lots one by one in lot order would leave; for the sales fact only the
   months the lots touch are rewritten;
5. writes each loaded lot's accepted clean rows to the processed audit folder;
6. commits: one log record names the new data and the lots it applied.

A run that stops before step 6 leaves nothing visible, and the next run
starts again from the same lots, so a load can always be resumed or repeated.
Dimensions load before the sales, whose foreign keys are checked against the
stored dimensions.  When a code that sales were rejected for arrives later,
their lots are evaluated again from the stored batches, and the months they
touch are rebuilt from all stored batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from etoile.model import DIMENSIONS, TABLES, VENTES, TableSpec
from etoile.operators import quality
from etoile.operators.upsert import latest_per_key, upsert
from etoile.sources.feeds import require_columns
from etoile.sources.sinks import write_empty_lots_csv, write_lots_csv
from etoile.sources.warehouse import Warehouse, missing_path

PARTITION = "periode"

#: Rows of a month that are merged and written together.
ROWS_PER_FILE = 1_000_000

# Stages of a table load, in order; a stage hook is called as each one ends.
STAGES = ("tagged", "rejected", "merged", "processed")


class LoadStopped(RuntimeError):
    """Raised by a stage hook to stop a load before it commits."""


@dataclass(frozen=True)
class Star:
    """The five stored tables of the star."""

    ventes: DataFrame
    produits: DataFrame
    clients: DataFrame
    localisation: DataFrame
    temps: DataFrame


def lots_up_to(raw: DataFrame, up_to: str | None) -> DataFrame:
    """Rows of the lots up to ``up_to`` (all without it); pushed to the scan."""
    return raw if up_to is None else raw.filter(F.col("lot_id") <= F.lit(up_to))


def pending_lots(wh: Warehouse, spec: TableSpec, raw: DataFrame, up_to: str | None = None) -> DataFrame | None:
    """Rows of the lots not committed yet, or None; only the lot column is read to find them."""
    raw = lots_up_to(raw, up_to)
    # Lots are few next to their rows, so their names go to the rows.
    committed = F.broadcast(wh.lots(spec.name).select("lot_id"))
    first = raw.select("lot_id").distinct().join(committed, "lot_id", "left_anti").agg(F.min("lot_id")).first()[0]
    if first is None:
        return None
    return raw.filter(F.col("lot_id") >= F.lit(first)).join(committed, "lot_id", "left_anti").select(raw.columns)


def _typed(spec: TableSpec, df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields],
                     "lot_id")


def stored_batches(wh: Warehouse, spec: TableSpec, kind: str = "") -> DataFrame:
    """What committed runs kept of their batches, each lot from the run that holds it."""
    base = wh.path("_work", f"{spec.name}{kind}")
    batches = (wh.spark.read.option("basePath", base).option("mergeSchema", "true")
               .parquet(*[f"{base}/attempt={a}" for a in wh.attempts(spec.name)])
               .withColumn("attempt", F.col("attempt").cast("string")))
    if not kind:
        batches = _with_stored_repeats(wh, spec, batches)
    held = wh.lots(spec.name).select("attempt", "lot_id", "status")
    return batches.join(F.broadcast(held), ["attempt", "lot_id"])


def _with_stored_repeats(wh: Warehouse, spec: TableSpec, batches: DataFrame) -> DataFrame:
    """Stored batches with the reason of their repeated keys; batches of earlier versions hold it already."""
    try:
        repeated = wh.spark.read.parquet(wh.path("_work", f"{spec.name}_repeated"))
    except AnalysisException as err:
        if missing_path(err):
            return batches
        raise
    return quality.with_repeated_keys(
        spec, batches.drop("reject_reason"), repeated.withColumn("attempt", F.col("attempt").cast("string")), ("attempt",))


def _resolved_lots(wh: Warehouse, spec: TableSpec, dims: Mapping[str, DataFrame]) -> list[str]:
    """Lots with a row rejected for an unknown code that now passes every reference check."""
    if not spec.foreign_keys or not wh.attempts(spec.name):
        return []
    flagged = quality.with_reference_flags(stored_batches(wh, spec, "_orphans"), spec, dims)
    resolved = flagged.filter(F.least(*[F.col(f"_has_{fk.column}") for fk in spec.foreign_keys]))
    return sorted(r["lot_id"] for r in resolved.select("lot_id").distinct().collect())


def load_table(wh: Warehouse, spec: TableSpec, raw: DataFrame, on_violation: str = "fail",
               dims: Mapping[str, DataFrame] | None = None, up_to_lot: str | None = None,
               on_stage: Callable[[str, str], None] | None = None) -> list[str] | None:
    """Load the pending lots of one feed into its table.

    Returns None when there was no pending lot, else the partitions the run
    rewrote (``[""]`` for an unpartitioned table, ``[]`` when every lot failed).
    """
    spark = wh.spark
    stage = on_stage or (lambda table, name: None)
    batch = pending_lots(wh, spec, raw, up_to_lot)
    resolved = _resolved_lots(wh, spec, dims or {})
    again = spark.createDataFrame([(x,) for x in resolved], "lot_id string")
    if resolved:
        kept = stored_batches(wh, spec).join(again, "lot_id", "left_semi")
        kept = kept.select(*[F.col(f"{quality.RAW}.{c}").alias(c) for c in kept.schema[quality.RAW].dataType.names
                             if c not in ("lot_id", "recu_a")], "lot_id", "recu_a")
        batch = kept if batch is None else batch.unionByName(kept, allowMissingColumns=True)
    if batch is None:
        return None
    state = wh.state(spec.name)
    attempt = wh.new_attempt()

    work = wh.path("_work", spec.name, f"attempt={attempt}")
    quality.check_rows(spec, batch, dims).write.mode("errorifexists").option("compression", "zstd").parquet(work)
    checked = spark.read.parquet(work)
    repeated = wh.path("_work", f"{spec.name}_repeated", f"attempt={attempt}")
    quality.repeated_keys(spec, checked).write.mode("errorifexists").parquet(repeated)
    tagged = quality.with_repeated_keys(spec, checked, spark.read.parquet(repeated))
    lots_path = wh.path("_work", f"{spec.name}_lots", f"attempt={attempt}")
    quality.lot_summary(tagged, on_violation).write.mode("errorifexists").parquet(lots_path)
    lots = spark.read.parquet(lots_path)
    if spec.foreign_keys:
        (tagged.filter(F.col("always_reason").startswith("fk:")).select("lot_id", *[fk.column for fk in spec.foreign_keys])
         .write.mode("errorifexists").parquet(wh.path("_work", f"{spec.name}_orphans", f"attempt={attempt}")))
    stage(spec.name, "tagged")

    raw_cols = quality.raw_columns(spec, batch)
    rejected = quality.rejected_rows(tagged, on_violation).select(
        *[F.col(f"{quality.RAW}.{c}").alias(c) for c in raw_cols], "lot_id", "reject_reason")
    write_lots_csv(rejected, wh.audit_path("rejected", spec.name, attempt), lots)
    stage(spec.name, "rejected")

    accepted = _typed(spec, quality.accepted_rows(tagged, lots))
    with_lot = StructType([*spec.schema.fields, StructField("lot_id", StringType())])
    parts = dict(state.parts)
    rewritten: list[str] = []
    if spec.partition is not None:
        month = spec.partition()
        changed = accepted
        if resolved:
            # A lot may now fail, so rows that it replaced earlier can come back: its months are rebuilt.
            before = stored_batches(wh, spec).filter("status = 'loaded' and reject_reason is null")
            changed = accepted.union(_typed(spec, before.join(again, "lot_id", "left_semi")))
            history = _typed(spec, before.join(lots, "lot_id", "left_anti"))
        # Months touched by the batch: bounded by the calendar, not by the data volume.
        dates = changed.select(*spec.partition_columns).distinct()
        touched = sorted(r[0] for r in dates.select(month.alias(PARTITION)).distinct().collect())
        if touched:
            stored = history.filter(month.isin(touched)) if resolved else wh.read(spec.name, with_lot, parts=touched, state=state)
            # One shuffle serves the upsert and the write: a key lies in one share of one month.
            n_rows = stored.count() + lots.agg(F.sum("rows_loaded")).first()[0]
            shares = math.ceil(n_rows / len(touched) / ROWS_PER_FILE)
            place = {PARTITION: month, "_share": F.pmod(F.xxhash64(*spec.key), F.lit(max(shares, 1)))}
            rows = stored.unionByName(accepted).withColumns(place).repartition(*place)
            merged = latest_per_key(rows, (*place, *spec.key), "lot_id").drop("_share")
            written = wh.write_data(spec.name, attempt, merged, PARTITION, touched, placed=True)
            filled = set(touched)
            if resolved:  # a month may have lost its only rows
                filled = {r[0] for r in spark.read.parquet(wh.path(spec.name, f"attempt={attempt}")).select(
                    F.col(PARTITION).cast("string")).distinct().collect()}
            parts = {p: v for p, v in {**parts, **written}.items() if p not in touched or p in filled}
            rewritten = touched
    elif not accepted.isEmpty():
        merged = upsert(wh.read(spec.name, with_lot, state=state), accepted, spec.key, "lot_id")
        parts = wh.write_data(spec.name, attempt, merged, None, [""])
        rewritten = [""]
    stage(spec.name, "merged")

    extras = [F.col(f"{quality.RAW}.{c}").alias(c) for c in raw_cols if c in spec.audit_columns]
    processed_cols = [*spec.columns, *[c for c in raw_cols if c in spec.audit_columns]]
    processed = (quality.accepted_rows(tagged, lots)
                 .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields],
                         *extras, "lot_id"))
    processed_path = wh.audit_path("processed", spec.name, attempt)
    write_lots_csv(processed, processed_path, lots)
    # Lots that loaded with nothing accepted still get their (empty) processed file.
    write_empty_lots_csv(lots.filter((F.col("status") == "loaded") & (F.col("rows_loaded") == 0)), processed_cols, processed_path)
    stage(spec.name, "processed")

    wh.commit(spec.name, attempt, state.seq + 1, parts, lots)
    return rewritten


def read_star(wh: Warehouse) -> Star:
    """The committed star."""
    return Star(**{name: wh.read(name, spec.schema) for name, spec in TABLES.items()})


def load_star(wh: Warehouse, feeds: Mapping[str, DataFrame], on_violation: str = "fail",
              up_to_lot: str | None = None,
              on_stage: Callable[[str, str], None] | None = None) -> DataFrame:
    """Load all five feeds, dimensions first, and report per table and lot what happened.

    Every feed is checked for its required columns before anything is written.
    Returns one row per (table_name, lot_id): rows read, rejected and loaded,
    and status ``loaded`` or ``failed``.
    """
    require_columns(feeds)
    for spec in DIMENSIONS:
        load_table(wh, spec, feeds[spec.feed], on_violation, up_to_lot=up_to_lot, on_stage=on_stage)
    dims = {spec.name: wh.read(spec.name, spec.schema) for spec in DIMENSIONS}
    load_table(wh, VENTES, feeds[VENTES.feed], on_violation, dims, up_to_lot=up_to_lot,
               on_stage=on_stage)
    return lot_report(wh)


def lot_report(wh: Warehouse) -> DataFrame:
    """Per table and committed lot: rows read, rejected and loaded, and status."""
    return wh.lots().select("table_name", "lot_id", "rows_read", "rows_rejected",
                            "rows_loaded", "status")


def replay_accepted(spark: SparkSession, spec: TableSpec, raw: DataFrame,
                    on_violation: str = "fail", up_to_lot: str | None = None,
                    dims: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Accepted, typed rows of every loaded lot with their ``lot_id``, without storing anything.

    This is the history a sequence of loads applies, used for change logs and
    point-in-time views.
    """
    tagged = quality.tag(spec, lots_up_to(raw, up_to_lot), dims)
    lots = quality.lot_summary(tagged, on_violation)
    return _typed(spec, quality.accepted_rows(tagged, lots))
