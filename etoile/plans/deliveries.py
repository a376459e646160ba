"""Sales delivered as CSV files: each file is one lot of the ordinary sales load.

Parsed records are kept in the warehouse, so that a file is parsed once, a stopped
load finds them again, and the quarantine can show every record as it was delivered.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.model import VENTES
from etoile.plans.load import load_table, stored_batches
from etoile.sources.csv_files import parse_csv_files, record_schema
from etoile.sources.sinks import write_lots_csv
from etoile.sources.warehouse import Warehouse

RECORDS = "livraisons"
MALFORMED = "malformed"

#: The sales table, fed from records that carry their raw text into the audit output.
DELIVERED_SALES = replace(VENTES, audit_columns=("texte",))


def _records(wh: Warehouse) -> DataFrame:
    """All parsed records; the file number, padded so that text order is number order, is the lot."""
    return wh.read(RECORDS, record_schema(VENTES.raw_columns)).withColumn("lot_id", F.format_string("%019d", "fichier_id"))


def _parse_new(wh: Warehouse, files: DataFrame) -> None:
    state = wh.state(RECORDS)
    new = files.join(_records(wh).select("fichier_id").distinct(), "fichier_id", "left_anti")
    if new.isEmpty():
        return
    attempt = wh.new_attempt()
    written = wh.write_data(RECORDS, attempt, parse_csv_files(new, VENTES.raw_columns), None, [""])[""]
    broken = (wh.spark.read.parquet(written).where("malformed")
              .select(F.format_string("%019d", "fichier_id").alias("lot_id"), "texte", F.lit(MALFORMED).alias("reject_reason")))
    write_lots_csv(broken, wh.audit_path("rejected", RECORDS, attempt), broken.groupBy("lot_id").agg(F.count("*").alias("rows_read")))
    wh.commit(RECORDS, attempt, state.seq + 1, state.parts | {attempt: written})


def load_deliveries(wh: Warehouse, files: DataFrame, dims: Mapping[str, DataFrame], on_violation: str = "fail") -> None:
    """Load ``files(fichier_id, contenu)`` into the sales table, in the order of fichier_id.

    Files that lack a required column load nothing (see ``refused_files``); malformed
    records are set aside; everything else follows the rules of the sales load.
    Files that were loaded before are left alone.
    """
    _parse_new(wh, files)
    whole = _records(wh).where("missing is null and not malformed")
    load_table(wh, DELIVERED_SALES, whole.select(
        *VENTES.raw_columns, "texte", "lot_id", F.lit(None).cast("timestamp_ntz").alias("recu_a")), on_violation, dims)


def refused_files(wh: Warehouse) -> DataFrame:
    """The files that loaded nothing, with the required columns each lacks."""
    return _records(wh).where("missing is not null").select("fichier_id", F.col("missing").alias("manquantes"))


def delivery_rejects(wh: Warehouse) -> DataFrame:
    """Every record set aside, exactly as delivered, with its reason: fichier_id, reject_reason, texte."""
    broken = _records(wh).where("malformed").select("fichier_id", F.lit(MALFORMED).alias("reject_reason"), "texte")
    if not wh.attempts(VENTES.name):
        return broken
    rejected = stored_batches(wh, DELIVERED_SALES).where("always_reason is not null").select(
        F.col("lot_id").cast("long").alias("fichier_id"), F.col("always_reason").alias("reject_reason"), "raw.texte")
    return broken.unionByName(rejected)
