"""Reject routing: give every raw row of a batch its first failing reason.

The order of the rules is fixed: ``missing:<col>`` (required columns, schema
order), ``domain:<col>``, ``fk:<col>``, then the violations ``limit:<col>``,
``check:<col>`` and ``duplicate_key``.  Missing, domain and foreign-key
reasons always reject the row.  Violations follow ``on_violation``: under
``"fail"`` a lot holding one loads nothing, under ``"reject"`` only the
offending rows are set aside.  Violations are only looked for on rows that
survived the always-reject rules, and ``duplicate_key`` marks every such row
whose cleaned key repeats within its lot.

All but the last rule is one projection and one left join per foreign key against
the stored dimension keys.  Repeated keys are found with a window in ``tag``; a load,
which stores its batch anyway, finds them in the stored keys (``repeated_keys``) and
so never moves or sorts whole rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etoile.model import TableSpec
from etoile.session import dealt, stored

ON_VIOLATION = ("fail", "reject")

#: So many codes are sent to every task; they take some tens of MB there.
BROADCAST_CODES = 1_000_000

LOT = "lot_id"
RECEIVED = "recu_a"
RAW = "raw"


def _first(*conds: tuple[Column, str]) -> Column:
    """The label of the first true condition, else NULL (a NULL condition is not true)."""
    out = F.lit(None).cast("string")
    for cond, label in reversed(conds):
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def raw_columns(spec: TableSpec, raw: DataFrame) -> list[str]:
    """Raw business columns kept verbatim for audit output: the required ones, then extras."""
    extra = [c for c in spec.audit_columns if c in raw.columns]
    return [*spec.raw_columns, *extra]


def clean(spec: TableSpec, raw: DataFrame) -> DataFrame:
    """Typed, cleaned columns next to the untouched raw values (in a struct) and lot columns."""
    kept = raw_columns(spec, raw)
    cols = [F.struct(*[F.col(c) for c in kept]).alias(RAW), F.col(LOT), F.col(RECEIVED)]
    cols += [spec.cleaners[c](F.col(c)).alias(c) for c in spec.raw_columns]
    df = raw.select(*cols)
    for name, expr in spec.derived.items():
        df = df.withColumn(name, expr())
    return df


def _spread(df: DataFrame, where: Column) -> Column:
    """A join or window key that is 0, but scatters the rows ``where`` over many tasks.

    It keeps rows that match nothing anyway, such as those without a customer, from meeting in one task.
    """
    return F.when(where, F.xxhash64(*df.columns)).otherwise(0)


def _unknown_codes(df: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """The distinct codes of ``df`` that ``known`` lacks; only the codes are shuffled."""
    codes = df.select(F.col(column).alias(f"_ref_{column}")).where(F.col(column).isNotNull()).distinct()
    return stored(codes.join(known, f"_ref_{column}", "left_anti"), "unknown-codes")


def with_reference_flags(df: DataFrame, spec: TableSpec, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Add one boolean per foreign key: true when the code exists in the stored dimension.

    The dimension side is its distinct key set, so the join never multiplies fact rows.  Up to
    BROADCAST_CODES keys are sent to all tasks.  Of a larger dimension, the codes that it lacks
    are looked up instead, since these are few in ordinary sales; if they are not, Spark
    shuffles the rows, spreading those without a code.
    """
    source = df
    for fk in spec.foreign_keys:
        ref, has = f"_ref_{fk.column}", f"_has_{fk.column}"
        keys = dims[fk.table].select(F.col(fk.column).alias(ref)).distinct()
        listed = keys
        large = dims[fk.table].count() > BROADCAST_CODES
        if large:
            listed = _unknown_codes(source, fk.column, keys)
        if not large or listed.count() <= BROADCAST_CODES:
            df = df.join(F.broadcast(listed), df[fk.column] == listed[ref], "left")
        else:
            code = F.struct(df[fk.column].alias("code"), _spread(df, F.col(fk.column).isNull()).alias("part"))
            df = df.join(listed, code == F.struct(listed[ref].alias("code"), F.lit(0).cast("long").alias("part")), "left")
        found = F.col(ref).isNotNull()
        df = df.withColumn(has, F.col(fk.column).isNotNull() & ~found if large else found).drop(ref)
    return df


def check_rows(spec: TableSpec, raw: DataFrame, dims: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Clean a raw batch and add ``always_reason`` and ``violation`` by every rule that needs one row only.

    What is left is ``duplicate_key``, which ``tag`` or ``with_repeated_keys`` adds.
    """
    df = clean(spec, raw)
    missing = _first(*[(F.col(c).isNull(), f"missing:{c}") for c in spec.required])
    domain = _first(*[(r.broken(), r.reason) for r in spec.domain])
    if spec.foreign_keys:
        df = with_reference_flags(df, spec, dims or {})
    fk = _first(*[(~F.col(f"_has_{k.column}"), f"fk:{k.column}") for k in spec.foreign_keys])
    df = df.withColumn("always_reason", F.coalesce(missing, domain, fk))
    if spec.foreign_keys:
        df = df.drop(*[f"_has_{k.column}" for k in spec.foreign_keys])
    rules = _first(*[(r.broken(), r.reason) for r in (*spec.limits, *spec.checks)])
    return df.withColumn("violation", F.when(F.col("always_reason").isNull(), rules))


def repeated_keys(spec: TableSpec, checked: DataFrame) -> DataFrame:
    """Each lot and key that several surviving rows of ``checked`` share; only these columns are shuffled."""
    keys = checked.where(F.col("always_reason").isNull()).select(LOT, *spec.key)
    # Rows with equal keys have equal hashes; few hashes repeat, and only their keys are compared.
    hashed = F.xxhash64(*keys.columns).alias("hash")
    twice = stored(dealt(keys.select(hashed), "hash").groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    if twice.count() <= BROADCAST_CODES:
        twice = F.broadcast(twice)
    return (keys.withColumn("hash", hashed).join(twice, "hash", "left_semi").groupBy(*keys.columns)
            .agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1").drop("occurrences"))


def with_repeated_keys(spec: TableSpec, checked: DataFrame, repeated: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Complete ``check_rows`` to the result of ``tag``, given the stored ``repeated_keys``.

    ``by`` names further columns that tell batches apart.  Few keys are sent to every task.
    """
    keys = [*by, LOT, *spec.key]
    listed = repeated.select(*keys, F.lit(True).alias("_repeated"))
    if repeated.count() <= BROADCAST_CODES:
        listed = F.broadcast(listed)
    dup = F.col("always_reason").isNull() & F.col("_repeated")
    return (checked.join(listed, keys, "left")
            .withColumn("violation", F.coalesce("violation", F.when(dup, F.lit("duplicate_key"))))
            .withColumn("reject_reason", F.coalesce("always_reason", "violation"))
            .select(*checked.columns, "reject_reason"))


def tag(spec: TableSpec, raw: DataFrame, dims: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Clean a raw batch and add ``always_reason``, ``violation`` and ``reject_reason``.

    ``always_reason`` holds missing / domain / foreign-key reasons; ``violation``
    the first limit / check / duplicate reason of a row that has none of those;
    ``reject_reason`` whichever comes first.
    """
    df = check_rows(spec, raw, dims)
    survivor = F.col("always_reason").isNull()
    # The hash comes first because numbers sort much faster than the texts of lots and keys.
    place = F.when(survivor, F.xxhash64(LOT, *spec.key)).otherwise(F.xxhash64(*df.columns))
    same_key = Window.partitionBy(place, LOT, *spec.key)
    dup = F.count(F.when(survivor, F.lit(1))).over(same_key) > 1
    df = df.withColumn("violation", F.coalesce("violation", F.when(survivor & dup, F.lit("duplicate_key"))))
    return df.withColumn("reject_reason", F.coalesce("always_reason", "violation"))


def lot_summary(tagged: DataFrame, on_violation: str) -> DataFrame:
    """One row per lot: rows read, rejected and loaded, and whether the lot loaded.

    A partial-then-final aggregate, so a large lot never lands whole in one task.
    """
    if on_violation not in ON_VIOLATION:
        raise ValueError(f"on_violation must be one of {ON_VIOLATION}, not {on_violation!r}")
    agg = tagged.groupBy(LOT).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count("always_reason").alias("n_always"),
        F.count("violation").alias("n_violation"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("n_clean"),
        F.max(RECEIVED).alias(RECEIVED),
    )
    if on_violation == "fail":
        failed = F.col("n_violation") > 0
        rejected = F.col("n_always")
    else:
        failed = F.lit(False)
        rejected = F.col("n_always") + F.col("n_violation")
    return agg.select(
        LOT,
        RECEIVED,
        "rows_read",
        rejected.alias("rows_rejected"),
        F.when(failed, F.lit(0)).otherwise(F.col("n_clean")).cast("long").alias("rows_loaded"),
        F.when(failed, "failed").otherwise("loaded").alias("status"),
    )


def rejected_rows(tagged: DataFrame, on_violation: str) -> DataFrame:
    """Rows set aside: always-reject rows, plus violators under ``"reject"``."""
    if on_violation == "reject":
        return tagged.filter(F.col("reject_reason").isNotNull())
    return tagged.filter(F.col("always_reason").isNotNull())


def accepted_rows(tagged: DataFrame, lots: DataFrame) -> DataFrame:
    """Clean rows of the lots that loaded."""
    loaded = lots.filter(F.col("status") == "loaded").select(LOT)
    return tagged.filter(F.col("reject_reason").isNull()).join(F.broadcast(loaded), LOT, "left_semi")
