"""Keyed upsert as one aggregation: the newest version of every key wins.

Applying lots one after another, where each accepted row inserts its key or
replaces every non-key column of it, leaves exactly the row of the latest lot
that carried the key (a loaded lot never holds a key twice, the duplicate rule
sees to that).  So the state after any number of lots is one ``groupBy(key)``
with ``max_by(row, lot_id)`` over the stored rows and the new accepted rows:
one shuffle on the key, with partial aggregation before it, however many lots
are applied.  Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def latest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Per key, the row with the greatest ``version``; the version column is kept."""
    others = [c for c in rows.columns if c not in key]
    return (rows.groupBy(*key)
                .agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
                .select(*key, "_row.*"))


def upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Stored rows with the batch applied: per key, the row of the latest ``version`` on either side.

    Both sides carry the version, so an older lot that arrives late replaces nothing newer.
    """
    return latest_per_key(stored.unionByName(batch), key, version)
