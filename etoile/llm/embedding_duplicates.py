"""Near-duplicate embeddings by cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and a fast Hadamard
transform) turns each vector; the hash is the axis it then lies nearest to.
Three such hashes name a bucket of a table.  Besides its own bucket, a vector
probes those of the closest second choices.  All pairs that meet are compared
by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.blocks import block_groups, pair_blocks
from etoile.llm.components import connected_components
from etoile.llm.shingles import mix
from etoile.llm.workspace import Workspace

LEAST_COSINE = 0.95
TABLES = 16
HASHES = 3
#: Buckets per table that a vector probes besides its own; at most one for each hash.
PROBES = 3


def _rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows turned by the rotation of that number; their length is a power of two."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for flip in signs:
        x = x * flip
        step = 1
        while step < x.shape[1]:
            halves = x.reshape(len(x), -1, 2, step)
            x = np.concatenate([halves[:, :, :1] + halves[:, :, 1:], halves[:, :, :1] - halves[:, :, 1:]], 2).reshape(len(x), -1)
            step *= 2
        x /= np.sqrt(x.shape[1])
    return x


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """For unit vectors, keys by vector, table and choice: a vector's own bucket, then its probes."""
    n, size = x.shape
    wide = np.zeros((n, 1 << max(size - 1, 1).bit_length()))
    wide[:, :size] = x
    keys = np.empty((n, TABLES, 1 + PROBES), np.uint64)
    rows = np.arange(n)
    for table in range(TABLES):
        first, second, gap = (np.zeros((n, HASHES), kind) for kind in (np.uint64, np.uint64, float))
        for h in range(HASHES):
            turned = _rotate(wide, table * HASHES + h)
            lengths = np.abs(turned)
            for choice in (first, second):
                axis = lengths.argmax(1)
                choice[:, h] = axis * 2 + (turned[rows, axis] < 0)
                gap[:, h] = np.abs(gap[:, h] - lengths[rows, axis])
                lengths[rows, axis] = -1
        own = np.uint64(table + TABLES * size)
        place = np.uint64(1) << (np.arange(HASHES, dtype=np.uint64) * np.uint64(20))
        keys[:, table, 0] = mix(mix((first * place).sum(1)) + own)
        for k, h in enumerate(gap.argsort(1)[:, :PROBES].T):
            probe = first.copy()
            probe[rows, h] = second[rows, h]
            keys[:, table, 1 + k] = mix(mix((probe * place).sum(1)) + own)
    return keys


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length one, with a digest; null where a vector cannot be compared."""
    for batch in batches:
        units, digests = [], []
        for values in batch["embedding"].to_pylist():
            x = np.array([np.nan if v is None else v for v in values or [0.0]], np.float64)
            if np.isfinite(x).all() and x.any():
                x = x / np.abs(x).max()
                x = (x / np.linalg.norm(x)) + 0.0
                units.append(x.tobytes())
                digests.append(blake2b(units[-1], digest_size=16).digest())
            else:
                units.append(None)
                digests.append(None)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(units, pa.binary()), pa.array(digests, pa.binary())],
                                         ["vec_id", "unit", "digest"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = batch["unit"].to_pylist()
        sizes = np.array([len(u) for u in units])
        for size in np.unique(sizes):  # vectors of different dimensions never share a bucket
            chosen = np.flatnonzero(sizes == size)
            keys = bucket_keys(np.frombuffer(b"".join(units[i] for i in chosen), np.float64).reshape(len(chosen), -1))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(chosen)), pa.array(list(keys.reshape(len(chosen), -1).view(np.int64)), pa.list_(pa.int64()))],
                ["vec_id", "keys"])


def _meet_first(keys: np.ndarray, i: np.ndarray, j: np.ndarray, key: np.uint64) -> np.ndarray:
    """Whether ``key`` is the first bucket, table by table, in which vectors i and j meet."""
    a, b = keys[i], keys[j]
    by_a = (b == a[:, :, :1]).any(2)  # j comes to the own bucket of i
    by_b = (a == b[:, :, :1]).any(2)
    rows, table = np.arange(len(i)), (by_a | by_b).argmax(1)
    return np.where(by_a[rows, table], a[rows, table, 0], b[rows, table, 0]) == key


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector and pair of blocks: the vectors linked to it, and the smallest id they lead to there."""
    for rows in block_groups(batches):
        units = np.frombuffer(b"".join(r["unit"] for r in rows), np.float64).reshape(len(rows), -1)
        i, j = np.nonzero(np.triu(units @ units.T >= LEAST_COSINE, 1))
        own, blocks = np.array([r["own"] for r in rows]), np.array([r["block"] for r in rows])
        met = own[i] | own[j]
        if rows[0]["low"] != rows[0]["high"]:
            met &= blocks[i] != blocks[j]
        i, j = i[met], j[met]
        if not len(i):
            continue
        keys = np.array([r["keys"] for r in rows], np.int64).view(np.uint64).reshape(len(rows), TABLES, -1)
        first = np.concatenate([_meet_first(keys, i[at:at + 10_000], j[at:at + 10_000], np.int64(rows[0]["key"]).view(np.uint64))
                                for at in range(0, len(i), 10_000)])
        i, j = i[first], j[first]
        copies = np.array([r["copies"] for r in rows])
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        root, before = np.arange(len(rows)), None
        while before is None or (root != before).any():  # rows are sorted by id, so the smallest position is the smallest id
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
        ids, some = np.array([r["vec_id"] for r in rows]), np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[root[some]])],
                                         ["vec_id", "links", "root"])


def near_duplicate_embeddings(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Links between embeddings of a cosine of at least 0.95: vec_id, n_links, component_id, kept.

    ``embeddings`` has vec_id and embedding (an array of numbers); other columns are
    ignored.  ``component_id`` is the smallest vec_id that links lead to; the vector with
    that id is kept.  A vector that is null, empty, zero or holds a null or non-finite
    value is linked with nothing, nor is one without vec_id, which is kept without a
    component.  Vectors of different lengths are never linked.  Rows that repeat count as
    vectors of their own, linked with each other; a vec_id should name one vector only.
    """
    work = Workspace(spark, "embedding-duplicates")
    vectors = work.store("vectors", embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        _unit_vectors, "vec_id long, unit binary, digest binary"))
    named = vectors.where("digest is not null and vec_id is not null")
    classes = work.store("classes", named.groupBy("digest").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    first = named.join(classes, [named["digest"] == classes["digest"], named["vec_id"] == classes["first_id"]]).select("vec_id", "unit", "copies").dropDuplicates(["vec_id"])
    hashed = work.store("hashed", first.select("vec_id", "unit").mapInArrow(_hashed, "vec_id long, keys array<long>"))

    members = hashed.select("vec_id", F.posexplode("keys").alias("at", "key")).select(
        "key", "vec_id", (F.col("at") % (1 + PROBES) == 0).alias("own"))
    shared = members.groupBy("key").agg(F.count("*").alias("n"), F.max("own").alias("owned")).where("n > 1 and owned")
    met = pair_blocks(members.join(shared.select("key"), "key", "left_semi"), "vec_id", first.join(hashed, "vec_id"))
    linked = work.store("linked", met.mapInArrow(_linked, "vec_id long, links long, root long"))

    groups = connected_components(work, linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_class = (classes.join(links.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
                .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
                .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "first_id").alias("component")))
    alone = F.col("vec_id").isNull()
    return vectors.select("vec_id", "digest").join(of_class, "digest", "left").select(
        "vec_id", F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(~alone, F.coalesce("component", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
