"""Near-duplicate documents by HyperMinHash sketches of their five-word shingles.

1. Each document's shingle set becomes a digest and the band keys of its sketch.
   Documents with equal sets are one from here on, numbered as a set.
2. Documents that share a band key form a bucket.  Each is paired with the
   bucket's smallest id only, so that a bucket of any size gives few pairs.
3. A pair whose estimated similarity is far below the threshold is dropped; for
   the rest the full shingle sets decide.
4. Where a bucket's other members still belong to different components, they are
   compared with each other as well, in blocks of bounded size.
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
from etoile.llm.hyperminhash import BAND_WIDTH, BANDS, REGISTERS, band_keys, estimate, sketch
from etoile.llm.shingles import shingle_sets
from etoile.llm.workspace import Workspace, small

#: Documents are linked when they share this many hundredths of their shingles.
SIMILARITY_PERCENT = 75
#: Pairs estimated below this are not confirmed: five standard errors under the threshold, which loses fewer pairs than the bands do.
LEAST_ESTIMATE = 0.75 - 5 * (0.75 * 0.25 / REGISTERS) ** 0.5


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, minima = [], [], []
        for hashes in shingle_sets(batch["text"]):
            sizes.append(len(hashes))
            digests.append(blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
            if len(hashes):
                minima.append(sketch([hashes])[0])
        keys = iter(band_keys(np.array(minima, np.uint16).reshape(-1, REGISTERS)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array([next(keys) if n else None for n in sizes], pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(shingle_sets(batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [batch["set_id"], pa.array([len(x) for x in found], pa.int64()),
             pa.array([x.tobytes() for x in sketch(found)], pa.binary()),
             pa.array([x.tobytes() for x in found], pa.binary())],
            ["set_id", "size", "registers", "shingles"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = (_matrix(batch["registers_a"]) == _matrix(batch["registers_b"])).sum(1)
        close = estimate(matches, batch["size_a"].to_numpy(), batch["size_b"].to_numpy()) >= LEAST_ESTIMATE
        yield batch.select(["a", "b"]).filter(pa.array(close))


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold, counted exactly."""
    if 100 * min(len(x), len(y)) < SIMILARITY_PERCENT * max(len(x), len(y)):
        return False
    if len(x) > len(y):
        x, y = y, x
    shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = [_similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                for x, y in zip(batch["shingles_a"], batch["shingles_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def _links_in_block(rows: list[dict]) -> Iterator[tuple[int, int]]:
    """Links between members of different components; a pair is left to the first bucket it shares."""
    registers = np.frombuffer(b"".join(r["registers"] for r in rows), np.uint16).reshape(-1, REGISTERS)
    sizes = np.array([r["size"] for r in rows])
    components = np.array([r["component"] for r in rows])
    blocks = np.array([r["block"] for r in rows])
    band, across = rows[0]["band"], rows[0]["low"] != rows[0]["high"]
    shingles = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    for i in range(len(rows) - 1):
        equal = registers[i + 1:] == registers[i]
        shared = equal.reshape(-1, BANDS, BAND_WIDTH).all(2)
        worth = (components[i + 1:] != components[i]) & (shared.argmax(1) == band)
        if across:
            worth &= blocks[i + 1:] != blocks[i]
        near = np.flatnonzero(worth)
        if len(near):
            near = near[estimate(equal[near].sum(1), sizes[i + 1 + near], sizes[i]) >= LEAST_ESTIMATE]
        for j in (near + i + 1).tolist():
            if _similar(shingles[i], shingles[j]):
                yield rows[i]["set_id"], rows[j]["set_id"]


def _links_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in block_groups(batches):
        if links := list(_links_in_block(rows)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])


def _pairs_with(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """Each pair with the named columns of both its sets."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]), end)
    return pairs


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, text_hash, n_shingles, component_id, kept.

    ``documents`` has doc_id (long) and text; other columns are ignored.
    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; component_id is the smallest doc_id that links
    lead to, and the document with that id is kept.  A text shorter than five
    words counts as one shingle; an empty, blank or null text is linked with
    nothing.  A row without doc_id is linked with nothing: its component_id is
    null and it is kept.

    Every row gets a result.  Rows that repeat a doc_id are told apart by their
    texts, which text_hash (Spark's xxhash64) names: each belongs to the group of
    its own text, and if several in a group have its smallest doc_id, the one with
    the smallest text_hash is kept.  Rows equal in both count as one document.
    """
    work = Workspace(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    prints = work.store("fingerprints", texts.mapInArrow(
        _fingerprints, "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>"))

    named = prints.where("digest is not null and doc_id is not null").withColumn("row", F.struct("doc_id", "text_hash"))
    classes = work.store("classes", (
        named.groupBy("digest").agg(F.min("row").alias("first")).withColumn("set_id", F.monotonically_increasing_id())))
    members = work.store("members", (
        named.join(classes, "digest").where("row = first")
        .select("set_id", F.posexplode("bands").alias("band", "key"))))
    buckets = members.groupBy("key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader <> last")
    grouped = work.store("grouped", members.join(buckets.select("key", "leader"), "key"))

    involved = work.store("involved", (
        classes.join(grouped.select("set_id").distinct(), "set_id").select("first.doc_id", "first.text_hash", "set_id")))
    sets = work.store("sets", texts.join(small(involved), ["doc_id", "text_hash"]).select("set_id", "text").mapInArrow(
        _sets, "set_id long, size long, registers binary, shingles binary"))

    pairs = grouped.where("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
    plausible = _pairs_with(pairs, sets, ["size", "registers"]).mapInArrow(_plausible, "a long, b long")
    links = _pairs_with(plausible, sets, ["shingles"]).mapInArrow(_confirmed, "a long, b long")
    groups = work.store("groups", connected_components(work, links))

    others = work.store("others", grouped.where("set_id <> leader").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "band", "set_id", F.coalesce("component", "set_id").alias("component")))
    open_buckets = others.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first <> last")
    blocks = pair_blocks(others.join(open_buckets.select("key"), "key", "left_semi"), "set_id", sets)
    more = work.store("more-links", blocks.mapInArrow(_links_in_buckets, "a long, b long"))
    if not more.isEmpty():
        groups = connected_components(work, groups.toDF("a", "b").union(more), "all-components")

    groups = groups.withColumnRenamed("node", "set_id")
    keepers = work.store("keepers", classes.join(groups, "set_id").groupBy("component").agg(F.min("first").alias("keeper")))
    return (
        prints.join(classes, "digest", "left").join(groups.join(small(keepers), "component").drop("component"), "set_id", "left")
        .withColumn("row", F.struct("doc_id", "text_hash"))
        .withColumn("keeper", F.when(F.col("doc_id").isNotNull(), F.coalesce("keeper", "first", "row")))
        .select("doc_id", "text_hash", "n_shingles", F.col("keeper.doc_id").alias("component_id"),
                F.coalesce(F.col("row") == F.col("keeper"), F.lit(True)).alias("kept")))
