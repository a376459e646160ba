"""Exact and near-duplicate documents and embeddings against brute force, with odd rows."""

from __future__ import annotations

import random
import re
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from etoile.llm.embedding_duplicates import near_duplicate_embeddings
from etoile.llm.exact_duplicates import exact_duplicates
from etoile.llm.hyperminhash import BAND_WIDTH, BANDS, REGISTERS
from etoile.llm.near_duplicates import LEAST_ESTIMATE, near_duplicates

DOCUMENTS = "doc_id long, text string, digest string, kept string"  # the last two clash with names the jobs use


def _components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a < b and root[a] != root[b] and linked(a, b):
                    low = min(root[a], root[b])
                    root[a], root[b], changed = low, low, True
    return root


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families of edited copies, short texts, repeats, blanks and one very long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    found = [None, "", " \t\n", "one two", "ONE  two", "one two three", "a b c d e", "a b c d e a b c d e"]
    for _ in range(8):
        base = [rng.choice(words) for _ in range(rng.choice([9, 40, 150]))]
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            found.append(" ".join(copy))
    found.append(" ".join(rng.choice(words) for _ in range(30_000)))
    return dict(enumerate(found, 1))


def test_near_duplicates_equal_an_exact_join(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    expected = _components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    got = near_duplicates(spark, spark.createDataFrame([*rows, rows[5], (None, "one two three", "", "")], DOCUMENTS)).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), expected[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_estimates_lose_no_more_pairs_than_bands():
    missed = sum(comb(REGISTERS, n) * 0.75 ** n * 0.25 ** (REGISTERS - n) for n in range(REGISTERS) if n / REGISTERS < LEAST_ESTIMATE)
    assert missed <= (1 - 0.75 ** BAND_WIDTH) ** BANDS


def test_near_duplicates_with_repeated_ids_are_told_apart_by_text(spark):
    from corpus_pipeline import drop_near_copies

    # Made-up texts: a, b and c have nothing in common; a capital or one more word makes a near copy.
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (2, f"{b} more"), (2, c), (3, f"{a} more"), (4, c.upper()), (4, None), (5, a[:50]), (5, a[:50].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(spark, docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (4, 2), (4, 4), (5, 5), (5, 5)]
    kept = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 5 and {(1, a), (1, b), (2, c), (4, None)} < set(kept)


@pytest.mark.parametrize("digest", [None, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2))])
def test_exact_duplicates_equal_grouping_by_text(spark, texts, scratch, digest):
    # The second digest has one byte, so that many different texts share one.
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[5], (None, "one two three", "", "")], DOCUMENTS).write.parquet(f"{scratch}/docs")
    got = exact_duplicates(spark, spark.read.parquet(f"{scratch}/docs"), *([digest] if digest else [])).collect()
    groups: dict[str, list] = {}
    for i, text, *_ in [*rows, rows[5], (None, "one two three")]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = sorted((i or 0, min(x for x in ids if x), len(ids)) for ids in groups.values() for i in ids)
    assert sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"]) for r in got) == expected
    assert sum(r["kept"] for r in got) == len(groups)


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 24))
    near = np.concatenate([b + rng.normal(size=(9, 24)) * s for b, s in zip(base, np.linspace(0.02, 0.4, 12))])
    vectors = {i: v.tolist() for i, v in enumerate(np.concatenate([near, near[:5], near[:5] * 3]), 1)}
    odd = {900: None, 901: [], 902: [0.0] * 24, 903: [float("nan")] * 24, 904: [None] * 24, 905: near[0].tolist()[:8]}
    rows = [(i, v, 1) for i, v in {**vectors, **odd}.items()]
    got = {r["vec_id"]: r for r in near_duplicate_embeddings(spark, spark.createDataFrame(
        [*rows, (None, vectors[1], 1)], "vec_id long, embedding array<double>, key int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    expected = _components(vectors, lambda a, b: unit[a] @ unit[b] >= 0.95)
    for i in vectors:
        assert got[i]["n_links"] == sum(j != i and unit[i] @ unit[j] >= 0.95 for j in vectors)
        assert got[i]["component_id"] == expected[i] and got[i]["kept"] == (expected[i] == i)
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in odd)
    assert got[None]["component_id"] is None and got[None]["kept"]


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/none")
    none = spark.read.parquet(f"{scratch}/none")
    assert near_duplicates(spark, none).count() == exact_duplicates(spark, none).count() == 0
    assert near_duplicate_embeddings(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
