"""Toxicity learned from document labels. All texts, insults included, are made up for the tests."""

import random

from pyspark.sql import functions as F

from etoile.llm.shingles import SLICE_BYTES
from etoile.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ["blockhead", "nincompoop", "dimwit"]
SCHEMA = "doc_id long, text string, sentences int, score string"


def sentence(rng, insult=None):
    said = [rng.choice(["river", "stone", "apple", "window", "paper", "garden", "music", "été"]) for _ in range(9)]
    if insult:
        said[4] = insult
    return " ".join(said).capitalize() + "."


def corpus(n, seed=3):
    rng = random.Random(seed)
    for i in range(n):
        lines = [sentence(rng) for _ in range(rng.randint(3, 30))]
        toxic = i % 4 == 0
        if toxic:
            lines[rng.randrange(len(lines))] = sentence(rng, rng.choice(INSULTS) + rng.choice(["", "s", "ish"]))
        yield i, " ".join(lines), toxic


def fitted(spark, rows, usable=lambda c: F.lit(True)):
    docs = spark.createDataFrame([(i, t, 0, "") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    return docs, train_toxicity_model(docs, labels, usable)


def test_finds_held_out_documents_and_their_sentences(spark):
    rows = list(corpus(600))
    docs, model = fitted(spark, rows, lambda c: F.col(c) < 450)
    found = {r["doc_id"]: r for r in score_toxicity(spark, docs, model).collect()}
    held_out = rows[450:]
    assert sum((found[i]["score"] >= 0.5) == y for i, _, y in held_out) >= 0.97 * len(held_out)
    located = [(text[s["start"]:s["end"]], text) for i, text, y in held_out if y for s in found[i]["sentences"]]
    assert len(located) >= 35
    assert sum(any(word in part for word in INSULTS) for part, _ in located) >= 0.95 * len(located)


def test_odd_rows(spark):
    rows = list(corpus(400))
    _, model = fitted(spark, rows)
    rng = random.Random(5)
    clean = " ".join(sentence(rng) for _ in range(SLICE_BYTES // 50))
    insult = sentence(rng, "blockhead")
    odd = [(1, None), (2, ""), (3, "12 ... !?"), (None, insult), (4, insult), (4, insult), (5, clean), (6, f"{clean} {insult} {clean}"), (7, "é" * SLICE_BYTES)]
    found = score_toxicity(spark, spark.createDataFrame([(i, t, 0, "") for i, t in odd], SCHEMA), model).collect()
    assert [r["doc_id"] for r in found] == [i for i, _ in odd]
    assert [r["score"] for r in found[:3]] == [0, 0, 0]
    assert all(r["score"] > 0.5 and len(r["sentences"]) == 1 for r in found[3:6])
    assert len({r["score"] for r in found[3:6]}) == 1
    # In a text longer than a slice the sentence is still found, at its place.
    at = [(s["start"], s["end"]) for s in found[7]["sentences"]]
    assert (len(clean) + 1, len(clean) + len(insult)) in at and len(at) <= 3


def test_no_rows_and_no_labels(spark):
    docs, model = fitted(spark, list(corpus(20)), lambda c: F.lit(False))
    assert model is None
    assert {(r["score"], len(r["sentences"])) for r in score_toxicity(spark, docs, None).collect()} == {(0.0, 0)}
    _, model = fitted(spark, list(corpus(40)))
    assert score_toxicity(spark, docs.limit(0), model).count() == 0
