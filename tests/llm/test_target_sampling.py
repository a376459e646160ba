"""Drawing documents like a target, against a plain computation over whole texts."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from etoile.llm.target_sampling import _crossing_runs, _runs, draw_like_target, words

SCHEMA = "doc_id long, text string, score int, before string"


def runs(text, longest):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)], len(found)


def plain_draw(documents, target, percent, seed, longest, buckets):
    def counted(texts):
        return Counter(crc32(r.encode()) % buckets for text in texts for r in runs(text, longest)[0])

    corpus, wanted = counted(t for _, t in documents), counted(target)
    s, t = corpus.total(), wanted.total()
    rows = []
    for doc_id, text in documents:
        found, n_words = runs(text, longest)
        buckets_of = [crc32(r.encode()) % buckets for r in found]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in buckets_of]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_as_a_plain_computation_does(spark, longest):
    line = "the cat sat on the mat and looked at 12 birds"
    texts = [f"{line}\n{line} n{i % 7}\nÉté É{i} été\n\n!?\nend {'x' * (i % 3)}" for i in range(60)]
    documents = [*enumerate(texts), (60, None), (61, ""), (62, "one\ntwo\nthree"), (63, "word " * 50_000)]
    target = ["Birds looked at the cat", "n3 n3 n3", None, ""]
    found = draw_like_target(spark, spark.createDataFrame([(i, t, 1, "x") for i, t in documents], SCHEMA),
                             spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, buckets=500)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_draw(documents, target, 30, 2024, longest, 500)


def test_runs_within_and_across_lines_make_up_the_text():
    for text in ("a b\nc d e\n\nf\ng h", "\n\na", "a\nb", "", "a b c", "A\n" * 9):
        for longest in (1, 2, 3, 4):
            parts = [r for line in text.split("\n") for r in _runs(words(line), longest)]
            assert Counter([*parts, *_crossing_runs(text, longest)]) == Counter(_runs(words(text), longest))


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "word " * 25
    rows = [(1, text, 0, ""), (1, text, 0, ""), (None, text, 0, ""), (None, None, 0, "")]
    target = spark.createDataFrame([("word",)], "text string")
    found = draw_like_target(spark, spark.createDataFrame(rows, SCHEMA), target, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert sum(r["rank"] is None for r in found) == 1
    empty = spark.createDataFrame([], SCHEMA)
    assert draw_like_target(spark, empty, target).count() == 0
    assert draw_like_target(spark, spark.createDataFrame(rows, SCHEMA), target.limit(0)).count() == 4
