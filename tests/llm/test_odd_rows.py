"""Odd input of the corpus jobs. All keys, tokens and calls are made up for the tests."""

import base64
import json
import os
import random
import string

from pyspark.sql import functions as F

from etoile.llm.embedding_duplicates import near_duplicate_embeddings
from etoile.llm.line_boilerplate import remove_boilerplate
from etoile.llm.secrets import find_secrets
from etoile.llm.segmentation import encode_sampled
from etoile.llm.tool_calls import link_tool_calls


def random_text(rng, n, letters=string.ascii_letters + string.digits):
    return "".join(rng.choice(letters) for _ in range(n))


def test_key_blocks_and_web_tokens_are_found_whole():
    rng = random.Random(1)
    body = "\n".join(random_text(rng, 64) for _ in range(20)) + f"\n{random_text(rng, 11)}="
    block = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----\n"
    assert [block[a:b] for a, b, _ in find_secrets(block)] == [body]
    head, claims = (base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256", "typ": "JWT"}, {"sub": "1234567890", "iat": 1516239022}))
    token = f"{head}.{claims}.{random_text(rng, 43)}"
    request = f'curl -H "Authorization: Bearer {token}" https://api.example.com/'
    assert [(request[a:b], k) for a, b, k in find_secrets(request)] == [(token, "novel")]
    one_case = 'private_key = "qzkvwxtrbnmplsdfghjkcvbw"'
    assert [one_case[a:b] for a, b, _ in find_secrets(one_case)] == ["qzkvwxtrbnmplsdfghjkcvbw"]


def test_ordinary_text_beside_sensitive_words_is_no_secret():
    for text in ("key: internationalization", "the key = geschwindigkeitsbegrenzung", "session = DefaultConnectionProvider()",
                 "private static final ServiceController requestHandlerFactory", "token -> keyboard_interrupt_handler"):
        assert find_secrets(text) == [], text


def test_boilerplate_goes_from_rows_without_or_with_repeated_ids(spark):
    rows = [(None if i == 0 else 7, f"own {i}\nshared notice", f"s{i}", 1) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int")
    assert sorted(r["text"] for r in remove_boilerplate(spark, docs, "source").collect()) == [f"own {i}" for i in range(6)]
    assert remove_boilerplate(spark, docs.limit(0), "source").count() == 0


def test_repeated_vectors_count_once_each(spark):
    rng = random.Random(2)
    one, other = ([rng.gauss(0, 1) for _ in range(32)] for _ in range(2))
    near = [x + 0.01 for x in one]
    rows = [(1, one), (1, one), (2, one), (3, near), (4, other)]
    found = near_duplicate_embeddings(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [(1, 3, 1), (1, 3, 1), (2, 3, 1), (3, 3, 1), (4, 0, 4)]


def test_no_arguments_end_the_job(spark):
    deep = "[" * 20_000 + "]" * 20_000
    arguments = ['{"x": "\\ud83d"}', deep, '{"x": NaN}', '{"x": null}', '{"x": 1}', None, '{"x": ' + "1" * 5000 + "}"]
    calls = spark.createDataFrame([(1, f"c{i}", i, "t", a) for i, a in enumerate(arguments)], "conv_id long, call_id string, turn long, tool string, arguments string")
    results = spark.createDataFrame([(1, f"c{i}", "ok") for i in range(7)], "conv_id long, call_id string, content string")
    schema = {"type": "object", "properties": {"x": {"type": ["string", "null"]}}}
    found = {r["turn"]: r for r in link_tool_calls(spark, calls, results, {"t": schema}).collect()}
    assert [found[i]["errors"] for i in range(6)] == [["$: not JSON"], ["$: not JSON"], ["$: not JSON"], [], ["$.x: not string or null"], ["$: not JSON"]]
    assert all(json.loads(r["json"]) is not None for i, r in found.items() if i < 6)


def test_any_integer_is_a_key_of_segmentations(spark):
    texts = spark.createDataFrame([(-1, "a word"), (None, "a word"), (5, None)], "k long, text string")
    found = encode_sampled(texts, ["k"], os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r["k"] for r in found.collect()} == {-1, None, 5}


def test_pipeline_stages_keep_columns_of_any_name(spark, scratch):
    from corpus_pipeline import drop_exact_copies, drop_near_copies

    text = "one two three four five six seven eight"
    rows = [(1, text, "a", "b"), (2, text, "c", "d"), (3, "other", "e", "f")]
    spark.createDataFrame(rows, "doc_id long, text string, place string, text_hash string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    for stage in (drop_exact_copies, drop_near_copies):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == [rows[0], rows[2]]
        assert stage(spark, docs.where(F.lit(False)), "").count() == 0
