"""Tool calls of conversations: linked to their results, ordered, validated and written as canonical JSON.

A call's arguments may use the result of another call of its conversation, named as
``{"$result": "<call_id>"}`` anywhere in them.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.workspace import Workspace

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}
_REFERENCE = "$result"
#: Turns of a conversation whose calls one task puts in order, and the most needs it holds at a time.
TURNS, BLOCK = 10_000, 100_000


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, the same for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def violations(value: object, schema: dict, at: str = "$") -> Iterator[str]:
    """Where ``value`` breaks a JSON schema (type, enum, bounds, required, properties, items, additionalProperties).

    A reference to another call's result is accepted for any type.
    """
    if isinstance(value, dict) and set(value) == {_REFERENCE}:
        return
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number")) for kind in kinds):
        yield f"{at}: not {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not among the allowed values"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        yield f"{at}: out of bounds"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value)
        for name, part in value.items():
            if name in known:
                yield from violations(part, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, part in enumerate(value):
            yield from violations(part, schema["items"], f"{at}[{i}]")


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def references(value: object) -> Iterator[str]:
    """The call ids whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {_REFERENCE}:
            yield str(value[_REFERENCE])
        else:
            for part in value.values():
                yield from references(part)
    elif isinstance(value, list):
        for part in value:
            yield from references(part)


def _read(batches: Iterator[pa.RecordBatch], schemas: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    """Parse and validate arguments; adds canonical arguments, errors and the calls they depend on."""
    for batch in batches:
        columns: tuple[list, list, list] = ([], [], [])
        for tool, text in zip(batch["tool"].to_pylist(), batch["arguments"].to_pylist()):
            try:
                value = json.loads(text or "", parse_constant=_no_json)
                errors = list(violations(value, schemas[tool])) if tool in schemas else ["$: unknown tool"]
                found = (canonical(value), errors, sorted(set(references(value))))
                found[0].encode()  # half a surrogate pair parses, but no text can hold it
            except (ValueError, RecursionError):
                found = (None, ["$: not JSON"], [])
            for column, part in zip(columns, found):
                column.append(part)
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("conv_id", "call_id", "turn", "tool")), pa.array(columns[0], pa.string()),
             *(pa.array(c, pa.list_(pa.string())) for c in columns[1:])],
            ["conv_id", "call_id", "turn", "tool", "arguments", "errors", "needs"])


def _place(needs: dict[str, dict[str, int | None]]) -> dict[str, int]:
    """The steps of calls, given the calls that each needs and the steps of those placed before.

    Calls that need one which is neither placed nor placeable here are left out.
    """
    users, missing, earliest, steps = defaultdict(list), {}, {}, {}
    for call, needed in needs.items():
        unknown = [other for other, step in needed.items() if step is None]
        missing[call] = len(unknown)
        earliest[call] = 1 + max((step for step in needed.values() if step is not None), default=-1)
        for other in unknown:
            users[other].append(call)
    ready = [call for call, count in missing.items() if not count]
    while ready:
        call = ready.pop()
        steps[call] = earliest[call]
        for user in users[call]:
            earliest[user] = max(earliest[user], steps[call] + 1)
            missing[user] -= 1
            if not missing[user]:
                ready.append(user)
    return steps


def _place_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place the calls of one block after the other; rows come sorted by block."""
    def placed() -> pa.RecordBatch:
        steps = _place(needs)
        return pa.RecordBatch.from_arrays(
            [pa.array([block[0]] * len(steps), pa.int64()), pa.array(steps.keys(), pa.string()), pa.array(steps.values(), pa.int32())],
            ["conv_id", "call_id", "step"])

    block, needs = None, {}
    for batch in batches:
        for conv_id, part, call_id, needed, step in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "call_id", "needed", "step"))):
            if block != (conv_id, part):
                if needs:
                    yield placed()
                block, needs = (conv_id, part), {}
            needs.setdefault(call_id, {})[needed] = step
    if needs:
        yield placed()


def _steps(work: Workspace, calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of calls in topological order: a call's step is one more than the last of those it needs.

    The calls of TURNS neighbouring turns are placed together in one task, however long their
    chain; if they have more than BLOCK needs, they are shared among several tasks.  Each round
    passes the steps found on to the other tasks of the conversation.  Calls that need each other, or a call that is not there, get no step.
    """
    key = ["conv_id", "call_id"]
    needs = work.store("needs", calls.select(*key, "turn", F.explode("needs").alias("needed")).groupBy(*key, "needed").agg(F.min("turn").alias("turn")))
    placed = work.store("step-0", calls.join(needs, key, "left_anti").select(*key, F.lit(0).alias("step")).distinct())
    calls_at = needs.groupBy(*key).agg(F.floor(F.coalesce(F.min("turn"), F.lit(0)) / TURNS).alias("turns"), F.count("*").alias("n"))
    shares = calls_at.groupBy("conv_id", "turns").agg(F.ceil(F.sum("n") / BLOCK).alias("shares"))
    parts = calls_at.join(shares, ["conv_id", "turns"]).select(*key, F.xxhash64("turns", F.pmod(F.xxhash64("call_id"), "shares")).alias("part"))
    waiting = needs.drop("turn").join(parts, key).withColumn("step", F.lit(None).cast("int"))
    steps = placed
    for turn in count(1):
        met = placed.select("conv_id", F.col("call_id").alias("needed"), F.col("step").alias("found"))
        waiting = work.store(f"waiting-{turn}", waiting.join(placed.select(key), key, "left_anti").join(met, ["conv_id", "needed"], "left")
                             .select(*key, "needed", "part", F.coalesce("step", "found").alias("step")))
        placed = work.store(f"step-{turn}", waiting.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part")
                            .mapInArrow(_place_blocks, "conv_id long, call_id string, step int"))
        if placed.isEmpty():
            return steps
        steps = steps.union(placed)


def _quoted(name: str) -> Column:
    """A text column as a JSON string, or null."""
    return F.coalesce(F.expr(f"substring(to_json(array({name})), 2, length(to_json(array({name}))) - 2)"), F.lit("null"))


def link_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call, with its result, place, faults and canonical JSON.

    ``calls`` has conv_id, call_id, turn, tool and arguments (JSON text); ``results`` has
    conv_id, call_id and content; ``schemas`` maps each tool to the JSON schema of its
    arguments.  Returns conv_id, step, turn, call_id, tool, errors and json.  Calls of one
    conversation run in the order of step, turn and call_id.

    ``errors`` lists broken schema rules, ``no result``, ``repeated call`` for a call_id
    that its conversation uses again, and ``no order`` for calls that need each other or
    an absent call, whose step is null.  Of several results of a call the smallest text
    counts.  Arguments that are no JSON, hold half a surrogate pair or are nested too deep to
    be read are ``$: not JSON`` and null in ``json``.  Results without a call, and those without an id, are left out; a call
    without an id has no result.
    """
    work = Workspace(spark, "tool-calls")
    read = work.store("calls", calls.select(
        F.col("conv_id").cast("long"), F.col("call_id").cast("string"), F.col("turn").cast("long"), "tool", "arguments").mapInArrow(
        partial(_read, schemas=schemas),
        "conv_id long, call_id string, turn long, tool string, arguments string, errors array<string>, needs array<string>"))
    key = ["conv_id", "call_id"]
    answers = results.groupBy(F.col("conv_id").cast("long").alias("conv_id"), F.col("call_id").cast("string").alias("call_id")).agg(
        F.min("content").alias("result"), F.lit(True).alias("answered"))
    repeated = read.groupBy(*key).count().where("count > 1 and call_id is not null").select(*key, F.lit(True).alias("repeated"))

    def fault(found: str, text: str) -> Column:
        return F.when(F.expr(found), F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))

    return (
        read.join(answers, key, "left").join(repeated, key, "left").join(_steps(work, read), key, "left")
        .withColumn("step", F.when(F.col("call_id").isNull() & (F.size("needs") == 0), 0).otherwise(F.col("step")))
        .withColumn("errors", F.concat("errors", fault("answered is null", "no result"), fault("repeated", "repeated call"),
                                       fault("step is null", "no order")))
        .withColumn("json", F.concat(
            F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")),
            *[part for name in ("call_id", "result", "tool") for part in (
                F.lit(f',"{name}":'), _quoted(name))],
            F.lit("}")))
        .select("conv_id", "step", "turn", "call_id", "tool", "errors", "json"))
