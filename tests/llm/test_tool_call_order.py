"""The order of tool calls that use each other's results, on made-up calls, against longest paths."""

import json
import random

import pytest

from etoile.llm import tool_calls
from etoile.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, turn long, tool string, arguments string"


def steps(spark, needs, turn=lambda call: call):
    """The steps found for calls (numbers) that need others."""
    rows = [(1, str(c), turn(c), "t", json.dumps([{"$result": str(n)} for n in on])) for c, on in needs.items()]
    answers = spark.createDataFrame([], "conv_id long, call_id string, content string")
    return {int(r["call_id"]): r["step"] for r in link_tool_calls(spark, spark.createDataFrame(rows, CALLS), answers, {"t": {}}).collect()}


@pytest.mark.parametrize("turns, block", [(10_000, 100_000), (20, 100_000), (20, 7)])
def test_steps_are_longest_paths(spark, monkeypatch, turns, block):
    monkeypatch.setattr(tool_calls, "TURNS", turns)
    monkeypatch.setattr(tool_calls, "BLOCK", block)
    rng = random.Random(1)
    needs = {c: rng.sample(range(max(0, c - 15), c), min(c, rng.randint(0, 2))) for c in range(60)}
    needs |= {60: [61], 61: [60], 62: [61, 3], 63: [99], 64: [64]}  # circles, and a call that is not there
    expected = {}
    for c in range(60):
        expected[c] = max((expected[n] + 1 for n in needs[c]), default=0)
    assert steps(spark, needs) == expected | dict.fromkeys(range(60, 65))


def test_a_long_chain_takes_two_rounds(spark, monkeypatch):
    rounds = []
    store = tool_calls.Workspace.store
    monkeypatch.setattr(tool_calls.Workspace, "store", lambda work, name, table: rounds.append(name) or store(work, name, table))
    assert steps(spark, {c: [c - 1] if c else [] for c in range(1000)}, turn=lambda call: None) == {c: c for c in range(1000)}
    assert sum(name.startswith("waiting") for name in rounds) == 2
