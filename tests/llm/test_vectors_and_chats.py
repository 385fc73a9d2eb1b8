"""Embedding groups against brute force, and tool-call linking. Vectors and chats are made up for the tests."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm.chat import CALLS, format_chats, valid_arguments
from rxledger.llm.lattice import embedding_groups, nearest_e8, shortest_vectors


def test_lattice_decoding_finds_the_nearest_point():
    x = np.random.default_rng(0).normal(size=(200, 8))
    near = nearest_e8(x)
    moved = near[:, None, :] + shortest_vectors()
    assert len(shortest_vectors()) == 240
    assert (((x - near) ** 2).sum(1)[:, None] <= ((x[:, None, :] - moved) ** 2).sum(2) + 1e-9).all()


def test_embedding_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(30, 32))
    vectors = [(c + rng.normal(size=32) * 0.08).tolist() for c in centre for _ in range(4)]
    rows = [(i, v, i % 2 if i < 60 else 0) for i, v in enumerate(vectors)]
    rows += [(200 + i, vectors[0], 0) for i in range(5)]
    rows += [(300, None, 0), (301, [0.0] * 32, 0), (302, vectors[0], None), (303, [None, *vectors[0][1:]], 0),
             (304, [float("nan"), *vectors[0][1:]], 0), (305, vectors[0][:5], 0), (306, [], 0)]
    got = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    usable = [(i, np.array(v, np.float32).astype(float), y) for i, v, y in rows if i < 300]
    links = {i: [j for j, w, z in usable if j != i and y == z and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
             for i, v, y in usable}
    found = sum(got[i].n_links for i in links)
    assert 0.9 * sum(map(len, links.values())) <= found <= sum(map(len, links.values()))
    assert all(got[i].n_links <= len(links[i]) for i in links)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(300, 307))
    assert all(got[200 + i].component_id == 0 for i in range(5))


def test_tool_results_follow_their_calls(spark):
    tools = {"add": {"properties": {"a": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}}
    calls = [("2", "add", '{"a": 1}', ["1"]), ("1", "add", '{ "a":2 }', None), ("3", "add", '{"b": 1}', [])]
    rows = [(1, 0, "user", "hi", None, None, "x"), (1, 1, "assistant", None, calls, None, "x"), (1, 9, "tool", "two", None, "2", "x"),
            (1, 5, "tool", "one", None, "1", "x"), (1, 6, "tool", "?", None, "7", "x"), (None, None, None, None, None, None, None)]
    d = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {CALLS}, tool_call_id string, json string")
    got = sorted((r for r in format_chats(d, tools).collect() if r.conv_id), key=lambda r: (r.turn, r.step))
    assert [(r.turn, r.step, r.problem) for r in got] == [
        (0, 0, None), (1, 0, "invalid arguments"), (1, 1, None), (1, 2, "no result"), (1, 3, None), (6, -1, "no such call")]
    message = json.loads(got[1].json)
    assert [c["id"] for c in message["tool_calls"]] == ["1", "3", "2"]
    assert got[0].json == '{"content":"hi","role":"user"}'
    assert format_chats(d.limit(0), tools).count() == 0


def test_arguments_are_checked_in_depth(spark):
    # Calls made up for the test.
    schema = {"type": "object", "required": ["unit"], "additionalProperties": False, "properties": {
        "unit": {"enum": ["mg", "ml", 5]}, "count": {"type": "integer", "minimum": 1, "maximum": 9},
        "tags": {"type": "array", "maxItems": 2, "items": {"type": "string", "minLength": 2}},
        "place": {"type": "object", "required": ["city"], "properties": {"city": {"type": ["string", "null"]}}}}}
    good = ['{"unit":"mg"}', '{"unit":5,"count":9}', '{"unit":"ml","tags":["ab","cd"],"place":{"city":null,"x":1}}', '{"unit":"mg","tags":[]}']
    bad = ['{"unit":"kg"}', '{"unit":"mg","count":0}', '{"unit":"mg","count":null}', '{"unit":"mg","tags":["ab",1]}', '{"unit":"mg","tags":["a"]}',
           '{"unit":"mg","tags":["ab","ab","ab"]}', '{"unit":"mg","place":{}}', '{"unit":"mg","place":{"city":3}}', '{"unit":"mg","x":1}', "[]", "{", None]
    calls = spark.createDataFrame([(a,) for a in good + bad], "arguments string")
    got = calls.select("arguments", valid_arguments(F.lit("t"), F.col("arguments"), {"t": schema}).alias("valid")).collect()
    assert {r.arguments for r in got if r.valid} == set(good)
    with pytest.raises(ValueError):
        valid_arguments(F.lit("t"), F.col("arguments"), {"t": {"$ref": "#/x"}})


def test_malformed_arguments_stay_in_the_message(spark):
    # Calls made up for the test; the first one's arguments are cut off.
    given = ['{"query": "a \\"b', '{"query":1}', None, ""]
    calls = [(f"c{n}", "search", a, None) for n, a in enumerate(given)]
    rows = spark.createDataFrame([(1, 1, "assistant", "x", calls, None)],
                                 f"conv_id long, turn long, role string, text string, tool_calls {CALLS}, tool_call_id string")
    said = format_chats(rows, {}).filter("step = 0").first()
    shown = [c.get("arguments") for c in json.loads(said.json)["tool_calls"]]
    assert shown == ['{"query": "a \\"b', {"query": 1}, None, ""] and said.problem == "invalid arguments"


def test_every_row_has_its_own_place(spark):
    # Chat made up for the test: repeated results, some logged in the turn of a message, and results without a call.
    calls = [("a", "add", "{}", None), ("b", "add", "{}", None)]
    said = [(1, 1, "assistant", "x", calls, None), (1, 3, "user", "y", None, None)]
    results = [(1, t, "tool", text, None, c) for t, text, c in [
        (3, "late", "a"), (2, "early", "a"), (3, "late", "a"), (3, "?", "z"), (3, "?", "z"), (3, "one", "b"), (4, "?", "y")]]
    rows = spark.createDataFrame(said + results, f"conv_id long, turn long, role string, text string, tool_calls {CALLS}, tool_call_id string")
    got = sorted(format_chats(rows, {"add": {}}).collect(), key=lambda r: (r.turn, r.step))
    assert [(r.turn, r.step, json.loads(r.json)["content"], r.problem) for r in got] == [
        (1, 0, "x", None), (1, 1, "early", None), (1, 2, "one", None),
        (3, -4, "late", "repeated result"), (3, -3, "late", "repeated result"), (3, -2, "?", "no such call"), (3, -1, "?", "no such call"),
        (3, 0, "y", None), (4, -1, "?", "no such call")]
