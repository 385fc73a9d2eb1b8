"""Linking report calls to their results. The chats are made up for the tests."""

from __future__ import annotations

import random

from rxledger.operators.chats import tool_call_linking

MESSAGES = ("message_id long, chat_id long, role string, content string, "
            "tool_calls array<struct<call_id: string, name: string, arguments: string>>, tool_call_id string, result string")


def linked(spark, rows):
    got = tool_call_linking(spark.createDataFrame([(*r, "other") for r in rows], MESSAGES)).collect()
    places = {(r.message_id, r.position): tuple(r) for r in got}
    assert len(places) == len(got)
    return places


def test_every_kind_of_call_and_result(spark):
    rows = [
        (1, 1, "assistant", None, [("a", "gst", "{}"), None, ("a", "top", "{cut"), (None, "x", None)], None),
        (2, 1, "tool", None, None, "a"), (3, 1, "tool", "second", None, "a"),
        (4, 1, "tool", "own message", [("b", "late", "")], "b"), (5, 1, "tool", "no id", None, None),
        (6, 2, "tool", "other chat", None, "a"), (7, 1, "assistant", "again", [("a", "gst", "{}")], None),
        (8, 1, "tool", "for the new one", None, "a"), (9, 1, "tool", "wrong case", None, "A"), (10, 1, "user", "not a result", [], "a"),
    ]
    assert linked(spark, rows) == {
        (1, 1): (1, 1, 1, "gst", "{}", 0, None, None), (1, 3): (1, 1, 3, "top", "{cut", 2, 2, None), (1, 4): (1, 1, 4, "x", None, 0, None, None),
        (4, 1): (1, 4, 1, "late", "", 0, None, None), (4, 0): (1, 4, 0, None, None, 1, 4, "own message"),
        (5, 0): (1, 5, 0, None, None, 1, 5, "no id"), (6, 0): (2, 6, 0, None, None, 1, 6, "other chat"),
        (7, 1): (1, 7, 1, "gst", "{}", 1, 8, "for the new one"), (9, 0): (1, 9, 0, None, None, 1, 9, "wrong case"),
    }
    assert linked(spark, []) == {}


def test_one_long_chat_matches_a_plain_walk(spark):
    rng = random.Random(3)
    rows, latest, want = [], {}, {}
    for n in range(3000):
        label = rng.choice(["a", "b", "c", "rare"][:3 + (n % 500 == 0)])
        if rng.random() < 0.3:
            rows.append((n, 7, "assistant", None, [(label, "gst", str(n))], None))
            latest[label], want[n, 1] = (n, 1), []
        else:
            rows.append((n, 7, "tool", f"r{n}", None, label))
            want.setdefault(latest.get(label, (n, 0)), []).append(n)
    rng.shuffle(rows)
    got = linked(spark, rows)
    assert {k: (r[5], r[6]) for k, r in got.items()} == {k: (len(v), v[0] if v else None) for k, v in want.items()}
    assert sum(r[5] for r in got.values()) == sum(r[2] == "tool" for r in rows)
