"""Chats in which an assistant answers staff by calling reports: which result belongs to which call.

Call ids are labels within a chat, and some chats use a label again later on. A result therefore
belongs to the latest earlier call with its label, found as a running maximum over the chat's calls
and results in order. That pass splits long chats over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.sequence import with_running


def tool_call_linking(messages: DataFrame) -> DataFrame:
    """One row per report call, with its number of results and the first of them, and one per result without a call.

    A result is a message of role ``tool``. It belongs to the latest call of an earlier message in its
    chat whose ``call_id`` equals its ``tool_call_id``; null ids match nothing. Calls are numbered by
    their place in the message, from 1, and a result without a call has position 0. ``arguments`` stay as
    they were sent, also where they are not valid JSON.
    """
    calls = messages.select("chat_id", "message_id", F.posexplode("tool_calls").alias("at", "call")).filter("call is not null").select(
        "chat_id", "message_id", (F.col("at") + 1).alias("position"), "call.call_id", F.col("call.name").alias("tool_name"), "call.arguments",
        F.when(F.col("call.call_id").isNotNull(), F.struct("message_id", (F.col("at") + 1).alias("position"))).alias("call"))
    results = messages.filter("role = 'tool'").select(
        "chat_id", "message_id", F.lit(0).alias("position"), F.col("tool_call_id").alias("call_id"),
        F.struct("message_id", "content").alias("answer"))
    # Position 0 puts a result before the calls of its own message, which it can't answer.
    linked = with_running(calls.unionByName(results, allowMissingColumns=True), ["chat_id", "call_id"],
                          [F.col("message_id"), F.col("position")], {"latest": (F.max, "call")})
    answers = F.col("answer").isNotNull() & F.col("latest").isNotNull()
    owner = {c: F.when(answers, F.col("latest")[c]).otherwise(F.col(c)).alias(c) for c in ("message_id", "position")}
    first = F.min("answer")
    return linked.select("chat_id", *owner.values(), "tool_name", "arguments", "answer") \
        .groupBy("chat_id", "message_id", "position").agg(
            F.max("tool_name").alias("tool_name"), F.max("arguments").alias("arguments"), F.count("answer").alias("results"),
            first["message_id"].alias("result_message_id"), first["content"].alias("result"))
