"""Conversations rebuilt from made-up messages that quote each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from opskpi.llm.quotations import conversations

MESSAGES = [
    (1, "Shall we meet on Monday? I am free after ten."),
    (2, "On Friday Kim wrote:\n> Shall we  meet on\n> monday? I am free after ten.\nTen works for me."),
    (3, ">> Shall we meet on Monday?\n> Ten works for me.\nSee you there."),
    (4, "> Shall we meet on Monday?\nI cannot come."),
    (5, "> Nobody said this.\nA new topic."),
    (6, None),
    (7, ""),
    (8, "> See you there.\n> > Ten works for me.\nBring the maps."),
]
SCHEMA = "message_id long, text string"


def test_replies_are_linked_and_lose_their_quotations(spark):
    df = spark.createDataFrame(MESSAGES, SCHEMA).withColumn("level", F.lit(7)).withColumn("parent", F.lit("x"))
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in conversations(df).collect()}
    assert found == {
        1: (1, 0, None, "Shall we meet on Monday? I am free after ten."),
        2: (1, 1, 1, "Ten works for me."),
        3: (1, 2, 2, "See you there."),
        4: (1, 1, 1, "I cannot come."),
        5: (5, 0, None, "A new topic."),
        6: (6, 0, None, None),
        7: (7, 0, None, ""),
        8: (1, 3, 3, "Bring the maps."),
    }


def test_equal_replies_of_different_conversations(spark):
    made_up = [(1, "Tea?"), (2, "> Tea?\nYes, please."), (3, "Cake?"), (4, "> Cake?\nYes, please."),
               (5, ">> Cake?\n> Yes, please.\nHere it is."), (6, "> Yes, please.\nWith milk?")]
    found = {r.message_id: (r.conversation_id, r.parent_id) for r in conversations(spark.createDataFrame(made_up, SCHEMA)).collect()}
    assert found == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (1, 2)}


def test_long_thread_and_no_messages(spark):
    chain = [(0, "Number 0.")] + [(i, f"> Number {i - 1}.\nNumber {i}.") for i in range(1, 40)]
    found = conversations(spark.createDataFrame(chain, SCHEMA)).collect()
    assert {(r.message_id, r.depth, r.conversation_id) for r in found} == {(i, i, 0) for i in range(40)}
    assert conversations(spark.createDataFrame([], SCHEMA)).count() == 0
