"""Rebuilds conversations from messages that quote each other.

Lines that start with `>` are quotations, nested as deep as they have marks. The
quoted text is normalised (case, white space), cut into sentences and hashed, so
that re-wrapped and shortened quotations still match. Each quoted sentence is
joined to the first message that said it above the same quotation, which tells equal
messages of different conversations apart, or else to the first that said it at all. The message that accounts for most of the
quoted characters is the parent. Parents form trees, and pointer jumping finds
every message's conversation and depth in a number of rounds that grows with the
logarithm of the longest thread. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import stored

QUOTE_MARKS = r"^(?:\s*>)+"
ATTRIBUTION = r"^\s*On .{0,200} wrote:\s*$"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), r"[^>]", ""))


def own_text(text: Column) -> Column:
    """A message without its quotations and the lines that introduce them."""
    lines = F.filter(F.split(text, "\n"), lambda line: (quote_level(line) == 0) & ~line.rlike(ATTRIBUTION))
    return F.btrim(F.array_join(lines, "\n"), F.lit(" \n\r\t"))


def _sentences(passage: Column) -> Column:
    plain = F.btrim(F.regexp_replace(F.lower(passage), r"\s+", " "))
    return F.filter(F.split(plain, r"(?<=[.!?]) "), lambda s: s != "")


def passages(messages: DataFrame) -> DataFrame:
    """(message, level, below, passage, size): each distinct sentence by its hash and length.

    Level 0 is the message's own text. `below` is the hash of what is quoted one level deeper.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(ATTRIBUTION))
    levels = messages.select("message", lines.alias("lines")).select(
        "message", "lines", F.explode(F.array_distinct(F.transform("lines", quote_level))).alias("level"))

    def sentences(level: Column) -> Column:
        at_level = F.filter("lines", lambda line: quote_level(line) == level)
        bare = F.transform(at_level, lambda line: F.regexp_replace(line, QUOTE_MARKS, ""))
        return F.array_distinct(_sentences(F.array_join(bare, " ")))

    said = levels.select(
        "message", "level", F.xxhash64(sentences(F.col("level") + 1)).alias("below"), F.explode(sentences(F.col("level"))).alias("sentence"))
    return said.select("message", "level", "below", F.xxhash64("sentence").alias("passage"), F.length("sentence").alias("size"))


def parents(found: DataFrame) -> DataFrame:
    """(message, parent): the earlier message that said most of what the lowest matched quote level repeats."""
    own = found.filter("level = 0")
    first = own.groupBy("passage").agg(F.min("message").alias("first"))
    same = own.groupBy("passage", "below").agg(F.min("message").alias("same"))
    quoted = found.filter("level > 0").join(first, "passage").filter("first < message").join(same, ["passage", "below"], "left")
    original = F.when(F.col("same") < F.col("message"), F.col("same")).otherwise(F.col("first"))
    votes = quoted.withColumn("original", original).groupBy(
        "message", "level", "original").agg(F.sum("size").alias("weight"))
    best = F.min(F.struct("level", -F.col("weight"), "original")).alias("best")
    return votes.groupBy("message").agg(best).select("message", F.col("best.original").alias("parent"))


def _threads(links: DataFrame) -> DataFrame:
    """(message, root, depth) of every message that has a parent."""
    found = stored(links.select("message", F.col("parent").alias("root"), F.lit(1).alias("depth")), "threads")
    while True:
        above = found.select(F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        jumped = found.join(above, "root", "left")
        if jumped.filter("next is not null").isEmpty():
            return found
        found = stored(jumped.select(
            "message", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "threads")


def conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """One row per message: conversation_id, depth, message_id, parent_id and text without quotations.

    Ordering by conversation_id, depth and message_id gives each conversation in
    reply order. A conversation is named by its first message. Ids must be unique
    integers that grow with time. A message that quotes nothing known, a null
    or an empty text starts its own conversation; a null text stays null. When several messages
    said the same above the same quotation, the first counts as the quoted one. Other columns are ignored.
    """
    rows = messages.select(F.col(id_column).cast("long").alias("message"), F.col(text_column).alias("text"))
    links = stored(parents(stored(passages(rows), "passages")), "replies")
    placed = rows.join(links, "message", "left").join(_threads(links), "message", "left")
    return placed.select(
        F.coalesce("root", "message").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("message").alias("message_id"), F.col("parent").alias("parent_id"), own_text(F.col("text")).alias("text"))
