"""Rebuild conversations from messages that quote one another.

Mail and forum replies repeat what they answer, each line behind one more `>`. A reply is
linked to the message whose own lines it quotes, its text is kept without the quotations,
and the messages of a thread come out in reply order. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import store

#: Messages of a scope that are searched together for one line, which may stand in very many.
STRETCH = 4096

_MARKS = r"^\s*((?:>\s?)+)"


def _lines(text: str | Column) -> Column:
    """Each line's quotation `level`, its `text` without the marks, and a `hash` of its words."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 1)
        bare = F.regexp_replace(line, _MARKS, "")
        words = F.trim(F.regexp_replace(F.lower(bare), r"\s+", " "))
        level = F.length(F.regexp_replace(marks, r"[^>]", ""))
        return F.struct(level.alias("level"), bare.alias("text"), F.when(words != "", F.xxhash64(words)).alias("hash"))

    return F.transform(F.split(text, r"\r?\n"), parse)


def link_replies(messages: DataFrame, scope: str = "scope", message: str = "message", text: str = "text") -> DataFrame:
    """Each message with its `parent`, the message it answers, and its `own_text` without quotations.

    `message` numbers the messages of a `scope` (a mailbox, forum or export) in time order. The
    parent is the earlier message of the same scope whose own lines make up most of the lines
    quoted at one level; each quoted line speaks for the latest message that has it, and equal
    votes go to the later message. The shallowest level with a line of an earlier message
    decides, so where the answered message is missing, the one that it answered takes its place.
    """
    rows = messages.select(F.col(scope).alias("scope"), F.col(message).alias("message"), _lines(text).alias("lines"))
    lines = rows.select("scope", "message", F.explode("lines").alias("line")).where(F.col("line.hash").isNotNull())
    # one row for each message, line and level, however often it repeats
    stretch = F.floor(F.col("message") / STRETCH).alias("stretch")
    seen = lines.select("scope", "message", stretch, F.col("line.hash").alias("hash"), F.col("line.level").alias("level")).distinct()
    # the latest earlier message with a line is in the same stretch of messages, or the last one of an earlier stretch
    own = F.when(F.col("level") == 0, F.col("message"))
    line = Window.partitionBy("scope", "hash", "stretch").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    stretches = seen.groupBy("scope", "hash", "stretch").agg(F.max(own).alias("last"))
    earlier = F.max("last").over(Window.partitionBy("scope", "hash").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    known = stretches.select(F.col("scope").alias("s"), F.col("hash").alias("h"), F.col("stretch").alias("t"), earlier.alias("earlier")).where("earlier is not null")
    quoted = seen.withColumn("near", F.max(own).over(line)).where("level > 0")
    same_line = F.col("scope").eqNullSafe(F.col("s")) & (F.col("hash") == F.col("h")) & (F.col("stretch") == F.col("t"))
    votes = quoted.join(known, same_line, "left").withColumn("parent", F.coalesce("near", "earlier")).where("parent is not null")
    counted = votes.groupBy("scope", "message", "level", "parent").agg(F.count("*").alias("votes"))
    best = F.max_by("parent", F.struct(-F.col("level"), "votes", "parent"))
    parents = counted.groupBy("scope", "message").agg(best.alias("parent"))
    own = F.array_join(F.transform(F.filter(_lines(text), lambda line: line["level"] == 0), lambda line: line["text"]), "\n")
    kept = messages.drop("parent", "own_text").withColumn("own_text", F.regexp_replace(own, r"^\s+|\s+$", ""))
    same = kept[scope].eqNullSafe(parents["scope"]) & (kept[message] == parents["message"])
    return kept.join(parents, same, "left").select(*[kept[c] for c in kept.columns], parents["parent"])


def reply_order(linked: DataFrame, scope: str = "scope", message: str = "message") -> DataFrame:
    """The messages with `thread` (its first message), `depth` and `position` in reply order.

    A thread goes by depth and then by message number, so what is answered comes before every
    answer. Steps to an ancestor double in each round, and only messages that haven't reached
    the first one of their thread go on.
    """
    start = linked.select(
        F.col(scope).alias("s"), F.col(message).alias("m"), F.coalesce("parent", message).alias("up"), F.col("parent").isNotNull().cast("long").alias("steps"), F.col("parent").isNull().alias("arrived")
    ).distinct()
    climbed = store(start, "threads")
    after, moving = climbed.where("arrived"), climbed.where("not arrived")
    while not moving.isEmpty():
        above = after.union(moving).select(F.col("s").alias("s2"), F.col("m").alias("m2"), F.col("up").alias("up2"), F.col("steps").alias("more"), F.col("arrived").alias("last"))
        joined = moving.join(above, F.col("s").eqNullSafe(F.col("s2")) & (F.col("up") == F.col("m2")), "left")
        climbed = joined.select("s", "m", F.coalesce("up2", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.coalesce("last", F.lit(True)).alias("arrived"))
        climbed = store(climbed, "threads")
        after, moving = after.union(climbed.where("arrived")), climbed.where("not arrived")
    kept = linked.drop("thread", "depth", "position")
    placed = kept.join(after, kept[scope].eqNullSafe(after["s"]) & (kept[message] == after["m"]), "left")
    thread = F.coalesce(after["up"], kept[message])
    found = placed.select(*[kept[c] for c in kept.columns], thread.alias("thread"), F.coalesce("steps", F.lit(0)).alias("depth"))
    order = Window.partitionBy(scope, "thread").orderBy("depth", message)
    return found.withColumn("position", F.row_number().over(order))


def conversations(messages: DataFrame, scope: str = "scope", message: str = "message", role: str = "role", text: str = "text") -> DataFrame:
    """One row per message, ready for chat training: `scope`, `thread`, `position`, `message`, `parent`, `role`, `content`.

    A null text quotes nothing and has null content; an empty one is an empty turn. Rows that
    repeat a message each stay, next to one another. A message without a number starts no
    thread that others join, and messages without a scope form one scope.
    """
    kept = messages.select(F.col(scope).alias("scope"), F.col(message).alias("message"), F.col(role).alias("role"), F.col(text).alias("text"))
    ordered = reply_order(store(link_replies(kept), "linked-messages"))
    return ordered.select("scope", "thread", "position", "message", "parent", "role", F.col("own_text").alias("content"))
