"""Rebuild conversations from messages that quote each other.

Messages quote what they answer with '>' marks, one for each level. This module takes the quotes
out and uses them to find out who answered whom:

1. A message is parsed into passages: its lines, each with its quote level.
2. Passages are normalised (lower case, single spaces) and hashed.
3. All that a message quotes, with the deeper levels, is compared with what earlier messages of the
   mailbox say and quote themselves. Short answers such as "yes, please" occur in many conversations;
   the quotes below tell them apart. Of several such messages, the latest before the reply counts.
4. Where no message fits as a whole (the quote was shortened or edited), single passages decide. A
   passage stands for the first message that wrote it. A message answers the one that wrote most of what
   it quotes at level one; among equals, the latest.
5. Following the replies upward gives each message its conversation and its depth in it.

Everything is DataFrame expressions. Each join has one row per passage or message on one side, so a
phrase that a third of all messages share adds no rows, and the search for the latest message is split by
time as well as by phrase. Replies are followed by doubling: each
pass jumps twice as far, and its result is written to the checkpoint folder.

Defined results for odd rows: NULL and empty texts quote nothing and give an empty text; quotes whose
original is missing are removed but link to nothing; messages only answer earlier ones, by time and
then id, so there are no circles; rows without an id or mailbox are left out; of rows that share an
id, the one with the greatest text counts. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldprofile.session import materialize

#: A quote mark at the start of a line or right after another one, with the space around it.
QUOTE_MARK = r"(?m)(?:^|\G)[ \t]*>[ \t]?"


def conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order, from (mailbox, message_id, sent, role, text).

    Returns mailbox, conversation_id (the message that began it), depth (0 for that message),
    message_id, reply_to (NULL where nothing is answered), sent, role and text without quotes.
    Order by conversation_id, depth, sent and message_id to read them.
    """
    messages = materialize(
        messages.where("mailbox IS NOT NULL AND message_id IS NOT NULL")
        .groupBy("mailbox", "message_id")
        .agg(F.max(F.struct(F.coalesce("text", F.lit("")).alias("text"), "sent", "role")).alias("m"))
        .select("mailbox", "message_id", "m.*"),
    )
    replies = materialize(reply_links(messages))
    placed = follow(replies)
    keys = ["mailbox", "message_id"]
    return (
        messages.join(replies, keys)
        .join(placed, keys)
        .select(
            "mailbox",
            "conversation_id",
            "depth",
            "message_id",
            "reply_to",
            "sent",
            "role",
            own_text(F.col("text")).alias("text"),
        )
    )


def own_text(text: Column) -> Column:
    """The text without quoted lines and the blank space around it."""
    own = F.filter(F.split(_marked(text), "\n"), lambda line: ~line.startswith(">"))
    return F.regexp_replace(F.array_join(own, "\n"), r"\A\s+|\s+\z", "")


def _marked(text: Column) -> Column:
    """The text with the marks of each line moved together: one '>' for each quote level."""
    return F.regexp_replace(F.regexp_replace(text, "\r\n?", "\n"), QUOTE_MARK, ">")


def _level(line: Column) -> Column:
    return F.length(F.regexp_extract(line, "^>*", 0))


def _body(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, "^>+", "")), r"\s+", " "))


def passages(messages: DataFrame) -> DataFrame:
    """mailbox, message_id, sent, level, hash of every line that is not blank."""
    line = F.explode(F.split(_marked(F.col("text")), "\n")).alias("line")
    return (
        messages.select("mailbox", "message_id", "sent", line)
        .select(
            "mailbox",
            "message_id",
            "sent",
            _level(F.col("line")).alias("level"),
            _body(F.col("line")).alias("body"),
        )
        .where("body <> ''")
        .select("mailbox", "message_id", "sent", "level", F.sha2("body", 256).alias("hash"))
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """mailbox, message_id, reply_to of every message."""
    keys = ["mailbox", "message_id"]
    whole = materialize(whole_links(messages))
    found = passages(messages)
    place = F.struct("sent", "message_id")
    first = (
        found.where("level = 0").groupBy("mailbox", "hash").agg(F.min(place).alias("writer"))
    )
    answered = (
        passages(messages.join(whole, keys, "left_anti"))
        .where("level = 1")
        .join(first, ["mailbox", "hash"])
        .where(F.col("writer") < place)
        .groupBy("mailbox", "message_id", "writer")
        .count()
        .groupBy("mailbox", "message_id")
        .agg(F.max(F.struct("count", "writer")).alias("best"))
        .select("mailbox", "message_id", F.col("best.writer.message_id").alias("reply_to"))
    )
    return messages.select(keys).join(whole.unionByName(answered), keys, "left")


def whole_links(messages: DataFrame) -> DataFrame:
    """mailbox, message_id, reply_to where an earlier message says and quotes all that is quoted.

    Mail programs may leave out the deepest quotes, so the original may quote more than the reply
    shows. A reply with fewer levels than others of its mailbox lost none: there, an original that
    quotes nothing more comes first.
    """
    levels = _levels(messages)
    deepest = levels.groupBy("mailbox").agg(F.max(F.array_max("parts.level")).alias("deepest"))
    last = F.element_at("parts", -1)["level"]

    def key(hash_: Column, complete: bool) -> Column:
        return F.struct(F.lit(complete).alias("complete"), hash_.alias("hash"))

    said = _chain(F.col("parts"), 0)
    written = F.array_append(F.transform(said, lambda x: key(x, False)), key(F.element_at(said, -1), True))
    quoted = F.element_at(_chain(F.filter("parts", lambda x: x["level"] > 0), 1), -1)
    asked = F.when(last < F.col("deepest"), F.array(key(quoted, False), key(quoted, True))).otherwise(
        F.array(key(quoted, False))
    )
    place = ["mailbox", "sent", "message_id"]
    rows = levels.select(*place, F.lit(True).alias("writes"), F.explode(written).alias("key")).unionByName(
        levels.where(last > 0)
        .join(deepest, "mailbox")
        .select(*place, F.lit(False).alias("writes"), F.explode(asked).alias("key"))
    )
    return (
        _latest_writers(rows)
        .groupBy("mailbox", "message_id")
        .agg(F.max(F.struct("key.complete", "writer")).alias("best"))
        .select("mailbox", "message_id", F.col("best.writer.message_id").alias("reply_to"))
    )


def _levels(messages: DataFrame) -> DataFrame:
    """mailbox, message_id, sent, parts: level and hash of all lines of each level, if there are any."""
    lines = F.transform(
        F.split(_marked(F.col("text")), "\n"),
        lambda line: F.struct(_level(line).alias("level"), _body(line).alias("body")),
    )

    def part(level: Column) -> Column:
        bodies = F.filter("lines", lambda line: line["level"] == level)["body"]
        return F.struct(level.alias("level"), F.sha2(F.array_join(bodies, "\n"), 256).alias("hash"))

    place = ["mailbox", "message_id", "sent"]
    return materialize(
        messages.select(*place, F.filter(lines, lambda line: line["body"] != "").alias("lines"))
        .where(F.size("lines") > 0)
        .select(*place, F.transform(F.array_sort(F.array_distinct("lines.level")), part).alias("parts"))
    )


def _chain(parts: Column, above: int) -> Column:
    """For each level, a hash of it and those before it, counted from the level given."""

    def longer(hashes: Column, part: Column) -> Column:
        before = F.get(hashes, F.size(hashes) - 1)
        level = (part["level"] - above).cast("string")
        return F.array_append(hashes, F.sha2(F.concat_ws(" ", before, level, part["hash"]), 256))

    return F.aggregate(parts, F.array().cast("array<string>"), longer)


def _latest_writers(rows: DataFrame) -> DataFrame:
    """mailbox, message_id, key, writer: the last message before each asking one that wrote its key.

    Rows are dealt out by key and time, so that a key that many messages share is spread over
    partitions. Each partition then needs only the last writer from those before it.
    """
    order = ["sent", "message_id", "writes"]
    dealt = materialize(
        rows.repartitionByRange("mailbox", "key", *order).withColumn("part", F.spark_partition_id())
    )
    writer = F.max(F.when(F.col("writes"), F.struct("sent", "message_id")))
    before = Window.partitionBy("mailbox", "key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only keys that go on from one partition to the next have a row here: fewer than partitions.
    carried = (
        dealt.groupBy("mailbox", "key", "part")
        .agg(writer.alias("writer"))
        .select("mailbox", "key", "part", F.max("writer").over(before).alias("carried"))
        .where("carried IS NOT NULL")
    )
    within = Window.partitionBy("mailbox", "key", "part").orderBy(*order)
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dealt.withColumn("near", writer.over(within))
        .where("NOT writes")
        .join(F.broadcast(carried), ["mailbox", "key", "part"], "left")
        .select("mailbox", "message_id", "key", F.coalesce("near", "carried").alias("writer"))
        .where("writer IS NOT NULL")
    )


def follow(replies: DataFrame) -> DataFrame:
    """mailbox, message_id, conversation_id, depth: where the replies of each message lead."""
    state = replies.select(
        "mailbox",
        "message_id",
        F.coalesce("reply_to", "message_id").alias("conversation_id"),
        F.col("reply_to").isNotNull().cast("long").alias("depth"),
    )
    before = None
    while True:
        state = materialize(state)
        total = state.agg(F.sum("depth")).first()[0]
        if total == before:
            return state
        before = total
        above = state.select(
            "mailbox",
            F.col("message_id").alias("conversation_id"),
            F.col("conversation_id").alias("higher"),
            F.col("depth").alias("further"),
        )
        state = state.join(above, ["mailbox", "conversation_id"]).select(
            "mailbox",
            "message_id",
            F.col("higher").alias("conversation_id"),
            (F.col("depth") + F.col("further")).alias("depth"),
        )
