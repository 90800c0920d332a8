"""Rebuild conversations from messages that quote one another.

Replies often arrive without a reference to what they answer, but with its text
behind ``>`` marks.  The marks give every line a quote level.  Lines of one
level form passages; quoted passages are looked up among those that other
messages wrote themselves.  The latest earlier message that wrote one is what
the message replies to; where passages of several levels are found, the
shallowest level decides, as deeper ones quote what came before.  Messages tied by replies make up a
conversation, in which every message comes after the one it answers and keeps
only its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.llm.columns import bind, stored
from changefold.llm.numbering import ROWS_PER_BUCKET, numbered

QUOTE_MARKS = r"^[ \t]*((?:>[ \t]?)+)"
#: The line that mail programs put before a quote.
ATTRIBUTION = r"(?i)^(on|am|le|el)\b.{0,200}\b(wrote|schrieb|écrit|escribió)\b.{0,80}:\s*$"


def leveled_lines(text: Column) -> Column:
    """``(level, line)`` for each line: how many quote marks it starts with, and what follows them."""

    def leveled(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE_MARKS, 1)
        return F.struct(
            F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
            F.regexp_replace(line, QUOTE_MARKS, "").alias("line"),
        )

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), leveled)


def own_text(lines: Column) -> Column:
    """The lines without quote marks, without lines that announce a quote."""
    own = F.filter(lines, lambda x: (x.level == 0) & ~x.line.rlike(ATTRIBUTION))
    return F.btrim(F.array_join(F.transform(own, lambda x: x.line), "\n"), F.lit(" \t\n\r"))


def passages(lines: Column) -> Column:
    """``(level, passage, size)`` for each passage: its quote level, hash and length.

    A change of level and empty lines end a passage.  Case and white space don't
    matter, so a quote may be wrapped anew.
    """

    def plain(x: Column) -> Column:
        return F.when(x.line.rlike(ATTRIBUTION), "").otherwise(F.btrim(x.line, F.lit(" \t\r")))

    def marked(x: Column, i: Column, all_lines: Column) -> Column:
        """The line; the first one of a passage follows an empty line and its level."""
        before = F.get(all_lines, i - 1)
        begins = (i == 0) | (before.line == "") | (before.level != x.level)
        return F.when(begins & (x.line != ""), F.concat(F.lit("\n"), x.level.cast("string"), F.lit(":"), x.line)).otherwise(x.line)

    cleaned = F.transform(lines, lambda x: F.struct(x.level.alias("level"), plain(x).alias("line")))
    text = bind(cleaned, lambda c: F.array_join(F.transform(c, lambda x, i: marked(x, i, c)), "\n"))
    found = F.transform(
        F.filter(F.split(text, "\n\n+"), lambda p: F.btrim(p, F.lit("\n")) != ""),
        lambda p: F.struct(
            F.regexp_extract(p, r"^\n?(\d+):", 1).cast("int").alias("level"),
            F.btrim(F.regexp_replace(F.lower(F.regexp_replace(p, r"^\n?\d+:", "")), r"\s+", " ")).alias("text"),
        ),
    )
    return F.transform(
        F.filter(found, lambda p: p.text != ""),
        lambda p: F.struct(p.level.alias("level"), F.xxhash64(p.text).alias("passage"), F.length(p.text).alias("size")),
    )


def _latest_writers(written: DataFrame, quoted: DataFrame) -> DataFrame:
    """``(message_id, level, size, reply_to)``: for each quoted passage, the latest earlier message that wrote it.

    Works within ranges of message ids; what earlier ranges wrote last is added
    from one row per passage and range, so a very common passage is split too.
    """
    both = written.select("passage", "range", "message_id", F.col("message_id").alias("writer"), "level", "size").unionByName(
        quoted.select("passage", "range", "message_id", F.lit(None).cast("long").alias("writer"), "level", "size")
    )
    # Of a message's own rows the quote comes first, so that no message answers itself.
    so_far = Window.partitionBy("passage", "range").orderBy("message_id", F.col("writer").isNotNull())
    here = both.withColumn("here", F.last("writer", ignorenulls=True).over(so_far)).where("writer is null")
    ranges = both.groupBy("passage", "range").agg(F.max("writer").alias("last"))
    before = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.select("passage", "range", F.max("last").over(before).alias("earlier"))
    return here.join(earlier, ["passage", "range"]).select(
        "message_id", "level", "size", F.coalesce("here", "earlier").alias("reply_to")
    )


def _first_messages(messages: DataFrame) -> DataFrame:
    """``(message_id, conversation_id)``: where each message's chain of replies began.

    ``messages`` has ``message_id`` and ``reply_to``, null where a chain begins.
    Every round replaces a message's reference by that message's own reference,
    so the distance covered doubles and a long chain takes few rounds.  Messages
    that have reached the beginning take no part in later rounds.
    """
    up = stored(
        messages.select(
            "message_id", F.coalesce("reply_to", "message_id").alias("up"), F.col("reply_to").isNull().alias("arrived")
        ),
        "first-messages",
    )
    arrived, under_way = up.where("arrived"), up.where("not arrived")
    while not under_way.isEmpty():
        further = arrived.unionByName(under_way).select(F.col("message_id").alias("up"), F.col("up").alias("next"), "arrived")
        moved = stored(
            under_way.select("message_id", "up").join(further, "up").select("message_id", F.col("next").alias("up"), "arrived"),
            "first-messages",
        )
        arrived, under_way = arrived.unionByName(moved.where("arrived")), moved.where("not arrived")
    return arrived.select("message_id", F.col("up").alias("conversation_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """``(conversation_id, position, message_id, reply_to, text)`` for every message.

    ``messages`` has ``message_id``, growing with time, and ``text``.  Repeated
    ids are taken as one message, the first by text; rows without an id are
    left out, as nothing can refer to them.  A message that quotes nothing known
    starts a conversation, which bears its id.  Empty texts stay as empty turns.
    """
    rows = messages.where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    ranges = messages.count() // ROWS_PER_BUCKET + 1
    parsed = bind(
        leveled_lines(F.col("text")),
        lambda x: F.struct(own_text(x).alias("text"), passages(x).alias("passages")),
    )
    read = stored(
        rows.repartitionByRange(ranges, "message_id")
        .select("message_id", F.spark_partition_id().alias("range"), parsed.alias("parsed"))
        .select("message_id", "range", "parsed.*"),
        "quoting-messages",
    )
    found = read.select("message_id", "range", F.inline("passages"))
    written, quoted = found.where("level = 0"), found.where("level > 0")
    # The longest passage of the shallowest level found decides; between equals, the later writer.
    replies = stored(
        _latest_writers(written, quoted)
        .where("reply_to is not null")
        .groupBy("message_id")
        .agg(F.max_by("reply_to", F.struct(-F.col("level"), "size", "reply_to")).alias("reply_to")),
        "replies",
    )
    linked = read.select("message_id", "range", "text").join(replies, "message_id", "left")
    threaded = stored(linked.join(_first_messages(linked), "message_id"), "threaded-messages")
    return numbered(threaded, "conversation_id", ["message_id"], "position", F.col("range")).select(
        "conversation_id", "position", "message_id", "reply_to", "text"
    )
